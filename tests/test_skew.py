"""Test that skew-aware operators return the same results with and without hot-key handling."""

import re
import statistics

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.date_range import DateRange
from cabstand.jobs.ingest import count_trips
from cabstand.operators import lookups, numbering, ranks
from cabstand.plans import daily
from cabstand.schemas import DOUBLE, EXTRACT_KEYS, LONG, build_schema
from cabstand.session import create_small_dataframe, temporary_settings
from cabstand.sinks.dated_table import DatedTable
from cabstand.sources.csv_lines import validate_lines
from cabstand.sources.file_kinds import MONTHLY_TRIP_FILES
from cabstand.sources.lines import read_lines
from cabstand.sources.tables import get_table_path
from tests.builders import to_csv_lines, jan, make_trip, write_files
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 3,000 rows, half of which have key 0."""
    return spark.range(3000, numPartitions=6).selectExpr(
        "if(id % 2 = 0, 0, id % 40) AS key", "id * 7919 % 3001 AS value"
    )


def get_max_partition_size(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_when_small(
    spark, monkeypatch, plan_of, skewed, limit, strategy, how
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", limit)
    df = skewed.withColumn("key", F.nullif("key", F.lit(3)))
    lookup_df = spark.range(20).selectExpr("id AS key", "-id AS label")
    joined_df = lookups.lookup_join(df, lookup_df, ["key"], how)
    assert strategy in plan_of(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_large_lookup_join_splits_hot_key_across_partitions(spark, monkeypatch, skewed):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_size(
                lookups.lookup_join(skewed, spark.range(1).toDF("key"), ["key"])
            )
            < 1000
        )


def test_add_row_number_matches_window_and_splits_hot_keys(spark, monkeypatch, skewed):
    monkeypatch.setattr(numbering, "MAX_WINDOW_ROWS", 100)
    expected_df = skewed.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy("value")) - 1
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = numbering.add_row_number(skewed, ["key"], ["value"], "number")
        assert_same_rows(numbered_df, expected_df)
        assert get_max_partition_size(numbered_df.filter("key = 0")) < 500


def test_number_duplicates_splits_identical_rows_across_partitions(
    spark, monkeypatch, skewed
):
    monkeypatch.setattr(numbering, "MAX_WINDOW_ROWS", 100)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        duplicates_df = numbering.number_duplicates(
            skewed.select("key"), ["key"]
        ).filter("key = 0")
        assert sorted(row.occurrence for row in duplicates_df.collect()) == list(
            range(1, 1501)
        )
        assert get_max_partition_size(duplicates_df) <= 500


@pytest.mark.parametrize("hot_date", [jan(1), None])
def test_skewed_date_partition_of_identical_rows_is_written_by_multiple_tasks(
    spark, tmp_path, hot_date
):
    value = F.when(F.col("id") % 3 > 0, F.xxhash64("id"))
    day = F.when(
        value.isNotNull(), F.date_add(F.lit(jan(2)), F.pmod(value, 20).cast("int"))
    ).otherwise(hot_date)
    df = spark.range(600_000, numPartitions=8).select(
        day.alias("service_date"), value.alias("value")
    )
    table = DatedTable(spark, str(tmp_path), df.schema)
    table.expecting(df).append(df)
    files_by_date = (
        table.read()
        .groupBy("service_date", F.input_file_name())
        .count()
        .groupBy("service_date")
    )
    assert_same_rows(files_by_date.sum("count"), df.groupBy("service_date").count())
    assert_same_rows(
        files_by_date.count().filter("count > 1").select("service_date"), [(hot_date,)]
    )


@pytest.mark.parametrize("bins", [2, ranks.BINS])
def test_values_at_ranks_match_sorted_values(spark, monkeypatch, bins):
    monkeypatch.setattr(ranks, "BINS", bins)
    values = sorted([-8e9, 8e9, *[5.0] * 6, *(600 + step * 1e-9 for step in range(8))])
    df = create_small_dataframe(
        spark,
        ({"value": value} for value in [*values, None]),
        build_schema(value=DOUBLE),
    )
    for rank_pair in [(0, 1), (3, 4), (6, 7), (10, 11), (12, 12), (15, 15)]:
        actual = ranks.find_values_at_ranks(
            df, F.col("value"), rank_pair, (values[0], values[-1])
        )
        assert actual == (values[rank_pair[0]], values[rank_pair[1]])


def test_grouped_mean_and_median_match_statistics_module(spark):
    rng = np.random.default_rng(5)
    groups = {key: rng.integers(-3, 6, key).tolist() for key in range(1, 40)}
    records = (
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    )
    df = create_small_dataframe(spark, records, build_schema(key=LONG, value=LONG))
    expected = [
        (key, len(values), statistics.fmean(values), statistics.median(values))
        for key, values in groups.items()
    ]
    assert_same_rows(
        ranks.compute_grouped_mean_and_median(df, ["key"], "value"), expected
    )


@pytest.mark.parametrize(
    "query", [daily.vendor_daily_mean, daily.zone_daily_activity, daily.trip_extract]
)
def test_daily_queries_use_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, plan_of, small_tables, query
):
    plan = plan_of(query(spark, small_tables))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_" in plan and "Python" not in plan and "tip_amount" not in plan


def test_line_parsing_avoids_shuffle_and_stays_under_jit_method_size_limit(
    spark, plan_of, small_tables
):
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "64"}
    with temporary_settings(
        spark, {"spark.sql.adaptive.enabled": "false", **small_split_conf}
    ):
        lines = read_lines(
            spark, get_table_path(small_tables, "trip_lines"), MONTHLY_TRIP_FILES
        )
        rejected_df = validate_lines(lines, MONTHLY_TRIP_FILES).filter(
            "rejection IS NOT NULL"
        )
        plan = plan_of(rejected_df)
        codegen = plan_of(rejected_df, "codegen")
    assert "partitioning" not in plan.lower() and plan.count("split(") == 1
    # The JVM interprets larger methods instead of JIT-compiling them, which makes parsing three times slower.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < 8000


def test_directory_scan_parses_lines_once_without_python_udfs_or_per_row_path_regex(
    spark, plan_of, tmp_path
):
    input_dir = write_files(
        tmp_path, {"yellow_tripdata_2019-01.csv": to_csv_lines([make_trip()])}
    )
    with temporary_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.debug.maxToStringFields": "999",
        },
    ):
        lines = read_lines(spark, input_dir, MONTHLY_TRIP_FILES)
        counts_df = count_trips(
            lines, MONTHLY_TRIP_FILES, EXTRACT_KEYS, DateRange(jan(1), jan(2))
        )
        plan = plan_of(counts_df)
        codegen = plan_of(counts_df, "codegen")
    per_line_plan = plan[: plan.index("BroadcastExchange")]
    assert "FileScan text" in per_line_plan and "yellow_tripdata_(" not in per_line_plan
    assert "part-[" not in per_line_plan and per_line_plan.count("split(") == 1
    assert not re.search("Python|Arrow|InMemoryTableScan", plan)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < 8000
