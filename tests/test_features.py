import hashlib
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstand.functions.durations import format_duration, parse_duration
from cabstand.jobs.datasets import LABEL_REPORT_FILE, open_dataset, preprocess
from cabstand.models import transformer
from cabstand.models.duration import get_latest_model
from cabstand.models.transformer import (
    FeatureTransformer,
    TableTransformer,
    feature_vectors,
)
from cabstand.operators.splits import exact_split, hash_split
from cabstand.operators.training_rows import select_features_and_label
from cabstand.plans import features, sql
from cabstand.schemas import (
    FEATURES,
    LONG,
    SAVED_MODELS,
    SURCHARGE,
    TRAINING_ROWS,
    build_schema,
)
from cabstand.session import create_small_dataframe
from cabstand.sources.tables import load_table, get_table_path
from cabstand.storage import Storage
from tests.builders import make_saved_model, make_training_row, write_files, write_table
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.dense_model import dense_inputs


@pytest.fixture
def column(spark):
    """Return a factory for training DataFrames in which one feature takes the given values."""

    def build_training_df(name, values):
        rows = (
            make_training_row(row_id, **{name: value})
            for row_id, value in enumerate(values)
        )
        return select_features_and_label(
            create_small_dataframe(spark, rows, TRAINING_ROWS)
        )

    return build_training_df


def test_duration_format_and_parse_round_trip(spark):
    durations_df = spark.range(-200_000, 200_000, 7).withColumn(
        "text", format_duration(F.col("id"))
    )
    assert durations_df.filter(
        ~parse_duration(F.col("text")).eqNullSafe(F.col("id"))
    ).isEmpty()
    examples = [
        format_duration(F.lit(seconds).cast("long"))
        for seconds in (400, -60, -86400, None)
    ]
    expected = ("0 days 00:06:40", "-1 days +23:59:00", "-1 days +00:00:00", None)
    assert tuple(spark.range(1).select(examples).first()) == expected


def test_hash_split_matches_md5_reference(spark):
    for key, split in (
        spark.range(-50, 50).select("id", hash_split(F.col("id"))).collect()
    ):
        bucket = int(hashlib.md5(f"40:{key}".encode()).hexdigest()[:8], 16) % 100
        assert split == ("test" if bucket < 30 else "train")


@pytest.mark.parametrize("count", [0, 1, 2, 10, 11, 20_001])
def test_exact_split_has_expected_test_size(spark, count):
    split_df = exact_split(spark.range(count).toDF("row_id"))
    assert split_df.filter("split = 'test'").count() == math.ceil(
        Decimal(3 * count) / 10
    )


def test_exact_split_assigns_lowest_hashes_to_test_set_for_extreme_ids(spark):
    ids = [-(2**63), -1, 0, 1, 2**32, 2**53, 2**53 + 1, 2**63 - 1]
    df = create_small_dataframe(
        spark, ({"row_id": row_id} for row_id in ids), build_schema(row_id=LONG)
    )
    sorted_rows = exact_split(df).orderBy(F.xxhash64(F.lit(40), "row_id")).collect()
    assert [row.split for row in sorted_rows] == ["test"] * 3 + ["train"] * 5


def test_exact_split_is_uniform_and_independent_of_partitioning(spark, medium_tables):
    split_df = features.exact_size_split(spark, medium_tables)
    assert_same_rows(split_df, exact_split(split_df.select("row_id").repartition(7)))
    is_test = np.array(
        [row.split == "test" for row in split_df.orderBy("row_id").collect()]
    )
    assert all(0.2 <= decile.mean() <= 0.4 for decile in np.array_split(is_test, 10))


def test_median_averages_middle_values_for_even_count(column):
    df = column(SURCHARGE, [*map(Decimal, (1, 2, 3, 10)), None])
    fitted = FeatureTransformer.fit(df)
    assert fitted.fills[SURCHARGE] == 2.5
    assert fitted.scales[SURCHARGE] == pytest.approx(np.std([1, 2, 3, 10, 2.5]))
    assert_same_rows(fitted.fill(fitted.fill(df)), fitted.fill(df))


def test_constant_column_scales_to_zero(column):
    df = column(SURCHARGE, [Decimal("0.1")] * 3 + [None])
    assert {
        row.scaled[0] for row in FeatureTransformer.fit(df).encode(df).collect()
    } == {0.0}


def test_imputes_smallest_mode_and_encodes_unseen_category_as_zeros(column):
    fitted = FeatureTransformer.fit(column("day", [10, 10, 2, 2, 1, None, None, None]))
    assert (fitted.fills["day"], fitted.categories["day"]) == (2, [1, 2, 10])
    encoded_df = (
        fitted.encode(column("day", [None, 99]))
        .orderBy("row_id")
        .select("hot_slots", "unseen")
    )
    assert list(map(tuple, encoded_df.collect())) == [
        ([2, 4, 5, 6, 7, 8], 0),
        ([4, 5, 6, 7, 8], 1),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "numeric_feature_stats",
        "categorical_feature_modes",
        "impute_features",
        "feature_vectors",
    ],
)
def test_all_null_columns_remain_null(spark, tmp_path, name):
    rows = [
        make_training_row(row_id, None, month=None, improvement_surcharge=None)
        for row_id in range(3)
    ]
    write_table(tmp_path / "training_rows.parquet", rows, TRAINING_ROWS)
    expected = run_sql(
        str(tmp_path), getattr(features, f"{name.upper()}_SQL")
    ).to_pylist()
    assert_same_rows(
        getattr(features, name)(spark, str(tmp_path)),
        [row.values() for row in expected],
    )


def test_high_cardinality_features_are_imputed_and_encoded_without_collect(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(TableTransformer, "for_model")
    num_zones = 200_100
    rows = (
        make_training_row(i, pulocationid=i if i < num_zones else None)
        for i in range(num_zones + 1)
    )
    write_table(tmp_path / "training_rows.parquet", rows, TRAINING_ROWS)
    in_last_two_rows = F.col("row_id") >= num_zones - 1
    imputed_df = features.impute_features(spark, str(tmp_path)).filter(in_last_two_rows)
    assert_same_rows(imputed_df.select("pulocationid"), [(num_zones - 1,), (0,)])
    encoded_df = features.feature_vectors(spark, str(tmp_path)).filter(in_last_two_rows)
    assert_same_rows(
        encoded_df.selectExpr("hot_slots[1]", "width"),
        [(num_zones + 2, num_zones + 7), (3, num_zones + 7)],
    )


def test_join_based_encoding_of_wide_features_matches_sql(
    spark, monkeypatch, odd_tables
):
    monkeypatch.setattr(transformer, "MAX_INDEXED_SPAN", 2)
    encoded_df = features.saved_transformer_apply(spark, odd_tables)
    assert_matches_sql(encoded_df, odd_tables, features.SAVED_TRANSFORMER_APPLY_SQL)


def test_sparse_vectors_match_dense_encoding(spark, odd_tables):
    saved_model = make_saved_model(1)
    fitted = get_latest_model(
        create_small_dataframe(spark, [saved_model], SAVED_MODELS)
    ).transformer
    rows = feature_vectors(
        load_table(spark, odd_tables, "training_rows"), fitted
    ).collect()
    expected = dense_inputs(
        saved_model, [[row[name] for name in FEATURES] for row in rows]
    )
    np.testing.assert_allclose([row.features.toArray() for row in rows], expected)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_approximate_medians_are_within_rank_error(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    reference_table = run_sql(
        tables_dir,
        f"WITH {sql.TRAINING_ROWS} SELECT *, duration_seconds AS duration FROM readings",
    )
    medians = features.approx_feature_medians(spark, tables_dir).collect()
    assert {row.feature for row in medians} == {SURCHARGE, "duration"}
    for feature, count, median in medians:
        values = reference_table[feature].drop_null().to_numpy()
        assert count == len(values) and (median is None) == (count == 0)
        assert (
            not count
            or max((values < median).sum(), (values > median).sum())
            <= 0.501 * count + 1
        )


def test_preprocess_saves_label_report_and_transformer_fitted_on_train_split(
    spark, tmp_path, odd_tables
):
    preprocessed_df = preprocess(
        spark, get_table_path(odd_tables, "training_rows"), str(tmp_path)
    )
    report = Storage(spark).read_json(f"{tmp_path}/{LABEL_REPORT_FILE}")
    assert report == {"ok": preprocessed_df.count(), "missing": 4, "invalid": 9}
    with open_dataset(spark, str(tmp_path)) as dataset:
        assert dataset.saved_transformer.for_model() == FeatureTransformer.fit(
            dataset.train
        )
        assert dataset.saved_transformer.for_model() != FeatureTransformer.fit(
            dataset.rows
        )


def test_preprocess_error_lists_missing_columns(spark, tmp_path):
    input_path = write_table(
        tmp_path / "rows.parquet",
        [{"row_id": 1, "day": 1}],
        build_schema(row_id=LONG, day=LONG),
    )
    with pytest.raises(ValueError, match="lacks the columns pulocationid, .* duration"):
        preprocess(spark, input_path, str(tmp_path / "out"))


def test_preprocess_gives_same_result_for_csv_and_parquet(
    spark, tmp_path, small_tables
):
    load_table(spark, small_tables, "training_rows").repartition(2).write.csv(
        f"{tmp_path}/rows.csv", header=True
    )
    preprocessed_df = preprocess(spark, f"{tmp_path}/rows.csv", f"{tmp_path}/out")
    assert_matches_sql(preprocessed_df, small_tables, features.PREPROCESS_JOB_SQL)


def test_preprocess_csv_assigns_row_ids_and_raises_on_invalid_feature(spark, tmp_path):
    header = ",duration,day,PULocationID,DOLocationID,month,improvement_surcharge,pickup_hour,dropoff_hour"
    lines = [
        header,
        *(f"{index},0 days 00:01:40,2.0,7,NaN,1,.3,8," for index in range(2)),
    ]
    # The line with a non-numeric day is synthetic test data.
    write_files(
        tmp_path,
        {"good.csv": lines, "bad.csv": [header, "0,00:01:40,second,7,7,1,.3,8,8"]},
    )
    preprocessed_df = preprocess(spark, f"{tmp_path}/good.csv", f"{tmp_path}/out")
    assert_same_rows(
        preprocessed_df.drop("row_id", "split"),
        [(2, 7, None, 1, 0.3, 8, None, 100.0)] * 2,
    )
    assert preprocessed_df.select("row_id").distinct().count() == 2
    with pytest.raises(Exception, match="invalid day: second"):
        preprocess(spark, f"{tmp_path}/bad.csv", f"{tmp_path}/other")
