import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cabstand.llm import components
from cabstand.llm.batches import rechunk
from cabstand.llm.components import connected_components
from cabstand.llm.scratch import keep, scratch
from cabstand.llm.skew import with_running_aggregate, with_group_aggregates
from cabstand.session import temporary_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import reference_connected_components, table

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, half of which have the hot key 0."""
    return spark.range(3000, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 40) AS key"
    )


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_group_aggregates_match_window_and_spread_hot_key_across_partitions(
    spark, skewed
):
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        result = with_group_aggregates(
            skewed, ["key"], F.col("id"), {"total": F.sum("id")}
        ).select("id", "total")
        assert_same_rows(
            result, skewed.select("id", F.sum("id").over(Window.partitionBy("key")))
        )
        assert max_partition_size(result) < 750


@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_running_aggregate_matches_window_and_spreads_hot_key_across_partitions(
    spark, skewed, combine
):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = F.when(F.col("id") % 997 < 3, F.col("id"))
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        result = with_running_aggregate(skewed, "key", ["id"], combine, value, keep)
        assert_same_rows(
            result, skewed.withColumn("running", combine(value).over(window))
        )
        assert (
            max_partition_size(result.filter("key = 0 and nvl(running, 0) >= 0")) < 1500
        )


@pytest.mark.parametrize("block_links", [2, components.BLOCK_LINKS])
def test_connected_components_of_path_star_and_random_graphs(
    spark, monkeypatch, block_links
):
    monkeypatch.setattr(components, "BLOCK_LINKS", block_links)
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(40)] + [
        (99, node) for node in range(50, 100)
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    expected = [
        (node, label)
        for node, label in enumerate(reference_connected_components(300, edges))
        if node != label
    ]
    assert_same_rows(
        connected_components(table(spark, edges, "node long, other long"), keep),
        expected,
    )


def test_rechunk_splits_and_merges_batches_by_size_and_preserves_rows():
    texts = ["a" * size for size in (2, 2, 500, 2, 42, 42, 42, 2)]
    parts = texts[:1], [], texts[1:5], texts[5:]
    batches = [pa.record_batch({"text": pa.array(part, pa.string())}) for part in parts]
    chunks = [chunk["text"].to_pylist() for chunk in rechunk(batches, 100)]
    assert sum(chunks, []) == texts and list(map(len, chunks)) == [3, 3, 2]


def test_scratch_tables_are_deleted_on_exit_and_kept_tables_persist(spark):
    with scratch(spark) as materialise:
        temp_df = materialise(spark.range(5))
        persisted_df = keep(temp_df)
    assert (
        not any(Path(urlparse(file).path).exists() for file in temp_df.inputFiles())
        and persisted_df.count() == 5
    )
