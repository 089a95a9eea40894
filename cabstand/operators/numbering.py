"""Exact row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.keys import DIGEST_COLUMNS, content_digest
from cabstand.operators.lookups import lookup_join
from cabstand.session import checkpoint

MAX_WINDOW_ROWS = 500_000


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number within each group of non-null ``keys``, sorted by ascending ``order``.

    A window sorts each group in one task, so it is only used for groups of up to ``MAX_WINDOW_ROWS``. Larger
    groups are range-partitioned, numbered in parallel and returned in consecutive partitions. ``rows``
    is scanned more than once; cache it if it is expensive to compute.
    """
    groups_df = rows.groupBy(*keys).agg(
        (F.count("*") > MAX_WINDOW_ROWS).alias("_crowded")
    )
    hot_keys_df = checkpoint(groups_df.filter("_crowded"))
    if hot_keys_df.isEmpty():
        return _number_by_window(rows, keys, order, output_column)
    flagged_df = lookup_join(rows, hot_keys_df, keys, "left")
    small_groups_df = _number_by_window(
        flagged_df.filter(F.isnull("_crowded")), keys, order, output_column
    )
    large_groups_df = _number_by_ranges(
        flagged_df.filter("_crowded"), keys, order, output_column
    )
    return small_groups_df.select(*rows.columns, output_column).unionByName(
        large_groups_df.select(*rows.columns, output_column)
    )


def number_duplicates(
    rows: DataFrame, content: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Add a hash of the ``content`` columns in ``DIGEST_COLUMNS`` and a one-based ``occurrence`` within each hash.

    Together they form a key that is independent of row order and file layout.
    """
    numbered_df = add_row_number(
        rows.withColumns(content_digest(content)), DIGEST_COLUMNS, order, "occurrence"
    )
    return numbered_df.withColumn("occurrence", F.col("occurrence") + 1)


def _number_by_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order or keys))
    )
    return rows.withColumn(output_column, row_number.cast("long") - 1)


def _number_by_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    # The input partition id breaks ties, so that even identical rows spread over several ranges. Range bounds
    # are resampled on every evaluation; the checkpoint keeps them consistent for the two reads below.
    partitioned_df = checkpoint(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "_origin")
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    range_keys = [*keys, "_range"]
    range_stats_df = partitioned_df.groupBy(*range_keys).agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("rows")
    offsets_df = range_stats_df.select(
        *range_keys, (preceding_rows - F.col("first")).alias("_shift")
    )
    return lookup_join(partitioned_df, offsets_df, range_keys).withColumn(
        output_column, F.col("_serial") + F.col("_shift")
    )
