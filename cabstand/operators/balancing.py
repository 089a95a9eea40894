"""Repartitioning by date before a write, with salting to avoid skew on hot dates."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits of a hot date target at least this many rows, with no more splits than needed to keep every core busy.
MIN_SPLIT_ROWS = 50_000
SPLITS_PER_CORE = 4
# Without row count estimates, each split holds a date's rows from this many input partitions.
TASKS_PER_SPLIT = 32


def rebalance_by_date(
    df: DataFrame, date_column: str, row_counts: Mapping[date | None, int]
) -> DataFrame:
    """Shuffle ``df`` by date, salting dates whose expected ``row_counts`` exceed the target split size.

    Spark splits large partitions further, but measures shuffle bytes and so misses skew from many identical rows.
    """
    if not row_counts:
        salted_df = df.withColumn(
            "_salt", F.floor(F.spark_partition_id() / TASKS_PER_SPLIT)
        )
        return salted_df.hint("rebalance", date_column, "_salt").drop("_salt")
    even_split_rows = sum(row_counts.values()) / (
        SPLITS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    target_rows = max(MIN_SPLIT_ROWS, even_split_rows)
    hot_date_splits = {
        str(day or ""): math.ceil(count / target_rows)
        for day, count in row_counts.items()
        if count > target_rows
    }
    if not hot_date_splits:
        return df.hint("rebalance", date_column)
    split_count_map = F.map_from_arrays(
        F.lit(list(hot_date_splits)), F.lit(list(hot_date_splits.values()))
    )
    date_key = F.coalesce(F.col(date_column).cast("string"), F.lit(""))
    # Salting by partition id spreads even identical rows and is deterministic across task retries.
    salted_df = df.withColumn(
        "_salt", F.spark_partition_id() % F.try_element_at(split_count_map, date_key)
    )
    return salted_df.hint("rebalance", date_column, "_salt").drop("_salt")
