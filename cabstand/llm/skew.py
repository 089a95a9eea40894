"""Skew-tolerant joins and window aggregates, implemented with DataFrame operations only."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.batches import unique_column_name
from cabstand.llm.scratch import Materializer

# One salt per bit of a long. Adaptive query execution further splits salted groups that are still skewed.
NUM_SALTS = 64


def collect_salts(salt_source: Column) -> Column:
    """Return the ``salts`` aggregate: a bitmask of the salts that a group's ``salt_source`` values hash to."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _salt(salt_source))
    ).alias("salts")


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a per-group summary that includes ``collect_salts(salt_source)``.

    Summary rows are replicated only for the salts present in their group, so small groups add no overhead.
    """
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.getbit("salts", salt) == 1,
    )
    replicated_df = summary_df.withColumn("_salt", F.explode(salts)).drop("salts")
    return (
        df.withColumn("_salt", _salt(salt_source))
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_source: Column,
    aggregates: Mapping[str, Column],
    having: str = "true",
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, keeping groups that have non-null ``keys`` and satisfy ``having``.

    Unlike a window function, this does not shuffle an entire group into one task.
    """
    summary_df = df.groupBy(*keys).agg(
        collect_salts(salt_source),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(df, summary_df.filter(having), keys, salt_source)


def with_running_aggregate(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    value: Column,
    store: Materializer,
) -> DataFrame:
    """Add a ``running`` column: ``agg_func`` (sum, min or max) of ``value`` over preceding rows with the same key.

    The result is null for each key's first row. Rows are range-partitioned evenly, each partition is aggregated,
    and the aggregate of the preceding partitions is prepended as a carry-in row. ``df`` is scanned twice.
    """
    # Range boundaries are resampled on every evaluation, so materialize to keep the partition IDs stable.
    partitioned_df = store(
        df.withColumns({"_value": value, "_origin": F.spark_partition_id()})
        .repartitionByRange(key, *order_by, "_origin")
        .withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    carry_in_df = (
        partitioned_df.groupBy(key, "_range")
        .agg(agg_func(F.col("_value")).alias("_value"))
        .withColumn(
            "_value",
            agg_func(F.col("_value")).over(
                preceding_window.partitionBy(key).orderBy("_range")
            ),
        )
        .filter(F.isnotnull("_value"))
    )
    partition_window = preceding_window.partitionBy(key, "_range").orderBy(
        F.isnotnull("_origin"), *order_by
    )
    return (
        partitioned_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumn("running", agg_func(F.col("_value")).over(partition_window))
        .filter(F.isnotnull("_origin"))
        .select(*df.columns, "running")
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, str, str]:
    """Join ``df`` to ``lookup_df``, matching ``join_key`` to its ``key`` column and avoiding name collisions.

    Returns the joined DataFrame and the names of its two new columns: the join key and a struct of the lookup row.
    """
    key_col = unique_column_name(df, "_key")
    struct_col = unique_column_name(df, "_facts")
    # Precompute the join key; inside the join condition it would be re-evaluated for every sort comparison.
    left_df = df.withColumn(key_col, join_key.cast(lookup_df.schema["key"].dataType))
    right_df = lookup_df.select(
        F.col("key").alias(key_col), F.struct("*").alias(struct_col)
    )
    joined_df = left_df.join(right_df, left_df[key_col] == right_df[key_col], how).drop(
        right_df[key_col]
    )
    return joined_df, key_col, struct_col


def _salt(salt_source: Column) -> Column:
    return F.pmod(F.xxhash64(salt_source), F.lit(NUM_SALTS)).cast("int")
