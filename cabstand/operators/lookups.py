"""Joins between a large, skewed table and a lookup table that is usually small but grows with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.session import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
SALTS = 32


class Lookup:
    """A checkpointed lookup table that chooses a join strategy from its size.

    A small table is broadcast to avoid a shuffle. A large one uses a salted sort-merge join, so that rows
    with a hot key are spread across tasks.
    """

    def __init__(self, table: DataFrame):
        self._table = checkpoint(table)
        self.rows, size_bytes = self._table.agg(
            F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()
        self._small = (size_bytes or 0) <= MAX_BROADCAST_BYTES

    def join(
        self, rows: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup table; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self._small:
            return rows.join(F.broadcast(self._table), list(join_keys), how)
        salt_column = "_salt" + "_" * max(map(len, rows.columns))
        # Salting by partition id spreads even identical rows and is deterministic across task retries.
        salted_df = rows.withColumn(salt_column, F.spark_partition_id() % SALTS)
        replicated_df = self._table.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*join_keys, salt_column], how
        ).drop(salt_column)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` through a single-use :class:`Lookup`."""
    return Lookup(lookup_df).join(rows, join_keys, how)
