"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016)."""

import hashlib
import math
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.batches import unique_column_name

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast lookup table while still allowing 100 slots each for 10,000 shards.
MAX_SLOTS = 1 << 20

Shards = Iterable[str] | Mapping[str, int]


def generate_shard_names(num_shards: int) -> list[str]:
    """Return ``num_shards`` shard names. Existing names are stable as the shard count grows."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_slot_table(shards: Shards, slots: int = DEFAULT_SLOTS) -> list[str]:
    """Build the slot-to-shard lookup table. ``shards`` holds names, or maps names to integer weights.

    Slots are assigned by weighted round-robin, each shard taking the next free slot in its own permutation, so
    the allocation is balanced to within one round. A permutation depends only on the shard name, so adding or
    removing a shard reassigns few slots among the others.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime up to {MAX_SLOTS}, not {slots}")
    if not weights or min(weights.values()) < 1 or sum(weights.values()) > slots:
        raise ValueError(
            f"Shards need positive weights that add up to between 1 and {slots}"
        )

    schedule = [name for name in sorted(weights) for _ in range(weights[name])]
    permutations = {name: _slot_permutation(name, slots) for name in weights}
    slot_to_shard: dict[int, str] = {}
    for step in range(slots):
        name = schedule[step % len(schedule)]
        slot_to_shard[
            next(slot for slot in permutations[name] if slot not in slot_to_shard)
        ] = name
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, broadcasting the lookup table to avoid a shuffle.

    Assignment depends only on ``key`` cast to a string, not on its type, other columns or other rows. Equal keys
    map to the same shard, as do all null keys. Existing ``slot`` or ``shard`` columns are overwritten.
    """
    slot_col = unique_column_name(df, "_slot")
    shard_col = unique_column_name(df, "_shard")
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({slot_col: range(slots), shard_col: build_slot_table(shards, slots)})
    )
    key_slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots))
    joined_df = df.join(F.broadcast(lookup_df), key_slot == F.col(slot_col))
    return joined_df.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col)}
    ).drop(slot_col, shard_col)


def write_shards(
    df: DataFrame,
    path: str,
    shards: Shards,
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory ``path``, and return ``n_rows`` per shard.

    A shard skewed by a hot key is split across several write tasks.
    """
    sharded_df = assign_shards(df, shards, key, slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written_df = df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(F.count("*").alias("n_rows"))


def _slot_permutation(shard_name: str, slots: int) -> Iterator[int]:
    """Return a shard's slot permutation. Any stride visits every slot once because ``slots`` is prime."""
    digest = hashlib.sha256(shard_name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))
