"""Seeded train/test splits that depend only on row keys, not on row order or file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.ranks import find_values_at_ranks

TRAIN = "train"
TEST = "test"

# Default seed and test set percentage for all splits.
SPLIT_SEED = 40
TEST_PERCENT = 30


def hash_split(
    key: Column, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT
) -> Column:
    """Assign about ``test_percent`` percent of keys to ``test`` and the rest to ``train``.

    Assignments are stable as the table grows, and any tool that supports MD5 can reproduce the split.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return F.when(bucket < test_percent, TEST).otherwise(TRAIN)


def exact_split(
    df: DataFrame,
    key: str = "row_id",
    seed: int = SPLIT_SEED,
    test_percent: int = TEST_PERCENT,
) -> DataFrame:
    """Add a ``split`` column that assigns ``test_percent`` percent of the rows, rounded up, to the test set.

    Rows are hashed by their unique integer ``key``, and the lowest hashes form the test set. The hash
    is one-to-one on 64-bit values, so there are no ties. Rows are neither sorted nor shuffled.
    """
    key_hash = F.xxhash64(F.lit(seed), F.col(key).cast("long")).cast("decimal(20,0)")
    row_count, min_hash, max_hash = df.agg(
        F.count("*"), F.min(key_hash), F.max(key_hash)
    ).first()
    last_test_rank = (row_count * test_percent + 99) // 100 - 1
    if last_test_rank < 0:
        return df.withColumn("split", F.lit(TRAIN))
    cutoff, _ = find_values_at_ranks(
        df, key_hash, (last_test_rank, last_test_rank), (min_hash, max_hash)
    )
    return df.withColumn(
        "split", F.when(key_hash <= F.lit(cutoff), TEST).otherwise(TRAIN)
    )


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is ``train``."""
    return df.filter(F.col("split") == TRAIN)


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is ``test``."""
    return df.filter(F.col("split") == TEST)
