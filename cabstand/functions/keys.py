"""Null checks and content hashes over multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_COLUMNS = ("digest_high", "digest_low")


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to Parquet scans."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def content_digest(columns: Sequence[str]) -> dict[str, Column]:
    """Hash the values of ``columns`` into the two ``DIGEST_COLUMNS``.

    Two differently seeded hashes give 128 bits, enough to avoid collisions across trillions of rows. The hash
    skips nulls, so their positions are hashed too; otherwise (1, null) would collide with (null, 1).
    """
    values = ", ".join(columns)
    null_flags = ", ".join(f"{name} IS NULL" for name in columns)
    return dict(
        zip(
            DIGEST_COLUMNS,
            (
                F.expr(f"xxhash64(1, {values}, {null_flags})"),
                F.expr(f"xxhash64(2, {values})"),
            ),
        )
    )
