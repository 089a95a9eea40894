"""Split message text into tokens or whitespace-delimited words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more letters, numbers or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Words are delimited by Unicode whitespace, including non-breaking spaces.
WORD_PATTERN = r"\P{IsWhite_Space}+"


def tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase tokens. Null input yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def words(text: Column) -> Column:
    """Split ``text`` on whitespace, preserving case and punctuation. Null input yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
