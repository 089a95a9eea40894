"""Durations written as text, such as ``0 days 00:06:40`` or ``-1 days +23:59:00``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# An optional signed day count, then HH:MM:SS with up to nine decimals. The sign applies only to the days.
DURATION_PATTERN = (
    r"\A(-?\d{1,5} days \+?)?([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?\z"
)

# Strings that represent a missing duration.
MISSING_DURATION_VALUES = ("", "NaT")


def duration_status(text: Column) -> Column:
    """Classify a duration string as ``ok``, ``missing`` or ``invalid`` (malformed)."""
    return (
        F.when(is_valid_duration(text), "ok")
        .when(is_missing_duration(text), "missing")
        .otherwise("invalid")
    )


def is_missing_duration(text: Column) -> Column:
    """Check whether ``text`` is null or a missing-value placeholder."""
    return text.isNull() | F.trim(text).isin(*MISSING_DURATION_VALUES)


def is_valid_duration(text: Column) -> Column:
    """Check whether ``text`` is a valid duration."""
    return F.trim(text).rlike(DURATION_PATTERN)


def parse_duration(text: Column) -> Column:
    """Parse a duration string into seconds, returning null if it is missing or invalid."""
    return F.when(is_valid_duration(text), parse_valid_duration(text))


def parse_valid_duration(text: Column) -> Column:
    """Parse an already validated duration string into seconds."""
    trimmed = F.trim(text)
    days = F.when(
        text.contains("days"), F.substring_index(trimmed, " ", 1).try_cast("long")
    ).otherwise(0)
    hours, minutes = (
        F.substring(F.substring_index(text, ":", part), -2, 2).try_cast("long")
        for part in (1, 2)
    )
    seconds = F.substring_index(trimmed, ":", -1).try_cast("double")
    return days * SECONDS_PER_DAY + hours * 3600 + minutes * 60 + seconds


def format_duration(seconds: Column) -> Column:
    """Format whole seconds as a duration string; the inverse of :func:`parse_duration`."""
    seconds_of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    days = ((seconds - seconds_of_day) / SECONDS_PER_DAY).cast("long")
    parts = (
        F.floor(seconds_of_day / 3600),
        F.floor(seconds_of_day / 60) % 60,
        seconds_of_day % 60,
    )
    return F.concat(
        days.cast("string"),
        F.when(days < 0, " days +").otherwise(" days "),
        F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts)),
    )
