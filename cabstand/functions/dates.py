"""Date arithmetic on timezone-naive timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.schemas import DROPOFF, PICKUP


def service_date(source_month: Column, pickup: Column) -> Column:
    """Derive the date that assigns a trip to a daily run: the pickup's day of month in the source file's month.

    A pickup on 28 November in the January file is assigned to 28 January. The result is null when the
    pickup is null or the file's month has no such day.
    """
    candidate_date = F.date_add(source_month, F.dayofmonth(pickup) - 1)
    return F.when(candidate_date <= F.last_day(source_month), candidate_date)


def day_and_month(date_column: str = "service_date") -> dict[str, Column]:
    """Return the ``day`` and ``month`` columns included in every daily result."""
    return {"day": F.dayofmonth(date_column), "month": F.month(date_column)}


def trip_seconds() -> Column:
    """Return dropoff minus pickup in wall-clock seconds, ignoring daylight saving time."""
    return (F.col(DROPOFF) - F.col(PICKUP)).cast("long")
