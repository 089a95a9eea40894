"""Date ranges that limit which dates a job processes."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def month_end(day: date) -> date:
    """Return the last day of ``day``'s month."""
    return (
        day.replace(day=31)
        if day.month == 12
        else day.replace(month=day.month + 1, day=1) - ONE_DAY
    )


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. A bound of ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"The range starts on {self.start}, after its end on {self.end}"
            )

    def __contains__(self, day: date | None) -> bool:
        return day is not None and (self.start or day) <= day <= (self.end or day)

    def covers(self, day: Column) -> Column:
        """Return the column equivalent of ``in``, in a form that supports predicate pushdown."""
        if self.start and self.end:
            return day.between(self.start, self.end)
        if self.start:
            return day >= self.start
        return day <= self.end if self.end else day.isNotNull()

    def whole_months(self) -> "DateRange":
        """Return this range expanded to month boundaries."""
        return DateRange(
            self.start and self.start.replace(day=1), self.end and month_end(self.end)
        )


ALL_DATES = DateRange()


def distinct_dates(df: DataFrame, day: Column | str) -> list[date | None]:
    """Collect the distinct values of ``day``. The result size is bounded by the date span, not the row count."""
    return [row[0] for row in df.select(day).distinct().collect()]


def days_in_months(
    df: DataFrame, date_column: str, date_range: DateRange = ALL_DATES
) -> list[date]:
    """Return all dates of the months present in ``date_column``, sorted and limited to ``date_range``."""
    day = F.col(date_column)
    months = distinct_dates(
        df.filter(date_range.whole_months().covers(day)), F.trunc(day, "month")
    )
    days = (
        month + ONE_DAY * offset
        for month in sorted(months)
        for offset in range(month_end(month).day)
    )
    return [day for day in days if day in date_range]
