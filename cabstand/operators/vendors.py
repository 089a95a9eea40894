"""Aggregate trip amounts by vendor. Means ignore null amounts and include refunds, duplicates and outliers."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cabstand.functions.dates import day_and_month
from cabstand.operators.trips import filter_trips_by_date
from cabstand.schemas import VENDOR_MEANS

# The scheduled run starts at midnight, this many days after the service date.
RUN_DELAY_DAYS = 2


def vendor_daily_mean(trips: DataFrame, strict_date: bool = False) -> DataFrame:
    """Compute the mean trip amount per vendor and date. Supports streaming input."""
    return (
        compute_vendor_daily_totals(trips, strict_date)
        .withColumns(day_and_month())
        .select(VENDOR_MEANS.names)
    )


def vendor_mean_of_counted(counted: DataFrame) -> DataFrame:
    """Compute :func:`vendor_daily_mean` from pre-aggregated rows, weighted by ``copies``."""
    revenue = F.sum(F.col("total_amount") * F.col("copies")).cast("double")
    non_null_count = F.sum(F.when(F.isnotnull("total_amount"), F.col("copies")))
    means_df = _group_by_date_and_vendor(counted).agg(
        F.try_divide(revenue, non_null_count).alias("total_amount")
    )
    return means_df.withColumns(day_and_month()).select(VENDOR_MEANS.names)


def compute_vendor_daily_totals(
    trips: DataFrame, strict_date: bool = False
) -> DataFrame:
    """Compute ``trip_count``, ``revenue`` and the mean ``total_amount`` per vendor and date."""
    return _group_by_date_and_vendor(trips, strict_date).agg(
        F.count("*").alias("trip_count"),
        F.sum("total_amount").alias("revenue"),
        _mean(F.col("total_amount")).alias("total_amount"),
    )


def compute_vendor_monthly_revenue(trips: DataFrame) -> DataFrame:
    """Compute monthly revenue per vendor, with means per active day and per trip, excluding null amounts."""
    revenue = F.sum("revenue")
    return (
        compute_vendor_daily_totals(trips.filter(F.isnotnull("total_amount")))
        .groupBy(F.trunc("service_date", "month").alias("service_month"), "vendorid")
        .agg(
            revenue.cast("decimal(22,2)").alias("revenue"),
            F.count("*").alias("active_days"),
            (revenue.cast("double") / F.count("*")).alias("mean_daily_revenue"),
            (revenue.cast("double") / F.sum("trip_count")).alias("mean_trip_amount"),
        )
    )


def filter_on_time_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that landed before the scheduled run for their service date."""
    return filter_trips_by_date(trips).filter(~_is_late_arrival())


def compute_late_trip_corrections(trips: DataFrame) -> DataFrame:
    """Compute the original and corrected mean for each vendor and date with late-arriving trips."""
    is_late = _is_late_arrival()
    amount = F.col("total_amount")
    return (
        _group_by_date_and_vendor(trips)
        .agg(
            F.count_if(is_late).alias("late_trips"),
            _mean(F.when(~is_late, amount)).alias("first_mean"),
            _mean(amount).alias("final_mean"),
        )
        .filter(F.col("late_trips") > 0)
    )


def _group_by_date_and_vendor(
    trips: DataFrame, strict_date: bool = False
) -> GroupedData:
    dated_trips = filter_trips_by_date(trips, strict_date=strict_date)
    return dated_trips.filter(F.isnotnull("vendorid")).groupBy(
        "service_date", "vendorid"
    )


def _mean(amount: Column) -> Column:
    # Decimal ``avg`` rounds to six places. Dividing an exact sum avoids that and is independent of row order.
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def _is_late_arrival() -> Column:
    is_late = F.col("landed_at").cast("date") >= F.date_add(
        "service_date", RUN_DELAY_DAYS
    )
    return F.coalesce(is_late, F.lit(False))
