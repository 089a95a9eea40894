"""Assign service dates and ids to trips, and report trips picked up outside their source month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.date_range import ALL_DATES, DateRange
from cabstand.functions.dates import service_date
from cabstand.functions.keys import DIGEST_COLUMNS
from cabstand.operators.numbering import number_duplicates
from cabstand.schemas import KEYED_TRIPS, PICKUP, TRIP_RECORD, TRIPS
from cabstand.session import checkpoint


def with_service_date(trips: DataFrame, strict_date: bool = False) -> DataFrame:
    """Add ``service_date``, the date a trip is reported under, unless the column already exists.

    With ``strict_date``, always set it to the actual pickup date, regardless of the source month.
    """
    if strict_date:
        return trips.withColumn("service_date", F.col(PICKUP).cast("date"))
    if "service_date" in trips.columns:
        return trips
    return trips.withColumn(
        "service_date", service_date(F.col("source_month"), F.col(PICKUP))
    )


def filter_trips_by_date(
    trips: DataFrame, dates: DateRange = ALL_DATES, strict_date: bool = False
) -> DataFrame:
    """Return the trips whose ``service_date`` is within ``dates``."""
    if dates != ALL_DATES and not strict_date:
        # A filter on the derived date cannot be pushed down to the scan, but one on the source month can.
        trips = trips.filter(dates.whole_months().covers(F.col("source_month")))
    return with_service_date(trips, strict_date).filter(
        dates.covers(F.col("service_date"))
    )


def assign_new_trip_ids(
    trips: DataFrame, existing_trips: DataFrame | None = None
) -> DataFrame:
    """Return trips not in ``existing_trips``, with a surrogate ``trip_id`` because the source has no key.

    Duplicates are numbered in arrival order, after existing rows, so new batches never change earlier ids.
    A duplicate with the same ``landed_at`` as an existing row is treated as that row.
    """
    content_columns = ["source_month", *TRIP_RECORD.names]
    if existing_trips is None:
        numbered_df = number_duplicates(trips, content_columns, order=["landed_at"])
    else:
        existing_trips = existing_trips.select(TRIPS.names)
        new_trips = checkpoint(trips.select(TRIPS.names).exceptAll(existing_trips))
        combined_df = existing_trips.withColumn("fresh", F.lit(False)).union(
            new_trips.withColumn("fresh", F.lit(True))
        )
        numbered_df = number_duplicates(
            combined_df, content_columns, order=["fresh", "landed_at"]
        ).filter("fresh")
    trip_id = F.concat_ws(
        "-", *map(F.hex, DIGEST_COLUMNS), F.col("occurrence").cast("string")
    )
    return (
        with_service_date(numbered_df)
        .withColumn("trip_id", trip_id)
        .select(KEYED_TRIPS.names)
    )


def count_out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Count the trips picked up outside their source month.

    Such a trip is ``misdated`` if its day of month exists in the source month, and ``lost`` otherwise.
    """
    return (
        with_service_date(trips)
        .withColumn("pickup_month", F.trunc(F.col(PICKUP).cast("date"), "month"))
        .filter(F.col("pickup_month") != F.col("source_month"))
        .groupBy("source_month", "pickup_month")
        .agg(
            F.count("*").alias("trip_count"),
            F.count("service_date").alias("misdated"),
            F.count_if(F.isnull("service_date")).alias("lost"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
