"""Compute the three daily result tables from the trip table, as a scheduled daily run or a backfill."""

from collections.abc import Container, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.date_range import ALL_DATES, ONE_DAY, DateRange, days_in_months
from cabstand.functions.dates import day_and_month
from cabstand.operators.extracts import trip_extract
from cabstand.operators.trips import filter_trips_by_date
from cabstand.operators.vendors import (
    compute_late_trip_corrections,
    filter_on_time_trips,
    vendor_daily_mean,
)
from cabstand.operators.zones import zone_daily_activity
from cabstand.schemas import (
    DATE,
    EXTRACT,
    EXTRACT_KEYS,
    TRIPS,
    VENDOR_MEANS,
    ZONE_ACTIVITY,
    build_schema,
)
from cabstand.session import alongside, create_small_dataframe
from cabstand.sinks.dated_table import DatedTable
from cabstand.sinks.results import write_result
from cabstand.sources.tables import read_with_required_columns, read_parquet
from cabstand.storage import Storage

CALENDAR_SCHEMA = build_schema(service_date=DATE)


class MissingInputError(LookupError):
    """Raised when the source month required by a scheduled run has not been delivered."""


@dataclass(frozen=True)
class CountingOptions:
    """Overrides for the default aggregation rules of the published metrics.

    ``strict_date`` assigns a trip to its actual pickup date, ``all_zones`` also includes zones with no
    intra-zone trips, and ``keep_null_keys`` keeps trips with a null key in the extract.
    """

    strict_date: bool = False
    all_zones: bool = False
    keep_null_keys: bool = False


@dataclass(frozen=True)
class DailyResults:
    """The three daily output tables, stored as CSV with headers, partitioned by date and sorted by key."""

    vendor_means: DatedTable
    zone_activity: DatedTable
    extracts: DatedTable

    @classmethod
    def at(cls, spark: SparkSession, output: str) -> "DailyResults":
        def build_table(name: str, schema: StructType, **options: object) -> DatedTable:
            return DatedTable(
                spark, f"{output}/{name}", schema, file_format="csv", **options
            )

        return cls(
            build_table("vendor_means", VENDOR_MEANS, order=["vendorid"], summary=True),
            build_table(
                "zone_activity", ZONE_ACTIVITY, order=["locationid"], summary=True
            ),
            build_table("extracts", EXTRACT, order=EXTRACT_KEYS),
        )

    def recompute(
        self,
        trips_df: DataFrame,
        dates: Container[date],
        rules: CountingOptions = CountingOptions(),
    ) -> None:
        """Overwrite the partitions for ``dates`` from all their trips, clearing dates that no longer have rows."""
        with alongside(
            trips_df.sparkSession,
            lambda: self.vendor_means.replace(vendor_daily_mean(trips_df), dates),
            lambda: self.zone_activity.replace(
                zone_daily_activity(trips_df, rules.all_zones), dates
            ),
        ):
            self.extracts.expecting(trips_df).replace(
                trip_extract(trips_df, rules.keep_null_keys), dates
            )

    def figures_of(self, day: date) -> DataFrame:
        """Return a date's stored results as ``result``, ``item``, ``value`` rows, with a row count for the extract."""
        vendors_df = self.vendor_means.read([day]).select(
            F.lit("vendor_mean"), "vendorid", "total_amount"
        )
        zones_df = self.zone_activity.read([day]).select(
            F.lit("zone_activity"), "locationid", "count"
        )
        extract_df = self.extracts.read([day]).select(
            F.lit("extract"), F.lit(0), F.count("*")
        )
        metrics_df = (
            vendors_df.union(zones_df).union(extract_df).toDF("result", "item", "value")
        )
        return metrics_df.select(F.lit(day).alias("service_date"), "*")

    def sizes_of(self, days: Iterable[date]) -> DataFrame:
        """Return the stored row and trip counts for each of ``days``, with zeros for empty dates."""
        days = set(days)
        calendar_df = create_small_dataframe(
            self.extracts.spark,
            ({"service_date": day} for day in days),
            CALENDAR_SCHEMA,
        )
        vendors_by_date, zones_by_date, extracts_by_date = (
            table.read(days).groupBy("service_date")
            for table in (self.vendor_means, self.zone_activity, self.extracts)
        )
        for counts_df in (
            vendors_by_date.agg(F.count("*").alias("vendor_rows")),
            zones_by_date.agg(
                F.count("*").alias("zone_rows"), F.sum("count").alias("zone_trips")
            ),
            extracts_by_date.agg(
                F.count("*").alias("extract_rows"),
                F.sum("counts").alias("extract_trips"),
            ),
        ):
            calendar_df = calendar_df.join(counts_df, "service_date", "left")
        return calendar_df.fillna(0)


def run_daily(
    spark: SparkSession,
    trips: str,
    output: str,
    logical_date: date,
    rules: CountingOptions = CountingOptions(),
) -> DataFrame:
    """Compute, write and return the results for the day before ``logical_date``.

    A retry overwrites that day's partitions. Other dates are unchanged.
    """
    day = logical_date - ONE_DAY
    trips_df = read_parquet(spark, trips, TRIPS)
    if trips_df.filter(F.col("source_month") == F.lit(day.replace(day=1))).isEmpty():
        raise MissingInputError(
            f"{trips} holds no trips of {day:%Y-%m}, which the run for {day} needs"
        )
    results = DailyResults.at(spark, output)
    results.recompute(
        filter_trips_by_date(trips_df, DateRange(day, day), rules.strict_date),
        [day],
        rules,
    )
    return results.figures_of(day)


def backfill(
    spark: SparkSession,
    trips: str,
    output: str,
    dates: DateRange = ALL_DATES,
    run_id: str | None = None,
    months_per_step: int = 12,
    rules: CountingOptions = CountingOptions(),
) -> DataFrame:
    """Recompute the results for ``dates``, and return daily row and trip counts for the months found.

    Each step processes its dates as one batch. Rerunning after an interruption gives the same results;
    reusing the ``run_id`` also skips completed steps.
    """
    trips_df = read_parquet(spark, trips, TRIPS)
    results = DailyResults.at(spark, output)
    storage = Storage(spark)
    days = days_in_months(trips_df, "source_month", dates)
    boundaries = sorted({day.replace(day=1) for day in days})[
        months_per_step::months_per_step
    ]
    for start, end in zip(
        [dates.start, *boundaries],
        [*(boundary - ONE_DAY for boundary in boundaries), dates.end],
    ):
        marker_path = f"{output}/_backfills/{run_id}/{start or 'first'}_{end or 'last'}"
        if run_id and storage.exists(marker_path):
            continue
        step_dates = DateRange(start, end)
        results.recompute(
            filter_trips_by_date(trips_df, step_dates, rules.strict_date),
            step_dates,
            rules,
        )
        if run_id:
            storage.write_bytes(marker_path, b"")
    return results.sizes_of(days)


def publish_on_time_means(
    spark: SparkSession, trips: str, output: str, dates: DateRange = ALL_DATES
) -> None:
    """Write the vendor means as of each date's scheduled run, excluding late-arriving trips."""
    on_time_df = filter_on_time_trips(
        filter_trips_by_date(
            read_with_required_columns(spark, trips, TRIPS.names), dates
        )
    )
    DailyResults.at(spark, output).vendor_means.replace(
        vendor_daily_mean(on_time_df), dates
    )


def refresh_late_trips(
    spark: SparkSession, trips: str, output: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Upsert vendor means corrected for late-arriving trips, and return each mean before and after.

    Dates without late trips are not rewritten. The corrections are saved as ``late_corrections``. Detecting late
    trips requires ``landed_at``, so a table without it, such as one ingested from monthly files, is rejected.
    """
    corrections_df = compute_late_trip_corrections(
        filter_trips_by_date(
            read_with_required_columns(spark, trips, TRIPS.names), dates
        )
    )
    stored_df = write_result(corrections_df, output, "late_corrections")
    updates_df = stored_df.withColumns(
        {**day_and_month(), "total_amount": F.col("final_mean")}
    )
    DailyResults.at(spark, output).vendor_means.upsert(
        updates_df, ["service_date", "vendorid"]
    )
    return stored_df
