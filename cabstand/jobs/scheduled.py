"""Scheduled job that updates the vendor and zone stores and publishes the daily extract from monthly files."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.date_range import ONE_DAY, DateRange
from cabstand.jobs.daily import MissingInputError
from cabstand.jobs.extracts import publish_extracts_from_counts
from cabstand.jobs.ingest import count_trips, filter_valid_trip_counts
from cabstand.jobs.items import VENDOR_JOB, ZONE_JOB, ItemJob
from cabstand.schemas import EXTRACT_KEYS
from cabstand.session import alongside, cached
from cabstand.sinks.extract_files import read_published_extracts
from cabstand.sinks.keyed_store import vendor_store, zone_store
from cabstand.sources.csv_lines import get_readable_files, get_rejected_source
from cabstand.sources.file_kinds import EXTRACT_NAME_FORMAT, MONTHLY_TRIP_FILES
from cabstand.sources.lines import read_lines


@dataclass(frozen=True)
class OutputPaths:
    """Paths to the two keyed stores and the published extracts directory."""

    vendor_items: str
    zone_items: str
    extracts: str


def publish_daily(
    spark: SparkSession, source: str, to: OutputPaths, logical_date: date
) -> DataFrame:
    """Update both stores and publish the extract for the day before ``logical_date``, and return their contents.

    The monthly files are parsed once with all columns. Each store then reparses only the rejected lines, because
    errors in columns it does not read do not affect it. The result and the three quarantine outputs therefore match
    those of running the three jobs separately. Other dates are unchanged, and a retry completes an interrupted run.

    Raises ``MissingInputError`` without modifying any destination if the month has no readable file.
    """
    service_date = logical_date - ONE_DAY
    dates = DateRange(service_date, service_date)
    files = read_lines(spark, source, MONTHLY_TRIP_FILES, dates)
    publish_dates = (
        []
        if get_readable_files(files, MONTHLY_TRIP_FILES).isEmpty()
        else [service_date]
    )
    with cached(
        count_trips(files, MONTHLY_TRIP_FILES, ["vendorid", *EXTRACT_KEYS], dates)
    ) as counts_df:

        def update_store(job: ItemJob, store_path: str) -> None:
            reparsed_df = job.count(get_rejected_source(files, counts_df), dates)
            job.store(
                filter_valid_trip_counts(counts_df).unionByName(
                    reparsed_df, allowMissingColumns=True
                ),
                files,
                store_path,
            )

        with alongside(
            spark,
            partial(update_store, VENDOR_JOB, to.vendor_items),
            partial(update_store, ZONE_JOB, to.zone_items),
        ):
            publish_extracts_from_counts(counts_df, files, to.extracts, publish_dates)
    if not publish_dates:
        raise MissingInputError(
            f"{source} holds no readable monthly file of {service_date:%Y-%m}, which the run for {service_date} needs"
        )
    return _read_published_results(spark, to, service_date)


def _read_published_results(
    spark: SparkSession, to: OutputPaths, service_date: date
) -> DataFrame:
    """Read both stores in full and the extract for ``service_date`` as ``result``, ``item`` and ``value`` rows."""

    def select_metrics(
        df: DataFrame, result_name: str, item_col: str, value_col: str, *extra_cols: str
    ) -> DataFrame:
        numeric_cols = F.col(item_col).cast("long").alias("item"), F.col(
            value_col
        ).cast("double").alias("value")
        return df.select(
            F.lit(result_name).alias("result"),
            "service_date",
            *numeric_cols,
            *extra_cols,
        )

    vendors_df = select_metrics(
        vendor_store(spark, to.vendor_items).read(),
        "vendor_mean",
        "vendorid",
        "total_amount",
        "id",
    )
    zones_df = select_metrics(
        zone_store(spark, to.zone_items).read(),
        "zone_activity",
        "location",
        "count",
        "id",
    )
    extract_df = read_published_extracts(
        spark, f"{to.extracts}/{EXTRACT_NAME_FORMAT.format(service_date)}"
    )
    extract_metrics_df = select_metrics(
        extract_df, "extract", "row_index", "counts", *EXTRACT_KEYS
    )
    return vendors_df.union(zones_df).unionByName(
        extract_metrics_df, allowMissingColumns=True
    )
