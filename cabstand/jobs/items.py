"""Update the keyed vendor and zone stores, and export their items."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.date_range import ALL_DATES, DateRange
from cabstand.jobs.ingest import count_trips, filter_valid_trip_counts
from cabstand.operators.items import vendor_items, zone_items
from cabstand.operators.trips import filter_trips_by_date
from cabstand.operators.vendors import vendor_daily_mean, vendor_mean_of_counted
from cabstand.operators.zones import zone_activity_of_counted, zone_daily_activity
from cabstand.schemas import PICKUP, TRIPS
from cabstand.session import alongside, cached, checkpoint
from cabstand.sinks.item_export import FolderWriter, ItemWriter, export_items
from cabstand.sinks.keyed_store import KeyedStore, vendor_store, zone_store
from cabstand.sinks.quarantine import get_quarantine_path, quarantine_rejected_lines
from cabstand.sources.file_kinds import MONTHLY_TRIP_FILES
from cabstand.sources.lines import FileLines, read_lines
from cabstand.sources.tables import read_parquet
from cabstand.storage import Storage


@dataclass(frozen=True)
class ItemJob:
    """A job that builds one store's items from monthly files, validating only the pickup and ``columns`` fields."""

    columns: tuple[str, ...]
    summarise: Callable[[DataFrame], DataFrame]
    as_items: Callable[[DataFrame], DataFrame]
    open_store: Callable[[SparkSession, str], KeyedStore]

    def count(self, files: FileLines, dates: DateRange) -> DataFrame:
        """Count the trips within ``dates`` by this job's columns, along with the rejected lines."""
        return count_trips(
            files,
            MONTHLY_TRIP_FILES.reading(PICKUP, *self.columns),
            self.columns,
            dates,
        )

    def store(self, counts_df: DataFrame, files: FileLines, store: str) -> DataFrame:
        """Upsert items built from trip counts, quarantine the rejected lines, and return all stored items."""
        spark = counts_df.sparkSession
        item_store = self.open_store(spark, store)
        quarantine_path = get_quarantine_path(store)
        with cached(counts_df), alongside(
            spark,
            lambda: quarantine_rejected_lines(
                counts_df, files, MONTHLY_TRIP_FILES, quarantine_path
            ),
        ):
            item_store.upsert(
                self.as_items(self.summarise(filter_valid_trip_counts(counts_df)))
            )
        return item_store.read()


VENDOR_JOB = ItemJob(
    ("vendorid", "total_amount"), vendor_mean_of_counted, vendor_items, vendor_store
)
ZONE_JOB = ItemJob(
    ("pulocationid", "dolocationid"), zone_activity_of_counted, zone_items, zone_store
)


def update_vendor_items(
    spark: SparkSession, source: str, store: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Upsert each vendor's daily mean trip amount from monthly files, and return all stored items."""
    files = read_lines(spark, source, MONTHLY_TRIP_FILES, dates)
    return VENDOR_JOB.store(VENDOR_JOB.count(files, dates), files, store)


def update_zone_items(
    spark: SparkSession, source: str, store: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Upsert each zone's daily trip count from monthly files, and return all stored items."""
    files = read_lines(spark, source, MONTHLY_TRIP_FILES, dates)
    return ZONE_JOB.store(ZONE_JOB.count(files, dates), files, store)


def rebuild_zone_items(
    spark: SparkSession, trips: str, store: str, dates: DateRange
) -> DataFrame:
    """Recompute the zone items for ``dates``, delete stale ones, and return all stored items."""
    item_store = zone_store(spark, store)
    activity_df = zone_daily_activity(
        filter_trips_by_date(read_parquet(spark, trips, TRIPS), dates)
    )
    item_store.replace_range(zone_items(activity_df), dates)
    return item_store.read()


def catch_up_vendor_items(spark: SparkSession, trips: str, store: str) -> DataFrame:
    """Backfill vendor items for dates that have none in the store, and return the new items.

    If the trip table is partitioned by service date, only the partitions for those dates are read.
    """
    item_store = vendor_store(spark, store)
    unprocessed_df = filter_trips_by_date(read_parquet(spark, trips, TRIPS)).filter(
        ~F.col("service_date").isin(item_store.dates())
    )
    new_items_df = checkpoint(vendor_items(vendor_daily_mean(unprocessed_df)))
    item_store.add(new_items_df)
    return new_items_df


def export_daily_items(
    spark: SparkSession,
    trips: str,
    writer_factory: Callable[[str], ItemWriter],
    dates: DateRange = ALL_DATES,
) -> None:
    """Export the items for ``dates`` to external stores. ``writer_factory`` receives ``"vendor"`` or ``"zone"``."""
    trips_df = filter_trips_by_date(read_parquet(spark, trips, TRIPS), dates)
    vendors_df = vendor_items(vendor_daily_mean(trips_df))
    zones_df = zone_items(zone_daily_activity(trips_df))
    with alongside(
        spark, lambda: export_items(vendors_df, partial(writer_factory, "vendor"))
    ):
        export_items(zones_df, partial(writer_factory, "zone"))


def export_items_to_folder(
    spark: SparkSession, trips: str, folder: str, dates: DateRange = ALL_DATES
) -> None:
    """Export the items for ``dates`` as JSON Lines, under ``vendor`` and ``zone`` in a shared folder."""
    root = Storage(spark).qualified(folder)
    export_daily_items(
        spark, trips, lambda store: FolderWriter(f"{root}/{store}"), dates
    )
