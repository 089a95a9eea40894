"""Streaming updates to the trip table and the daily results.

Trips can arrive weeks late or have timestamps that are off by decades, so no stream uses a watermark. Streaming
state is limited to daily aggregates, which bounds it to one row per date and vendor or zone.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.jobs.daily import DailyResults
from cabstand.jobs.ingest import ingested_trips_table, load_trip_files
from cabstand.models.duration import get_latest_model
from cabstand.models.evaluation import errors_by_date
from cabstand.operators.extracts import merge_extract_rows, to_extract_rows
from cabstand.operators.items import vendor_items
from cabstand.operators.vendors import vendor_daily_mean
from cabstand.operators.zones import zone_daily_activity
from cabstand.schemas import (
    DAILY_MODEL_ERRORS,
    EXTRACT,
    INT,
    SAVED_MODELS,
    TRIPS,
    ZONE_ACTIVITY,
    build_schema,
)
from cabstand.sinks.dated_table import DatedTable
from cabstand.sinks.keyed_store import KeyedStore, vendor_store
from cabstand.sources.file_kinds import MONTHLY_TRIP_FILES
from cabstand.sources.lines import FileLines
from cabstand.sources.tables import read_parquet
from cabstand.storage import Storage
from cabstand.streaming.feed import Feed

# Trips are partially aggregated before the shuffle, so a few state store partitions suffice at any volume.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}


def follow_trip_files(spark: SparkSession, feed: Feed, table: str) -> StreamingQuery:
    """Load monthly files into the trip table as they arrive. A replayed file replaces its own rows."""
    return feed.start_on_files(
        spark, MONTHLY_TRIP_FILES, lambda files, _: load_trip_files(files, table)
    )


def follow_daily_results(
    spark: SparkSession, feed: Feed, table: str, output: str
) -> StreamingQuery:
    """Load monthly files as they arrive, and recompute the three daily results for the affected dates.

    A date is affected if it has trips in either the current or the previous load of a file.
    """
    trips = ingested_trips_table(spark, table)
    results = DailyResults.at(spark, output)
    storage = Storage(spark)

    def refresh_results(files: FileLines, batch_id: int) -> None:
        batch_files = MONTHLY_TRIP_FILES.with_file_date(files.paths)
        state_path = f"{feed.progress}/earlier_dates/{batch_id}.json"
        # Persist the previous dates first: loading deletes a file's old rows, so a retry could not recover them.
        if (previous_dates := storage.find_json(state_path)) is None:
            previous_dates = sorted(
                day.isoformat() for day in trips.dates_of_files(batch_files) if day
            )
            storage.write_json(state_path, previous_dates)
        load_trip_files(files, table)
        affected_dates = {
            *map(date.fromisoformat, previous_dates),
            *trips.dates_of_files(batch_files),
        } - {None}
        results.recompute(trips.read(affected_dates), affected_dates)

    return feed.start_on_files(spark, MONTHLY_TRIP_FILES, refresh_results)


def follow_vendor_items(spark: SparkSession, feed: Feed, store: str) -> StreamingQuery:
    """Upsert the vendor items changed by incoming trips."""
    item_store = vendor_store(spark, store)
    # A late-arriving vendor shifts the other item ids for its date, so items are rebuilt in complete output mode.
    return feed.start(
        vendor_daily_mean(feed.read(spark, TRIPS)),
        lambda daily_means, _: item_store.upsert(
            item_store.changes(vendor_items(daily_means))
        ),
        "complete",
        SMALL_STATE_CONF,
    )


def follow_zone_activity(spark: SparkSession, feed: Feed, store: str) -> StreamingQuery:
    """Upsert daily zone activity. Every zone is aggregated in state, but only emitted once it qualifies."""
    activity = zone_daily_activity(feed.read(spark, TRIPS))
    return feed.start(
        activity,
        _make_upsert_callback(get_zone_activity_store(spark, store)),
        "update",
        SMALL_STATE_CONF,
    )


def follow_model_error(
    spark: SparkSession, feed: Feed, models: str, store: str
) -> StreamingQuery:
    """Monitor the daily error of the latest saved model to detect when retraining is needed.

    The model is selected at startup. If it has changed since the last run, all trips are rescored.
    """
    model = get_latest_model(read_parquet(spark, models, SAVED_MODELS))
    feed = feed.for_version(spark, model.model_id)
    errors = errors_by_date(feed.read(spark, TRIPS), model)
    return feed.start(
        errors,
        _make_upsert_callback(get_model_error_store(spark, store)),
        "update",
        SMALL_STATE_CONF,
    )


def follow_trip_extract(
    spark: SparkSession, feed: Feed, table: str, compact_every: int = 100
) -> StreamingQuery:
    """Append incoming trips to the daily extracts. Use :func:`read_streamed_extract` to read the result.

    An extract is nearly as large as its input, so it is kept in the table rather than in streaming state. Each batch
    appends its partial counts. Every ``compact_every`` batches, partitions spanning multiple batches are compacted.
    """
    feed.claim(spark, table)
    extracts = _get_extract_table(spark, table)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not extracts.has_applied(f"batch-{batch_id}"):
            extracts.append(
                merge_extract_rows(batch_df).withColumn("batch", F.lit(batch_id)),
                change=f"batch-{batch_id}",
            )
        if (batch_id + 1) % compact_every == 0:
            partitions = (
                extracts.read()
                .groupBy("service_date")
                .agg((F.min("batch") < F.max("batch")).alias("mixed"))
            )
            dates = extracts.dates_in(partitions.filter("mixed"))
            extracts.rewrite(
                merge_extract_rows(extracts.read(dates)).withColumn(
                    "batch", F.lit(batch_id)
                ),
                dates,
            )

    return feed.start(to_extract_rows(feed.read(spark, TRIPS)), append_batch)


def get_zone_activity_store(spark: SparkSession, path: str) -> KeyedStore:
    """Return the store that :func:`follow_zone_activity` writes to."""
    return KeyedStore(spark, path, ZONE_ACTIVITY, ["locationid"])


def get_model_error_store(spark: SparkSession, path: str) -> KeyedStore:
    """Return the store that :func:`follow_model_error` writes to."""
    return KeyedStore(spark, path, DAILY_MODEL_ERRORS)


def read_streamed_extract(spark: SparkSession, table: str) -> DataFrame:
    """Read the extracts written by :func:`follow_trip_extract`, aggregated to one row per date and grouping key."""
    return merge_extract_rows(_get_extract_table(spark, table).read())


def _get_extract_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, path, build_schema(EXTRACT, batch=INT))


def _make_upsert_callback(store: KeyedStore) -> Callable[[DataFrame, int], None]:
    return lambda batch_df, _: store.upsert(batch_df)
