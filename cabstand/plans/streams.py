"""Plans that run each streaming job until it has processed all available data in its source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.jobs.daily import DailyResults
from cabstand.jobs.ingest import ingested_trips_table
from cabstand.plans import sql
from cabstand.plans.daily import TRIP_EXTRACT_SQL, ZONE_DAILY_ACTIVITY_SQL
from cabstand.plans.models import copy_catalogue
from cabstand.plans.scoring import SCORE_REQUESTS_JOB_SQL
from cabstand.plans.stores import copy_of_vendor_store, cast_means_to_double
from cabstand.session import new_workspace_path
from cabstand.sources.tables import get_table_path
from cabstand.streaming import requests, retraining, trips
from cabstand.streaming.feed import Feed


def stream_trip_file_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all monthly files into the trip table and return summary statistics per file."""
    table_path = f"{new_workspace_path(spark)}/trips"
    trips.follow_trip_files(
        spark, _create_feed(spark, tables, "trip_lines"), table_path
    ).awaitTermination()
    return (
        ingested_trips_table(spark, table_path)
        .read()
        .groupBy("file_path", "source_month")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.isnull("service_date")).alias("undated_trips"),
            F.count_distinct("service_date").alias("service_dates"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


STREAM_TRIP_FILE_INGEST_SQL = f"""
WITH {sql.monthly_files_ctes()}
SELECT file_path, source_month, count(*) AS trip_count, count(*) - count(service_date) AS undated_trips,
    count(DISTINCT service_date) AS service_dates, sum(total_amount)::DECIMAL(22, 2) AS total_amount
FROM booked GROUP BY ALL"""


def stream_daily_results(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all monthly files and return the stored daily results' row and trip counts for each date with trips."""
    feed = _create_feed(spark, tables, "trip_lines")
    output = new_workspace_path(spark)
    table = ingested_trips_table(spark, f"{output}/trips")
    trips.follow_daily_results(spark, feed, table.path, output).awaitTermination()
    return DailyResults.at(spark, output).sizes_of(
        day for day in table.stored_dates() if day
    )


STREAM_DAILY_RESULTS_SQL = f"""
WITH {sql.monthly_files_ctes()}, calendar AS (SELECT DISTINCT service_date AS today FROM dated)
{sql.RESULT_SIZES}"""


def stream_vendor_items(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all trips and return the updated vendor store."""
    store = copy_of_vendor_store(spark, tables)
    trips.follow_vendor_items(
        spark, _create_feed(spark, tables, "trips"), store.path
    ).awaitTermination()
    return cast_means_to_double(store.read())


STREAM_VENDOR_ITEMS_SQL = f"WITH {sql.daily_results_ctes()} {sql.UPSERTED_VENDOR_ITEMS}"


def stream_zone_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all trips and return the daily zone activity."""
    store_path = new_workspace_path(spark)
    trips.follow_zone_activity(
        spark, _create_feed(spark, tables, "trips"), store_path
    ).awaitTermination()
    return trips.get_zone_activity_store(spark, store_path).read()


STREAM_ZONE_ACTIVITY_SQL = ZONE_DAILY_ACTIVITY_SQL


def stream_trip_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all trips and return the daily extracts."""
    table_path = new_workspace_path(spark)
    trips.follow_trip_extract(
        spark, _create_feed(spark, tables, "trips"), table_path
    ).awaitTermination()
    return trips.read_streamed_extract(spark, table_path)


STREAM_TRIP_EXTRACT_SQL = TRIP_EXTRACT_SQL


def stream_model_error(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all trips and return the latest model's daily MSE."""
    store_path = new_workspace_path(spark)
    models_path = get_table_path(tables, "saved_models")
    trips.follow_model_error(
        spark, _create_feed(spark, tables, "trips"), models_path, store_path
    ).awaitTermination()
    return trips.get_model_error_store(spark, store_path).read()


STREAM_MODEL_ERROR_SQL = f"""
WITH {sql.SCORED_TRIPS}
SELECT service_date, count(*) AS trip_count, avg((prediction - duration_seconds) ** 2) AS mse
FROM scored WHERE duration_seconds IS NOT NULL GROUP BY service_date"""


def stream_score_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all requests and return the stored predictions."""
    feed = _create_feed(spark, tables, "scoring_requests")
    output = new_workspace_path(spark)
    catalogue_path = get_table_path(tables, "model_packages")
    models_path = get_table_path(tables, "saved_models")
    requests.follow_requests(
        spark, feed, catalogue_path, models_path, output
    ).awaitTermination()
    return requests.read_streamed_predictions(spark, output)


STREAM_SCORE_REQUESTS_SQL = SCORE_REQUESTS_JOB_SQL


def stream_retrain_and_promote(spark: SparkSession, tables: str) -> DataFrame:
    """Retrain on incoming extracts, starting with an empty model store, and return each promotion decision."""
    feed = _create_feed(spark, tables, "extract_lines")
    output = new_workspace_path(spark)
    catalogue_path = copy_catalogue(spark, tables).path
    models_path = f"{output}/saved_models"
    retraining.follow_extracts_and_retrain(
        spark, feed, catalogue_path, models_path, output
    ).awaitTermination()
    return retraining.read_retraining_log(spark, output)


def _create_feed(spark: SparkSession, tables: str, name: str) -> Feed:
    return Feed(get_table_path(tables, name), progress=new_workspace_path(spark))
