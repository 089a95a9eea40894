"""Daily results and reports computed directly from the trips table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.jobs import daily, ingest
from cabstand.operators import durations, extracts, trips, vendors, zones
from cabstand.plans import sql
from cabstand.session import new_workspace_path
from cabstand.sources.tables import load_table, get_table_path


def vendor_daily_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean trip amount per vendor and service date."""
    return vendors.vendor_daily_mean(load_table(spark, tables, "trips"))


VENDOR_DAILY_MEAN_SQL = f"WITH {sql.daily_results_ctes()} SELECT * FROM vendor_means"


def vendor_mean_by_pickup_date(spark: SparkSession, tables: str) -> DataFrame:
    """Compute vendor means by actual pickup date, so out-of-month trips do not distort their source month."""
    totals_df = vendors.compute_vendor_daily_totals(
        load_table(spark, tables, "trips"), strict_date=True
    )
    return totals_df.select(
        F.col("service_date").alias("pickup_date"),
        "vendorid",
        "trip_count",
        "total_amount",
    )


VENDOR_MEAN_BY_PICKUP_DATE_SQL = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, vendorid, count(*) AS trip_count,
    {sql.MEAN_AMOUNT} AS total_amount
FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND vendorid IS NOT NULL GROUP BY ALL"""


def vendor_mean_daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly revenue per vendor, with means per active day and per trip."""
    return vendors.compute_vendor_monthly_revenue(load_table(spark, tables, "trips"))


VENDOR_MEAN_DAILY_REVENUE_SQL = f"""
WITH {sql.daily_results_ctes()}
SELECT source_month AS service_month, vendorid, sum(total_amount)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT service_date) AS active_days, revenue::DOUBLE / active_days AS mean_daily_revenue,
    {sql.MEAN_AMOUNT} AS mean_trip_amount
FROM dated WHERE vendorid IS NOT NULL AND total_amount IS NOT NULL GROUP BY source_month, vendorid"""


def zone_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Count daily trips that start or end in each zone, for zones with a same-zone trip on that date."""
    return zones.zone_daily_activity(load_table(spark, tables, "trips"))


ZONE_DAILY_ACTIVITY_SQL = f"WITH {sql.daily_results_ctes()} SELECT * FROM zone_activity"


def zone_daily_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Count pickups, dropoffs and same-zone trips per zone and date."""
    return zones.compute_zone_daily_flows(load_table(spark, tables, "trips"))


ZONE_DAILY_FLOWS_SQL = f"WITH {sql.daily_results_ctes()} SELECT * FROM zone_flows"


def busiest_zones_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten zones by trip count for each date."""
    return zones.get_busiest_zones(load_table(spark, tables, "trips"))


BUSIEST_ZONES_DAILY_SQL = f"""
WITH {sql.daily_results_ctes()}
SELECT service_date,
    (row_number() OVER (PARTITION BY service_date ORDER BY trip_count DESC, locationid))::INT AS place,
    locationid, trip_count, trip_count / all_trips AS share
FROM zone_flows JOIN (SELECT service_date, count(*) AS all_trips FROM dated GROUP BY ALL) USING (service_date)
QUALIFY place <= 10"""


def trip_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Build the training extract for all dates."""
    return extracts.trip_extract(load_table(spark, tables, "trips"))


TRIP_EXTRACT_SQL = f"WITH {sql.daily_results_ctes()} SELECT * FROM extracts"


def trip_extract_lossless(spark: SparkSession, tables: str) -> DataFrame:
    """Build an extract by actual pickup date that keeps every trip, including those with null keys."""
    extract = extracts.trip_extract(
        load_table(spark, tables, "trips"), keep_null_keys=True, strict_date=True
    )
    return extract.withColumnRenamed("service_date", "pickup_date")


TRIP_EXTRACT_LOSSLESS_SQL = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, day(tpep_pickup_datetime)::INT AS day, {sql.EXTRACT_KEYS},
    month(tpep_pickup_datetime)::INT AS month, count(*) AS counts
FROM trips GROUP BY ALL"""


def extract_loss_report(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile daily trip counts with extract row counts, reporting dropped and merged trips."""
    return extracts.compute_extract_losses(load_table(spark, tables, "trips"))


EXTRACT_LOSS_REPORT_SQL = f"""
WITH {sql.daily_results_ctes()},
all_trips AS (
    SELECT service_date, count(*) AS trip_count, count(*) FILTER (NOT ({sql.KEYS_NOT_NULL})) AS dropped,
        count(*) FILTER ({sql.KEYS_NOT_NULL.replace("congestion_surcharge IS NOT", "congestion_surcharge IS")})
            AS dropped_for_congestion
    FROM dated GROUP BY service_date
),
kept AS (SELECT service_date, sum(counts - 1) AS merged, count(*) AS extract_rows FROM extracts GROUP BY ALL)
SELECT all_trips.*, coalesce(merged, 0)::BIGINT AS merged, coalesce(extract_rows, 0) AS extract_rows
FROM all_trips LEFT JOIN kept USING (service_date)"""


def approx_extract_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the extract row count per date, for sizing a backfill."""
    return extracts.estimate_extract_size(load_table(spark, tables, "trips"))


def stray_trip_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the out-of-month trips that the daily jobs drop or assign to the wrong date."""
    return trips.count_out_of_month_trips(load_table(spark, tables, "trips"))


STRAY_TRIP_REPORT_SQL = f"""
WITH {sql.daily_results_ctes()}
SELECT source_month, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, count(*) AS trip_count,
    count(service_date) AS misdated, count(*) FILTER (service_date IS NULL) AS lost,
    sum(total_amount)::DECIMAL(22, 2) AS total_amount
FROM booked WHERE pickup_month <> source_month GROUP BY ALL"""


def route_duration_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean and median duration per route and pickup hour."""
    return durations.compute_route_duration_stats(load_table(spark, tables, "trips"))


ROUTE_DURATION_PROFILE_SQL = f"""
SELECT pulocationid, dolocationid, hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS trip_count,
    avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM (SELECT *, {sql.TRIP_SECONDS}::DOUBLE AS seconds FROM trips)
WHERE seconds IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL"""


def approx_zone_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of trip duration per pickup zone."""
    return durations.compute_zone_duration_quantiles(load_table(spark, tables, "trips"))


def trip_table_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load all trips with stable ids into a table partitioned by service date."""
    return ingest.load_keyed_trips(
        spark, get_table_path(tables, "trips"), new_workspace_path(spark)
    )


def scheduled_daily_run(
    spark: SparkSession, tables: str, logical_date: date = date(2019, 1, 2)
) -> DataFrame:
    """Run the daily job and return the results written for the day before ``logical_date``."""
    return daily.run_daily(
        spark, get_table_path(tables, "trips"), new_workspace_path(spark), logical_date
    )


SCHEDULED_DAILY_RUN_SQL = f"""
WITH {sql.daily_results_ctes("trips WHERE source_month = DATE '2019-01-01' AND day(tpep_pickup_datetime) = 1")}
SELECT service_date, 'vendor_mean' AS result, vendorid AS item, total_amount AS value FROM vendor_means
UNION ALL SELECT service_date, 'zone_activity', locationid, count FROM zone_activity
UNION ALL SELECT DATE '2019-01-01', 'extract', 0, count(*) FROM extracts"""


def daily_results_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the full history and return the result sizes per date."""
    return daily.backfill(
        spark, get_table_path(tables, "trips"), new_workspace_path(spark)
    )


DAILY_RESULTS_BACKFILL_SQL = f"""
WITH {sql.daily_results_ctes()},
calendar AS (
    SELECT unnest(generate_series(source_month, last_day(source_month), INTERVAL 1 DAY))::DATE AS today
    FROM (SELECT DISTINCT source_month FROM trips)
)
{sql.RESULT_SIZES}"""


def late_trip_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Publish vendor means, refresh those with late-arriving trips, and return the original and new values."""
    source_path = get_table_path(tables, "trips")
    output_path = new_workspace_path(spark)
    daily.publish_on_time_means(spark, source_path, output_path)
    return daily.refresh_late_trips(spark, source_path, output_path)


LATE_TRIP_REFRESH_SQL = f"""
WITH {sql.daily_results_ctes()}
SELECT service_date, vendorid, count(*) FILTER (late) AS late_trips,
    (sum(total_amount) FILTER (NOT late))::DOUBLE / count(total_amount) FILTER (NOT late) AS first_mean,
    {sql.MEAN_AMOUNT} AS final_mean
FROM (SELECT *, landed_at >= service_date + INTERVAL 2 DAY AS late FROM dated)
WHERE vendorid IS NOT NULL GROUP BY service_date, vendorid HAVING bool_or(late)"""
