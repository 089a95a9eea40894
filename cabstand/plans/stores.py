"""Plans for updating, auditing and exporting the keyed vendor and zone stores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.date_range import DateRange
from cabstand.jobs import items as jobs
from cabstand.jobs.scheduled import OutputPaths, publish_daily
from cabstand.operators import items, zones
from cabstand.plans import sql
from cabstand.plans.files import TRIP_EXTRACT_JOB_SQL
from cabstand.schemas import PICKUP, VENDOR_ITEMS, ZONE_ITEMS
from cabstand.session import new_workspace_path
from cabstand.sinks.item_export import read_exported_items
from cabstand.sinks.keyed_store import KeyedStore, vendor_store, zone_store
from cabstand.sources.tables import load_table, get_table_path

FEBRUARY_2019 = DateRange(date(2019, 2, 1), date(2019, 2, 28))


def copy_of_vendor_store(spark: SparkSession, tables: str) -> KeyedStore:
    """Create a working copy of the vendor store."""
    store = vendor_store(spark, f"{new_workspace_path(spark)}/vendor_items")
    store.add(load_table(spark, tables, "vendor_items"))
    return store


def copy_of_zone_store(spark: SparkSession, tables: str) -> KeyedStore:
    """Create a working copy of the zone store."""
    store = zone_store(spark, f"{new_workspace_path(spark)}/zone_items")
    store.add(load_table(spark, tables, "zone_items"))
    return store


def cast_means_to_double(vendor_items: DataFrame) -> DataFrame:
    """Cast each vendor item's mean ``total_amount`` from decimal to double."""
    return vendor_items.withColumn("total_amount", F.col("total_amount").cast("double"))


def vendor_mean_job(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert daily means from all monthly files and return the updated vendor store."""
    store = copy_of_vendor_store(spark, tables)
    return cast_means_to_double(
        jobs.update_vendor_items(
            spark, get_table_path(tables, "trip_lines"), store.path
        )
    )


VENDOR_MEAN_JOB_SQL = f"""
WITH {sql.monthly_files_ctes(["vendorid", "tpep_pickup_datetime", "total_amount"])}
{sql.UPSERTED_VENDOR_ITEMS}"""


def zone_activity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert daily activity from all monthly files and return the updated zone store."""
    store = copy_of_zone_store(spark, tables)
    return jobs.update_zone_items(
        spark, get_table_path(tables, "trip_lines"), store.path
    )


ZONE_ACTIVITY_JOB_SQL = f"""
WITH {sql.monthly_files_ctes(["tpep_pickup_datetime", "pulocationid", "dolocationid"])}
SELECT * FROM new_zone_items
UNION ALL BY NAME
SELECT * FROM zone_items ANTI JOIN new_zone_items USING (service_date, location)"""


def scheduled_publish_job(
    spark: SparkSession, tables: str, logical_date: date = date(2019, 1, 2)
) -> DataFrame:
    """Run one scheduled publish from the monthly files and return the rows of both stores and the extract."""
    store_paths = (
        copy_store(spark, tables).path
        for copy_store in (copy_of_vendor_store, copy_of_zone_store)
    )
    output_paths = OutputPaths(
        *store_paths, extracts=f"{new_workspace_path(spark)}/extracts"
    )
    return publish_daily(
        spark, get_table_path(tables, "trip_lines"), output_paths, logical_date
    )


def _store_after_run_sql(
    store: str, key: str, value: str, input_columns: list[str]
) -> str:
    select_list = (
        f"service_date, {key}::BIGINT AS item, {value}::VARCHAR::DOUBLE AS value, id"
    )
    return f"""
WITH {sql.monthly_files_ctes(input_columns)}, fresh AS (SELECT * FROM new_{store} WHERE service_date = '2019-01-01')
SELECT {select_list} FROM fresh
UNION ALL SELECT {select_list} FROM {store} ANTI JOIN fresh USING (service_date, {key})"""


SCHEDULED_PUBLISH_JOB_SQL = f"""
SELECT 'vendor_mean' AS result, * FROM ({
    _store_after_run_sql("vendor_items", "vendorid", "total_amount", ["vendorid", PICKUP, "total_amount"])})
UNION ALL SELECT 'zone_activity', * FROM ({
    _store_after_run_sql("zone_items", "location", "count", [PICKUP, "pulocationid", "dolocationid"])})
UNION ALL BY NAME
SELECT 'extract' AS result, service_date, row_index AS item, counts::DOUBLE AS value, {sql.EXTRACT_KEYS}
FROM ({TRIP_EXTRACT_JOB_SQL}) WHERE service_date = '2019-01-01'"""


def zone_items_range_rerun(
    spark: SparkSession, tables: str, dates: DateRange = FEBRUARY_2019
) -> DataFrame:
    """Recompute a date range from the trips and return the updated zone store."""
    store = copy_of_zone_store(spark, tables)
    return jobs.rebuild_zone_items(
        spark, get_table_path(tables, "trips"), store.path, dates
    )


ZONE_ITEMS_RANGE_RERUN_SQL = f"""
WITH {sql.daily_results_ctes()}
SELECT * FROM new_zone_items WHERE service_date BETWEEN '2019-02-01' AND '2019-02-28'
UNION ALL BY NAME
SELECT * FROM zone_items WHERE service_date NOT BETWEEN '2019-02-01' AND '2019-02-28'"""


def vendor_items_catch_up(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill dates missing from the vendor store and return the added items."""
    store = copy_of_vendor_store(spark, tables)
    return cast_means_to_double(
        jobs.catch_up_vendor_items(spark, get_table_path(tables, "trips"), store.path)
    )


VENDOR_ITEMS_CATCH_UP_SQL = f"""
WITH {sql.daily_results_ctes()}
SELECT * FROM new_vendor_items WHERE service_date NOT IN (SELECT service_date FROM vendor_items)"""


def keyed_item_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export vendor and zone items to a folder and read them back as one DataFrame."""
    export_path = new_workspace_path(spark)
    jobs.export_items_to_folder(spark, get_table_path(tables, "trips"), export_path)
    vendor_df, zone_df = (
        read_exported_items(spark, f"{export_path}/{store}", schema).select(
            F.lit(store).alias("store"),
            "service_date",
            F.col(key).alias("item_key"),
            "day",
            "month",
            F.col(value).cast("double").alias("value"),
            "id",
        )
        for store, schema, key, value in (
            ("vendor", VENDOR_ITEMS, "vendorid", "total_amount"),
            ("zone", ZONE_ITEMS, "location", "count"),
        )
    )
    return vendor_df.unionByName(zone_df)


KEYED_ITEM_EXPORT_SQL = f"""
WITH {sql.daily_results_ctes()}
SELECT 'vendor' AS store, service_date, vendorid AS item_key, day, month, total_amount AS value, id
FROM new_vendor_items
UNION ALL SELECT 'zone', service_date, location, day, month, count::DOUBLE, id FROM new_zone_items"""


def item_id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find ids shared by multiple zone items."""
    return items.find_id_collisions(
        items.zone_items(zones.zone_daily_activity(load_table(spark, tables, "trips")))
    )


ITEM_ID_COLLISIONS_SQL = f"""
WITH {sql.daily_results_ctes()}
SELECT id, count(*) AS item_count, min(service_date) AS first_date, max(service_date) AS kept_date,
    last(location ORDER BY service_date) AS kept_location
FROM new_zone_items GROUP BY id HAVING count(*) > 1"""


def zone_store_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the stored zone items against the trips and return the mismatches."""
    activity = zones.zone_daily_activity(load_table(spark, tables, "trips"))
    return items.reconcile_zone_items(activity, load_table(spark, tables, "zone_items"))


ZONE_STORE_AUDIT_SQL = f"""
WITH {sql.daily_results_ctes()}
SELECT service_date, location,
    CASE WHEN kept.id IS NULL THEN 'missing' WHEN expected.id IS NULL THEN 'orphan' ELSE 'stale' END AS finding,
    expected.count::BIGINT AS expected_count, kept.count AS stored_count
FROM new_zone_items expected FULL JOIN zone_items kept USING (service_date, location)
WHERE expected.count IS DISTINCT FROM kept.count"""
