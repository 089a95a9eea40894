"""Plans for ingesting and validating monthly trip files, and for publishing and combining extract files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.date_range import DateRange
from cabstand.jobs import extracts, ingest
from cabstand.plans import sql
from cabstand.schemas import FEATURES, LABEL, SURCHARGE, TRIP_RECORD
from cabstand.session import new_workspace_path
from cabstand.sources.csv_lines import UNREADABLE_FILE
from cabstand.sources.tables import get_table_path

# Default date range of the extracts used to train the duration model.
TRAINING_DATES = DateRange(date(2019, 1, 20), date(2019, 2, 28))


def trip_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the valid lines of all monthly files into one typed trip table."""
    return ingest.ingest_trip_files(
        spark,
        get_table_path(tables, "trip_lines"),
        f"{new_workspace_path(spark)}/trips",
    )


TRIP_CSV_INGEST_SQL = f"""
WITH {sql.monthly_files_ctes()}
SELECT file_path, source_month, service_date, * EXCLUDE (file_path, source_month, service_date) FROM booked"""


def trip_csv_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Return the quarantined lines of readable monthly files with their rejection reasons."""
    quarantine = ingest.validate_trip_files(
        spark, get_table_path(tables, "trip_lines"), new_workspace_path(spark)
    )
    return quarantine.filter(F.col("reason") != UNREADABLE_FILE).drop("file_date")


TRIP_CSV_REJECTS_SQL = f"""
WITH {sql.monthly_files_ctes()}
SELECT file_path, line, reason, bad_column FROM checked WHERE reason IS NOT NULL"""


def trip_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the status, line counts and schema drift of each landed trip file."""
    return ingest.audit_trip_files(spark, get_table_path(tables, "trip_lines"))


TRIP_FILE_AUDIT_SQL = f"""
WITH {sql.monthly_files_ctes()},
counted AS (
    SELECT file_path, count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines
    FROM lines GROUP BY file_path
),
drift AS (
    SELECT file_path, (SELECT count(reason) FROM checked WHERE file_path = usable.file_path) AS bad_lines,
        list_sort(list_filter(expected, lambda name: name NOT IN names)) AS missing_columns,
        list_sort(list_distinct(list_filter(names, lambda name: name <> '' AND name NOT IN expected)))
            AS extra_columns
    FROM (SELECT *, {TRIP_RECORD.names} AS expected FROM files WHERE readable AND file_date IS NOT NULL) usable
)
SELECT file_path,
    CASE WHEN file_date IS NULL THEN 'ignored' WHEN NOT readable THEN 'unreadable'
        WHEN data_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
    data_lines, blank_lines, bad_lines, missing_columns, extra_columns
FROM files JOIN counted USING (file_path) LEFT JOIN drift USING (file_path)"""


def trip_extract_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish extract files from all monthly files and return their rows."""
    extracts_path = f"{new_workspace_path(spark)}/extracts"
    return extracts.publish_trip_extracts(
        spark, get_table_path(tables, "trip_lines"), extracts_path
    )


TRIP_EXTRACT_JOB_SQL = f"""
WITH {sql.monthly_files_ctes()}
SELECT service_date, strftime(service_date, '%Y_%m_%d_df.csv') AS file_name,
    row_number() OVER (PARTITION BY service_date ORDER BY {sql.EXTRACT_KEYS}) - 1 AS row_index,
    * EXCLUDE (service_date)
FROM extracts"""


def gather_extracts_job(
    spark: SparkSession, tables: str, dates: DateRange = TRAINING_DATES
) -> DataFrame:
    """Combine the published extracts for a date range into one table."""
    return extracts.gather_extracts(
        spark, get_table_path(tables, "extract_lines"), new_workspace_path(spark), dates
    )


GATHER_EXTRACTS_JOB_SQL = f"""
WITH {sql.EXTRACT_FILES}
SELECT * RENAME (file_date AS extract_date) FROM good WHERE file_date BETWEEN '2019-01-20' AND '2019-02-28'"""


def extract_calendar_gaps(
    spark: SparkSession, tables: str, dates: DateRange = TRAINING_DATES
) -> DataFrame:
    """Report whether each folder has a usable extract for each date in a range."""
    return extracts.check_extract_calendar(
        spark, get_table_path(tables, "extract_lines"), dates
    )


EXTRACT_CALENDAR_GAPS_SQL = f"""
WITH {sql.EXTRACT_FILES},
calendar AS (
    SELECT folder, DATE '2019-01-20' + unnest(range(40))::INT AS file_date FROM (SELECT DISTINCT folder FROM files)
),
counted AS (
    SELECT folder, file_date, bool_or(readable) AS readable, count(line) - count(reason) AS good_lines,
        count(reason) AS bad_lines
    FROM calendar LEFT JOIN files USING (folder, file_date) LEFT JOIN checked USING (file_path, file_date)
    GROUP BY folder, file_date
)
SELECT folder, file_date AS extract_date,
    CASE WHEN readable IS NULL THEN 'missing' WHEN NOT readable THEN 'unreadable'
        WHEN good_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
    good_lines, bad_lines
FROM counted"""


_TRAINING_COLUMNS_SQL = f"""
    day, pulocationid, dolocationid, month, improvement_surcharge::DOUBLE AS improvement_surcharge,
    hour(tpep_pickup_datetime)::INT AS pickup_hour, hour(tpep_dropoff_datetime)::INT AS dropoff_hour,
    {sql.TRIP_SECONDS} AS duration_seconds,
    floor(duration_seconds / 86400)::BIGINT || if(duration_seconds < 0, ' days +', ' days ')
        || (TIME '00:00:00' + to_seconds(duration_seconds % 86400)) AS duration,
    counts"""


def extract_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return all published extract rows with the hour features and duration label that preprocessing expects."""
    return _load_training_rows(spark, get_table_path(tables, "extract_lines"))


EXTRACT_TRAINING_ROWS_SQL = (
    f"WITH {sql.EXTRACT_FILES} SELECT {_TRAINING_COLUMNS_SQL} FROM good"
)


def trip_files_to_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Build training rows from monthly files by writing extract files and reading them back."""
    extracts_path = f"{new_workspace_path(spark)}/extracts"
    extracts.publish_trip_extracts(
        spark, get_table_path(tables, "trip_lines"), extracts_path
    )
    return _load_training_rows(spark, extracts_path)


TRIP_FILES_TO_TRAINING_ROWS_SQL = (
    f"WITH {sql.monthly_files_ctes()} SELECT {_TRAINING_COLUMNS_SQL} FROM extracts"
)


def _load_training_rows(spark: SparkSession, source: str) -> DataFrame:
    training_df = extracts.build_training_table(
        spark, source, new_workspace_path(spark)
    )
    typed_df = training_df.withColumn(SURCHARGE, F.col(SURCHARGE).cast("double"))
    return typed_df.select(*FEATURES, LABEL, "duration", "counts")
