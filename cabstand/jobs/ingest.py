"""Ingest monthly trip files into the typed trip table.

``source`` is a folder of CSV files or a table of their lines; see :mod:`cabstand.sources.lines`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.date_range import ALL_DATES, DateRange
from cabstand.operators.file_audits import build_file_inventory
from cabstand.operators.trips import assign_new_trip_ids, with_service_date
from cabstand.schemas import INGESTED_TRIPS, KEYED_TRIPS, PICKUP, TRIPS
from cabstand.sinks.dated_table import DatedTable
from cabstand.sinks.quarantine import (
    get_quarantine_path,
    get_quarantine_table,
    quarantine_rejected_lines,
    staged_lines,
)
from cabstand.sources.csv_lines import validate_lines, is_valid_record
from cabstand.sources.file_kinds import MONTHLY_TRIP_FILES, FileKind
from cabstand.sources.lines import FileLines, read_lines
from cabstand.sources.tables import read_parquet


def ingest_trip_files(
    spark: SparkSession,
    source: str,
    table: str,
    dates: DateRange = ALL_DATES,
    strict: bool = False,
) -> DataFrame:
    """Load monthly trip files into a trip table partitioned by service date, and return that table.

    Files for the months that overlap ``dates`` are loaded in full. Reloading a file replaces its rows.
    With ``strict``, an invalid line or an unreadable file fails the job before the table is modified.
    """
    load_trip_files(read_lines(spark, source, MONTHLY_TRIP_FILES, dates), table, strict)
    return ingested_trips_table(spark, table).read()


def validate_trip_files(
    spark: SparkSession, source: str, quarantine: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Validate trip files without loading them, quarantine rejected records, and return the quarantine table."""
    files = read_lines(spark, source, MONTHLY_TRIP_FILES, dates)
    quarantine_rejected_lines(
        validate_lines(files, MONTHLY_TRIP_FILES, keep=()),
        files,
        MONTHLY_TRIP_FILES,
        quarantine,
    )
    return get_quarantine_table(spark, quarantine).read()


def audit_trip_files(spark: SparkSession, source: str) -> DataFrame:
    """List every source file with its status, line counts and any schema drift in its header."""
    files = read_lines(spark, source)
    return build_file_inventory(
        validate_lines(files, MONTHLY_TRIP_FILES, keep=()),
        files.parts,
        MONTHLY_TRIP_FILES,
    )


def load_keyed_trips(spark: SparkSession, trips: str, table: str) -> DataFrame:
    """Append new trips with a stable ``trip_id``, partitioned by service date, and return the target table.

    ``trips`` may be an incremental batch or a full snapshot. Trips already in the table are skipped.
    """
    incoming_df = with_service_date(read_parquet(spark, trips, TRIPS))
    target_table = DatedTable(spark, table, KEYED_TRIPS).expecting(incoming_df)
    target_table.recover()
    overlapping_dates = target_table.sizes.keys() & target_table.stored_dates()
    target_table.append(
        assign_new_trip_ids(
            incoming_df,
            target_table.read(overlapping_dates) if overlapping_dates else None,
        )
    )
    return target_table.read()


def ingested_trips_table(spark: SparkSession, table: str) -> DatedTable:
    """Return the trip table that monthly files are loaded into."""
    return DatedTable(spark, table, INGESTED_TRIPS)


def load_trip_files(files: FileLines, table: str, strict: bool = False) -> None:
    """Load complete monthly files into ``table``, replacing any rows previously loaded from them."""
    target_table = ingested_trips_table(files.lines.sparkSession, table)
    with staged_lines(
        _validated_to_trips(validate_lines(files, MONTHLY_TRIP_FILES)), target_table
    ) as staged:
        quarantine_rejected_lines(
            staged.rejected,
            files,
            MONTHLY_TRIP_FILES,
            get_quarantine_path(table),
            strict,
        )
        target_table.forget_files(MONTHLY_TRIP_FILES.with_file_date(files.paths))
        target_table.commit(staged.good)


def count_trips(
    files: FileLines, file_kind: FileKind, keys: Sequence[str], dates: DateRange
) -> DataFrame:
    """Sum ``copies`` by ``service_date`` and ``keys`` for trips within ``dates``, in one pass over monthly files.

    Rejected lines are counted by ``rejection`` in the same pass. All other lines aggregate into one row with null keys.
    """
    trips_df = _validated_to_trips(
        validate_lines(files, file_kind, keep=list(dict.fromkeys([PICKUP, *keys])))
    )
    # Mask values instead of filtering: a filter would be pushed below the parsing and parse each line again.
    is_included = is_valid_record() & dates.covers(F.col("service_date"))
    group_columns = (
        F.when(is_included, F.col(name)).alias(name) for name in ("service_date", *keys)
    )
    return trips_df.groupBy("rejection", *group_columns).agg(
        F.sum("copies").alias("copies")
    )


def filter_valid_trip_counts(counts_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`count_trips` to the counts of valid, in-range trips."""
    return counts_df.filter(F.isnotnull("service_date")).drop("rejection")


def _validated_to_trips(validated_df: DataFrame) -> DataFrame:
    return with_service_date(
        validated_df.withColumnRenamed("file_date", "source_month")
    )
