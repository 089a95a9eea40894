"""Publish daily extracts from monthly files, and consolidate published extracts for training."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.date_range import ALL_DATES, DateRange, days_in_months
from cabstand.jobs.ingest import count_trips, filter_valid_trip_counts
from cabstand.operators.extracts import build_extract_from_counts
from cabstand.operators.file_audits import build_extract_calendar
from cabstand.operators.training_rows import training_table
from cabstand.schemas import EXTRACT_KEYS, GATHERED_EXTRACTS
from cabstand.session import alongside, cached
from cabstand.sinks.dated_table import DatedTable
from cabstand.sinks.extract_files import publish_extracts, read_published_extracts
from cabstand.sinks.quarantine import (
    StagedLines,
    get_quarantine_path,
    quarantine_rejected_lines,
    staged_lines,
)
from cabstand.sinks.results import write_result
from cabstand.sources.csv_lines import validate_lines, get_readable_files
from cabstand.sources.file_kinds import EXTRACT_FILES, MONTHLY_TRIP_FILES
from cabstand.sources.lines import FileLines, list_files, read_lines

log = logging.getLogger(__name__)


def publish_trip_extracts(
    spark: SparkSession,
    source: str,
    folder: str,
    dates: DateRange = ALL_DATES,
    single_file: bool = False,
) -> DataFrame:
    """Publish one extract per date from monthly files, and return all rows published in ``folder``.

    Every date of a month that has a readable file is published, even if its extract is empty. Extracts for
    other months are unchanged, so a missing or corrupt file never erases previously published data.
    Each extract is a folder of part files with headers or, with ``single_file``, one file written by a single task.
    """
    files = read_lines(spark, source, MONTHLY_TRIP_FILES, dates)
    days = days_in_months(
        get_readable_files(files, MONTHLY_TRIP_FILES), "file_date", dates
    )
    with cached(
        count_trips(files, MONTHLY_TRIP_FILES, EXTRACT_KEYS, dates)
    ) as counts_df:
        publish_extracts_from_counts(counts_df, files, folder, days, single_file)
    return read_published_extracts(spark, folder)


def publish_extracts_from_counts(
    counts_df: DataFrame,
    files: FileLines,
    folder: str,
    days: Iterable[date],
    single_file: bool = False,
) -> None:
    """Publish the extracts for ``days`` from aggregated trip counts, and quarantine the rejected lines."""
    quarantine_path = get_quarantine_path(folder)
    with alongside(
        counts_df.sparkSession,
        lambda: quarantine_rejected_lines(
            counts_df, files, MONTHLY_TRIP_FILES, quarantine_path
        ),
    ):
        publish_extracts(
            build_extract_from_counts(filter_valid_trip_counts(counts_df)),
            folder,
            days,
            single_file,
        )


def check_extract_calendar(
    spark: SparkSession, source: str, dates: DateRange
) -> DataFrame:
    """Report whether a usable extract exists for each folder and date."""
    validated_df = validate_lines(
        read_lines(spark, source, EXTRACT_FILES, dates), EXTRACT_FILES, keep=()
    )
    return build_extract_calendar(list_files(spark, source), validated_df, dates)


def gather_extracts(
    spark: SparkSession, source: str, output: str, dates: DateRange
) -> DataFrame:
    """Consolidate the extracts for ``dates`` into one table, overwriting its contents, and return it.

    Writes ``extracts``, ``quarantine`` and ``gaps`` (dates without a usable extract) under ``output``.
    """
    table = consolidated_extracts_table(spark, output)
    table.recover()
    with staged_extracts(
        read_lines(spark, source, EXTRACT_FILES, dates), output
    ) as staged:
        calendar_df = build_extract_calendar(
            list_files(spark, source), _staged_to_validated(staged), dates
        )
        gaps_df = write_result(
            calendar_df.filter(F.col("status") != "ok"), output, "gaps"
        )
        if not gaps_df.isEmpty():
            log.warning(
                "Some dates have no usable extract; they are listed in %s/gaps", output
            )
        table.commit(staged.good, replaced=table.stored_dates())
    return table.read()


def consolidated_extracts_table(spark: SparkSession, output: str) -> DatedTable:
    """Return the target table of :func:`gather_extracts`."""
    return DatedTable(spark, f"{output}/extracts", GATHERED_EXTRACTS, "extract_date")


def build_training_table(
    spark: SparkSession, source: str, output: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Write the extracts for ``dates`` as ``training_rows`` in ``output``, ready for preprocessing."""
    with staged_extracts(
        read_lines(spark, source, EXTRACT_FILES, dates), output
    ) as staged:
        return write_result(
            training_table(staged.good.table.read()), output, "training_rows"
        )


@contextmanager
def staged_extracts(files: FileLines, output: str) -> Iterator[StagedLines]:
    """Parse extract files once and yield the staged lines, concurrently quarantining rejects under ``output``."""
    spark = files.lines.sparkSession
    validated_df = validate_lines(files, EXTRACT_FILES).withColumnRenamed(
        "file_date", "extract_date"
    )
    with (
        staged_lines(
            validated_df, consolidated_extracts_table(spark, output)
        ) as staged,
        alongside(
            spark,
            lambda: quarantine_rejected_lines(
                staged.rejected, files, EXTRACT_FILES, f"{output}/quarantine"
            ),
        ),
    ):
        yield staged


def _staged_to_validated(staged: StagedLines) -> DataFrame:
    valid_df = staged.good.table.read().selectExpr(
        "file_path", "extract_date AS file_date", "1 AS copies"
    )
    rejected_df = staged.rejected.select(
        "rejection.file_path", "rejection.file_date", "*"
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).withColumn(
        "blank", F.lit(False)
    )
