"""Quarantine invalid lines and unreadable files so that nothing is dropped silently.

Lines are parsed once and never cached. Aggregating jobs carry rejected lines through the aggregation, while
jobs that keep every record stage valid and rejected lines in a single write.
"""

import dataclasses
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.schemas import QUARANTINE
from cabstand.session import cached
from cabstand.sinks.dated_table import DatedTable, StagedRows
from cabstand.sources.csv_lines import drop_blank_lines, get_rejected_lines
from cabstand.sources.file_kinds import FileKind
from cabstand.sources.lines import FileLines
from cabstand.sources.tables import read_or_empty
from cabstand.storage import Storage

log = logging.getLogger(__name__)


class RejectedInputError(ValueError):
    """Raised when a job in strict mode encounters an invalid line or an unreadable file."""


@dataclass(frozen=True)
class StagedLines:
    """Staged validation output: ``good`` rows ready to commit, and ``rejected`` lines with their rejection details."""

    good: StagedRows
    rejected: DataFrame


def get_quarantine_path(output: str) -> str:
    """Return the quarantine path for the table at ``output``, which is a sibling directory."""
    return f"{output.rstrip('/')}_quarantine"


def get_quarantine_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the quarantine table at ``path``, partitioned by the date in the source file name.

    A zero-byte file is recorded with a null line.
    """
    return DatedTable(spark, path, QUARANTINE, "file_date")


def quarantine_rejected_lines(
    checked: DataFrame,
    files: FileLines,
    file_kind: FileKind,
    path: str,
    strict: bool = False,
) -> None:
    """Replace the entries for ``files`` in the quarantine table at ``path`` with the rejected lines in ``checked``.

    ``checked`` is evaluated once. With ``strict``, any rejection raises ``RejectedInputError`` after the write.
    """
    with cached(get_rejected_lines(checked)) as rejected_df:
        table = get_quarantine_table(checked.sparkSession, path).expecting(rejected_df)
        table.reload_files(rejected_df, file_kind.with_file_date(files.paths))
        if table.sizes:
            log.warning(
                "%d lines were turned away; they are in %s",
                sum(table.sizes.values()),
                path,
            )
        if table.sizes and strict:
            example = rejected_df.first()
            raise RejectedInputError(
                f"{example.file_path}: {example.reason}; all rejected lines are in {path}"
            )


@contextmanager
def staged_lines(checked: DataFrame, table: DatedTable) -> Iterator[StagedLines]:
    """Stage ``checked`` under ``table`` for the duration of the block. It must include the table's columns.

    The files of valid lines retain an all-null ``rejection`` column.
    """
    columns = [*table.schema.names, "rejection"]
    df = drop_blank_lines(checked).select(*columns, F.isnull("rejection").alias("good"))
    with Storage(table.spark).staging(table.path) as staging_dir:
        dataclasses.replace(
            table, path=f"{staging_dir}/lines", schema=df.schema
        ).write_new(df, "good")
        rejected_df = read_or_empty(
            table.spark,
            f"{staging_dir}/lines/good=false",
            df.select("rejection").schema,
        )
        yield StagedLines(
            StagedRows(table, staging_dir, "lines/good=true"),
            rejected_df.withColumn("copies", F.lit(1)),
        )
