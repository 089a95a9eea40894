"""Read CSV files as DataFrames of raw text lines.

A source is either a directory of text files, listed recursively, or a Parquet table of numbered lines
whose path ends in ``.parquet``. In both cases, large files are split across tasks. File names, dates and
headers are resolved once per file, so each line only carries its text and source path.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.date_range import ALL_DATES, DateRange
from cabstand.schemas import FILE_LINES, STRING, build_schema
from cabstand.session import (
    checkpoint,
    clone_session,
    create_small_dataframe,
    repartition_if_small,
)
from cabstand.sources.file_kinds import FileKind, logical_file_path
from cabstand.sources.tables import read_parquet

# Disable file splitting and bin packing so that each scan task reads exactly one file.
ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


@dataclass(frozen=True)
class FileLines:
    """Metadata and lines of text files, each stored as a single file or as part files with their own headers.

    ``parts`` has one row per physical file, with ``part_path``, ``file_path`` and ``header``. ``lines`` has
    ``part_path``, ``line`` and ``copies`` (the number of lines the row represents), and includes header lines.
    A zero-byte part has a null header and one null line.
    """

    parts: DataFrame
    lines: DataFrame

    @property
    def paths(self) -> DataFrame:
        """The distinct ``file_path`` values."""
        return self.parts.select("file_path").distinct()


def read_lines(
    spark: SparkSession,
    source: str,
    kind: FileKind | None = None,
    dates: DateRange = ALL_DATES,
) -> FileLines:
    """Read the files of ``kind`` that cover ``dates``, or all files if ``kind`` is None."""
    if is_line_table(source):
        return from_numbered_lines(read_parquet(spark, source, FILE_LINES), kind, dates)
    return from_text_files(spark, [source], kind, dates)


def from_text_files(
    spark: SparkSession,
    paths: list[str],
    kind: FileKind | None = None,
    dates: DateRange = ALL_DATES,
) -> FileLines:
    """Read text files at or under ``paths``, filtered as in :func:`read_lines`. Only matching files are opened."""
    matching_files = _filter_by_kind_and_date(
        _list_file_metadata(spark, paths), kind, dates
    )
    part_paths = [
        _escape_glob(unquote(row.part_path)) for row in matching_files.collect()
    ]
    header_scan = _read_text(
        clone_session(spark, ONE_TASK_PER_FILE), part_paths
    ).withColumnRenamed("line", "header")
    parts = checkpoint(
        matching_files.join(
            header_scan.mapInArrow(_take_first_row, header_scan.schema),
            "part_path",
            "left",
        )
    )
    lines = _read_text(spark, part_paths).union(
        parts.filter(F.isnull("header")).select("part_path", "header")
    )
    return FileLines(parts, lines.withColumn("copies", F.lit(1)))


def from_numbered_lines(
    table: DataFrame, kind: FileKind | None = None, dates: DateRange = ALL_DATES
) -> FileLines:
    """Read a table of ``file_path``, ``line_no`` and ``line``, filtered as in :func:`read_lines`."""
    table = table.withColumnRenamed("file_path", "part_path")
    headers = table.select(
        "part_path", F.when(F.col("line_no") == 1, F.col("line")).alias("header")
    )
    parts = headers.groupBy("part_path").agg(
        F.get(F.collect_list("header"), 0).alias("header")
    )
    lines = repartition_if_small(table, "line_no").select(
        "part_path", "line", F.lit(1).alias("copies")
    )
    return FileLines(_filter_by_kind_and_date(checkpoint(parts), kind, dates), lines)


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct ``file_path`` values in ``source`` without reading any lines."""
    if is_line_table(source):
        parts = (
            read_parquet(spark, source, FILE_LINES)
            .select(F.col("file_path").alias("part_path"))
            .distinct()
        )
    else:
        parts = _list_file_metadata(spark, [source])
    return (
        _filter_by_kind_and_date(parts, None, ALL_DATES).select("file_path").distinct()
    )


def is_line_table(source: str) -> bool:
    """Return whether ``source`` is a Parquet line table rather than a directory of text files."""
    return source.rstrip("/").endswith(".parquet")


def _list_file_metadata(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List paths from Spark's file index, which includes the zero-byte files that a scan skips."""
    input_files = spark.read.text(paths, recursiveFileLookup=True).inputFiles()
    # Normalise URIs without a host to the single-slash form that scans report.
    records = ({"part_path": path.replace(":///", ":/", 1)} for path in input_files)
    return create_small_dataframe(spark, records, build_schema(part_path=STRING))


def _filter_by_kind_and_date(
    parts: DataFrame, kind: FileKind | None, dates: DateRange
) -> DataFrame:
    files = parts.withColumn("file_path", logical_file_path(F.col("part_path")))
    return (
        files.filter(kind.file_dates(dates).covers(kind.file_date(F.col("file_path"))))
        if kind
        else files
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _read_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return create_small_dataframe(
            spark, [], build_schema(part_path=STRING, line=STRING)
        )
    return spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS part_path", "value AS line"
    )


def _take_first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the first row of a partition without scanning the rest of a large file."""
    # Requesting a second batch exhausts a small file, which lets Spark reuse the Python worker.
    first_batches = list(islice(batches, 2))
    if first_batches:
        yield first_batches[0].slice(0, 1)
