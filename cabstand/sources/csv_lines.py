"""Parse and validate CSV lines against the header of their source file.

Spark's CSV reader applies a schema by position, so it would silently misread files with reordered, missing or
extra columns. Instead, each header is parsed into field positions once and joined to the file's lines.

A task cannot distinguish a file's header from a duplicate later in the file. Both fail validation because a
column name is not a valid timestamp, so one occurrence is subtracted when rejected lines are counted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cabstand.functions.csv_fields import (
    is_not_missing,
    header_names,
    parse_field,
    split_fields,
    trim_padding,
    valid_field,
)
from cabstand.operators.lookups import lookup_join
from cabstand.schemas import PICKUP, QUARANTINE
from cabstand.sources.file_kinds import FileKind
from cabstand.sources.lines import FileLines

# Rejection reasons.
UNREADABLE_FILE = "unreadable_file"
FIELD_COUNT = "field_count"
INVALID_VALUE = "invalid_value"

# Chunk size for exploding line counts back into rows, so that large counts do not create huge arrays.
_RUN = 100_000


def validate_lines(
    files: FileLines, file_kind: FileKind, keep: Sequence[str] | None = None
) -> DataFrame:
    """Validate lines and return their ``file_path``, ``file_date``, ``copies``, ``blank`` and ``rejection``.

    ``rejection`` is null unless the line is rejected, in which case it holds the line, its source, the ``reason``
    and the first ``bad_column``. All columns of ``file_kind`` are validated, and parsed values are also returned
    for those in ``keep`` (all by default).
    """
    column_types = {field.name: field.dataType for field in file_kind.columns}
    keep = list(column_types if keep is None else keep)
    reason = (
        F.when(F.isnull("complete"), UNREADABLE_FILE)
        .when(~F.col("blank") & ~F.col("complete"), FIELD_COUNT)
        .when(F.isnotnull("bad_column"), INVALID_VALUE)
    )
    is_header = F.equal_null("line", "header").alias("like_header")
    rejection = F.struct(
        "file_date",
        "file_path",
        "line",
        reason.alias("reason"),
        "bad_column",
        "part_path",
        is_header,
    )
    joined_df = lookup_join(
        files.lines, _parse_headers(files, file_kind), ["part_path"]
    )
    return _parse_lines(joined_df, column_types, keep).select(
        "file_path",
        "file_date",
        "copies",
        "blank",
        F.when(reason.isNotNull(), rejection).alias("rejection"),
        *keep,
    )


def is_valid_record() -> Column:
    """Return a predicate matching validated lines that are neither blank nor rejected."""
    return ~F.col("blank") & F.isnull("rejection")


def drop_blank_lines(validated_df: DataFrame) -> DataFrame:
    """Drop blank lines, except those from unreadable files."""
    return validated_df.filter(~F.col("blank") | F.isnotnull("rejection"))


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return all invalid lines and all lines of unreadable files, unmodified and with their rejection reason."""
    is_valid_header = F.col("rejection.like_header") & (
        F.col("rejection.reason") != UNREADABLE_FILE
    )
    counts_df = (
        validated_df.filter(F.isnotnull("rejection"))
        .groupBy("rejection")
        .agg((F.sum("copies") - is_valid_header.cast("long")).alias("copies"))
        .filter(F.col("copies") > 0)
    )
    return (
        counts_df.select(
            "rejection.*",
            F.explode(F.sequence("copies", F.lit(1), F.lit(-_RUN))).alias("left"),
        )
        .select("*", F.explode(F.sequence(F.lit(1), F.least("left", F.lit(_RUN)))))
        .select(QUARANTINE.names)
    )


def get_rejected_source(files: FileLines, validated_df: DataFrame) -> FileLines:
    """Return the rejected lines as a new source, for jobs that validate fewer columns and may accept them."""
    rejected_df = validated_df.filter(F.isnotnull("rejection"))
    return FileLines(
        files.parts,
        rejected_df.select("rejection.part_path", "rejection.line", "copies"),
    )


def get_readable_files(files: FileLines, file_kind: FileKind) -> DataFrame:
    """Return ``file_path`` and ``file_date`` for the part files whose header includes the pickup time column."""
    return (
        _parse_headers(files, file_kind)
        .filter(F.isnotnull("field_count"))
        .select("file_path", "file_date")
    )


def _parse_headers(files: FileLines, file_kind: FileKind) -> DataFrame:
    """Return each part file's date, field count (null if unreadable) and column positions (-1 if missing)."""
    positions_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in file_kind.columns.names
    )
    headers_df = file_kind.with_file_date(files.parts).selectExpr(
        "*", f"{header_names('header')} AS names"
    )
    return headers_df.selectExpr(
        "* EXCEPT (names)",
        f"if(array_contains(names, '{PICKUP}'), size(names), NULL) AS field_count",
        f"array({positions_sql}) AS positions",
    )


def _parse_lines(
    lines_df: DataFrame, column_types: Mapping[str, DataType], keep: Sequence[str]
) -> DataFrame:
    text_exprs, value_exprs, error_cases = [], [], []
    for index, (name, data_type) in enumerate(column_types.items()):
        text_col = f"{name}_text"
        build_expr = parse_field if name in keep else valid_field
        text_exprs.append(f"trim(get(fields, get(positions, {index}))) AS {text_col}")
        value_exprs.append(f"{build_expr(text_col, data_type)} AS {name}")
        error_cases.append(
            f"WHEN {name} IS NULL AND {is_not_missing(text_col)} THEN '{name}'"
        )
    bad_column_expr = (
        f"if(NOT blank AND complete, CASE {' '.join(error_cases)} END, NULL)"
    )
    return (
        lines_df.selectExpr("*", f"{trim_padding('line')} AS content")
        .selectExpr(
            "*", "content <=> '' AS blank", f"{split_fields('content')} AS fields"
        )
        .selectExpr("*", "array_size(fields) = field_count AS complete", *text_exprs)
        .selectExpr("*", *value_exprs)
        # The generator blocks predicate pushdown. Without it, filtering on the rejection would parse lines again.
        .selectExpr("*", f"explode(array({bad_column_expr})) AS bad_column")
    )
