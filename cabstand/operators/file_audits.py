"""Audits of landed files: the status of each file and the dates that have no usable extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.date_range import DateRange
from cabstand.functions.csv_fields import header_names
from cabstand.sources.csv_lines import UNREADABLE_FILE
from cabstand.sources.file_kinds import FileKind, parent_dir


def build_file_inventory(
    validated_df: DataFrame, parts_df: DataFrame, file_kind: FileKind
) -> DataFrame:
    """Return each file's status (``ignored``, ``unreadable``, ``empty`` or ``ok``), line counts and header drift."""
    status = (
        F.when(F.isnull("file_date"), "ignored")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("data_lines") == 0, "empty")
        .otherwise("ok")
    )
    is_usable = F.col("status").isin("ok", "empty")
    actual_columns = F.array_remove(F.expr(header_names("header")), "")
    expected_columns = F.lit(file_kind.columns.names)
    headers_df = parts_df.groupBy("file_path").agg(
        F.min_by("header", "part_path").alias("header")
    )
    files_df = (
        _count_lines_by_file(validated_df)
        .join(headers_df, "file_path")
        .withColumn("status", status)
    )
    return files_df.select(
        "file_path",
        "status",
        "data_lines",
        "blank_lines",
        F.when(is_usable, F.col("bad_lines")).alias("bad_lines"),
        F.when(
            is_usable, F.sort_array(F.array_except(expected_columns, actual_columns))
        ).alias("missing_columns"),
        F.when(
            is_usable, F.sort_array(F.array_except(actual_columns, expected_columns))
        ).alias("extra_columns"),
    )


def build_extract_calendar(
    files_df: DataFrame, validated_df: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the extract status (``missing``, ``unreadable``, ``empty`` or ``ok``) for each folder and date.

    ``files_df`` lists every ``file_path`` in the source, so that folders without any extract are still reported.
    """
    if not (date_range.start and date_range.end):
        raise ValueError("Missing dates can only be found between a start and an end")
    folder = parent_dir(F.col("file_path")).alias("folder")
    date_spine = F.explode(F.sequence(F.lit(date_range.start), F.lit(date_range.end)))
    calendar_df = (
        files_df.select(folder).distinct().withColumn("extract_date", date_spine)
    )
    landed_df = _count_lines_by_file(validated_df).select(
        folder,
        F.col("file_date").alias("extract_date"),
        "readable",
        (F.col("data_lines") - F.col("bad_lines")).alias("good_lines"),
        F.when(F.col("readable"), F.col("bad_lines")).alias("bad_lines"),
    )
    status = (
        F.when(F.isnull("readable"), "missing")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("good_lines") == 0, "empty")
        .otherwise("ok")
    )
    return (
        calendar_df.join(landed_df, ["folder", "extract_date"], "left")
        .select(
            "folder", "extract_date", status.alias("status"), "good_lines", "bad_lines"
        )
        .fillna(0, ["good_lines", "bad_lines"])
    )


def _count_lines_by_file(validated_df: DataFrame) -> DataFrame:
    header_part_path = F.when(
        F.col("rejection.like_header"), F.col("rejection.part_path")
    ).alias("header_of")
    counts_df = validated_df.groupBy(
        "file_path", "file_date", "blank", "rejection.reason", header_part_path
    ).sum("copies")
    line_count = F.col("sum(copies)") - F.isnotnull("header_of").cast("long")
    is_data = ~F.col("blank")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, line_count).otherwise(0))

    return counts_df.groupBy("file_path", "file_date").agg(
        (F.count_if(F.col("reason") == UNREADABLE_FILE) == 0).alias("readable"),
        count_lines_where(is_data).alias("data_lines"),
        count_lines_where(~is_data).alias("blank_lines"),
        count_lines_where(is_data & F.isnotnull("reason")).alias("bad_lines"),
    )
