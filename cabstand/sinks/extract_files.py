"""Publish daily extracts as ``YYYY_MM_DD_df.csv``, sorted by key, with a header and a leading index column."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.operators.lookups import lookup_join
from cabstand.operators.numbering import add_row_number
from cabstand.schemas import EXTRACT_KEYS, EXTRACT_RECORD, LONG, PICKUP, build_schema
from cabstand.session import temporary_settings
from cabstand.sinks.dated_table import CSV_OPTIONS, SMALL_WRITE_CONF
from cabstand.sinks.swap import recover_interrupted_commits, commit_staged
from cabstand.sources.file_kinds import (
    EXTRACT_FILES,
    EXTRACT_NAME_FORMAT,
    logical_file_path,
)
from cabstand.storage import Storage

# CSV header names that differ from the column names. The index column's header is empty.
PUBLISHED_NAMES = {
    "row_index": "",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
}
PUBLISHED_RECORD = build_schema(build_schema(row_index=LONG), EXTRACT_RECORD)
HEADER = [PUBLISHED_NAMES.get(name, name) for name in PUBLISHED_RECORD.names]

# Target rows per part file. A new part starts at the first pickup minute after each multiple of this count.
PART_ROWS = 400_000
MINUTES_PER_DAY = 24 * 60


def publish_extracts(
    extract_df: DataFrame, folder: str, dates: Iterable[date], single_file: bool = False
) -> None:
    """Publish an extract to ``folder`` for each of ``dates``. ``extract_df`` is evaluated multiple times.

    Regardless of size, each extract is a directory of part files with headers, starting at ``part-00000.csv``. An
    empty extract has one header-only part. With ``single_file``, each extract is a plain file written by one task.

    Extracts are staged and then renamed into place, so readers never see a partial extract. If a run is interrupted
    during the renames, the next run completes them first.
    """
    storage = Storage(extract_df.sparkSession)
    recover_interrupted_commits(storage, folder)
    with storage.staging(folder) as staging_dir:
        _write_parts(
            _with_part_and_row_index(extract_df, single_file), f"{staging_dir}/parts"
        )
        names_by_date = {day: EXTRACT_NAME_FORMAT.format(day) for day in dates}
        moves = {}
        for day, name in names_by_date.items():
            for index, part_path in enumerate(
                _list_part_files(storage, f"{staging_dir}/parts/service_date={day}")
            ):
                moves[part_path] = f"{staging_dir}/extracts/{name}" + (
                    "" if single_file else f"/part-{index:05}.csv"
                )
        storage.move_all(moves)
        commit_staged(storage, folder, staging_dir, "extracts", names_by_date.values())


def read_published_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the extracts in ``folder``, including each row's ``service_date``, ``file_name`` and ``row_index``."""
    df = (
        spark.read.schema(PUBLISHED_RECORD)
        .options(**CSV_OPTIONS)
        .csv(folder, recursiveFileLookup=True)
    )
    path = logical_file_path(F.col("_metadata.file_path"))
    service_date = EXTRACT_FILES.file_date(path)
    return df.filter(service_date.isNotNull()).select(
        service_date.alias("service_date"),
        F.substring_index(path, "/", -1).alias("file_name"),
        "*",
    )


def _with_part_and_row_index(extract_df: DataFrame, single_file: bool) -> DataFrame:
    """Add the ``part`` and ``row_index`` columns.

    Pickup time is the leading sort key, so per-minute row counts determine the part boundaries. A single shuffle
    then both numbers the rows and co-locates each part.
    """
    minute = F.timestamp_diff(
        "MINUTE", F.col("service_date").cast("timestamp_ntz"), F.col(PICKUP)
    )
    # Clamp pickups outside the service date to one bucket before it and one after it.
    df = extract_df.withColumn(
        "minute",
        F.when(minute >= 0, F.least(minute, F.lit(MINUTES_PER_DAY))).otherwise(-1),
    )
    row_offset = F.sum("count").over(
        Window.partitionBy("service_date").orderBy("minute")
    ) - F.col("count")
    offsets_df = (
        df.groupBy("service_date", "minute")
        .count()
        .select(
            "service_date",
            "minute",
            row_offset.alias("first_row"),
            F.floor(row_offset / PART_ROWS).alias("part"),
        )
        .withColumn(
            "first_row",
            F.min("first_row").over(Window.partitionBy("service_date", "part")),
        )
        .filter(F.col("part") > 0)
    )
    joined_df = lookup_join(df, offsets_df, ["service_date", "minute"], "left").fillna(
        0, ["first_row", "part"]
    )
    indexed_df = add_row_number(
        joined_df, ["service_date", "part"], EXTRACT_KEYS, "row_index"
    )
    indexed_df = indexed_df.withColumn(
        "row_index", F.col("first_row") + F.col("row_index")
    )
    return (
        indexed_df.withColumn("part", F.lit(0)).repartition("service_date")
        if single_file
        else indexed_df
    )


def _write_parts(indexed_df: DataFrame, folder: str) -> None:
    partition_cols = ["service_date", "part"]
    sorted_df = indexed_df.sortWithinPartitions(*partition_cols, *EXTRACT_KEYS)
    output_df = sorted_df.select(*partition_cols, *PUBLISHED_RECORD.names).toDF(
        *partition_cols, *HEADER
    )
    writer = output_df.write.partitionBy(*partition_cols).options(
        **CSV_OPTIONS, maxRecordsPerFile=0
    )
    with temporary_settings(indexed_df.sparkSession, SMALL_WRITE_CONF):
        writer.csv(folder, compression="none", emptyValue="")


def _list_part_files(storage: Storage, date_path: str) -> list[str]:
    """List a date's part files in row order, creating a header-only file if there are none.

    A part too large for one task has multiple files, written by consecutive tasks.
    """
    parts = sorted(
        storage.names(date_path), key=lambda name: int(name.partition("=")[2])
    )
    if not parts:
        storage.write_bytes(date_path, f"{','.join(HEADER)}\n".encode())
        return [date_path]
    return [
        f"{date_path}/{part}/{name}"
        for part in parts
        for name in storage.names(f"{date_path}/{part}")
    ]
