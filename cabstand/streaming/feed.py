"""Checkpointed file streaming from a landing directory."""

import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import BinaryType, StructType, TimestampType

from cabstand.schemas import FILE_LINES, LONG, STRING, build_schema
from cabstand.session import temporary_settings
from cabstand.sources.file_kinds import FileKind, logical_file_path
from cabstand.sources.lines import (
    FileLines,
    from_numbered_lines,
    from_text_files,
    is_line_table,
)
from cabstand.storage import Storage

# Schema of Spark's binaryFile source. Only the path is selected, so file contents are never read.
FILE_LISTING = build_schema(
    path=STRING, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)

# Default cap on CSV files per micro-batch, as they are read by explicit path. The rest wait for the next batch.
MAX_LISTED_FILES = 10_000


@dataclass(frozen=True)
class Feed:
    """A file stream over ``source``, checkpointed to the shared directory ``progress``.

    Without a trigger ``interval``, such as ``"5 minutes"``, the query processes the available data and stops,
    which suits scheduled runs. An interrupted micro-batch is replayed with the same rows and batch id, and all
    batch handlers in this package are idempotent.
    """

    source: str
    progress: str
    files_per_batch: int | None = None
    interval: str | None = None

    def claim(self, spark: SparkSession, output: str) -> None:
        """Bind ``output`` to this feed's checkpoint, or raise ``ValueError`` if either is bound elsewhere.

        Batch ids restart with each new checkpoint, so an output keyed by batch id can only use one checkpoint.
        """
        storage = Storage(spark)
        checkpoint_marker, output_marker = (
            f"{directory}/_feed.json" for directory in (self.progress, output)
        )
        feed_id = storage.find_json(checkpoint_marker)
        owner_id = storage.find_json(output_marker)
        if owner_id is None and not storage.names(f"{self.progress}/commits", limit=1):
            feed_id = owner_id = feed_id or uuid.uuid4().hex
            storage.write_json(checkpoint_marker, feed_id)
            storage.write_json(output_marker, feed_id)
        if feed_id != owner_id:
            raise ValueError(
                f"{output} was not written under {self.progress}; start afresh with both or with neither"
            )

    def for_version(self, spark: SparkSession, version: object) -> "Feed":
        """Return a copy with a versioned checkpoint. Changing ``version`` between runs reprocesses all files."""
        storage = Storage(spark)
        versions_dir = f"{self.progress}/versions"
        latest = max(storage.names(versions_dir), default="")
        if latest.partition("-")[2] != str(version):
            latest = f"{len(storage.names(versions_dir)):06}-{version}"
            storage.write_bytes(f"{versions_dir}/{latest}/_started", b"")
        return replace(self, progress=f"{versions_dir}/{latest}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame over the source's Parquet files."""
        if not Storage(spark).exists(self.source):
            raise FileNotFoundError(f"There is nothing to follow at {self.source}")
        # A streaming source must be a directory or a glob. The glob ``{name.parquet}`` also matches a single file.
        pattern = re.sub(r"[^/]+\.parquet$", r"{\g<0>}", self.source)
        return _create_stream_reader(spark, schema, self.files_per_batch).parquet(
            pattern
        )

    def start_on_files(
        self,
        spark: SparkSession,
        kind: FileKind,
        batch_handler: Callable[[FileLines, int], None],
    ) -> StreamingQuery:
        """Start a query that passes the lines of new files of ``kind`` to ``batch_handler``, whole files at a time.

        The source is either a directory that completed CSV files are moved into, or a line table in which
        each file's lines arrive together. Spark does not detect a file that is overwritten in place;
        reload it with the batch job.
        """
        if is_line_table(self.source):
            line_stream = self.read(spark, FILE_LINES)
            return self.start(
                line_stream,
                lambda df, batch_id: batch_handler(
                    from_numbered_lines(df, kind), batch_id
                ),
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            paths = [row.path for row in batch_df.distinct().collect()]
            if paths:
                batch_handler(from_text_files(spark, paths, kind), batch_id)

        reader = _create_stream_reader(
            spark, FILE_LISTING, self.files_per_batch or MAX_LISTED_FILES
        )
        path = logical_file_path(F.col("path"))
        files = reader.load(self.source, "binaryFile", recursiveFileLookup=True)
        return self.start(
            files.filter(kind.file_date(path).isNotNull()).select(path.alias("path")),
            process_batch,
        )

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query on ``stream``, applying ``settings`` as Spark config overrides."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        # A query snapshots the session config when it starts.
        with temporary_settings(stream.sparkSession, settings or {}):
            return writer.start(checkpointLocation=self.progress)


def _create_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files that are more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
