"""Export items to an external key-value store through a caller-supplied writer."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from itertools import batched
from typing import Any, Protocol

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from cabstand.sources.tables import read_or_empty

# A common per-request item limit for key-value services.
BATCH_SIZE = 25

Item = dict[str, Any]


class ItemWriter(Protocol):
    """A connection to a key-value store. Puts must overwrite existing items, because retried tasks resend them."""

    def put(self, items: Sequence[Item]) -> None:
        """Write a batch of items. Implementations may buffer them."""

    def flush(self) -> None:
        """Durably write all buffered items, or raise an exception."""

    def close(self) -> None:
        """Release the connection. This is also called after a failure."""


def export_items(
    items_df: DataFrame,
    writer_factory: Callable[[], ItemWriter],
    batch_size: int = BATCH_SIZE,
) -> None:
    """Export each row as a dictionary from the executors, using one writer per partition.

    Any writer error fails the task, and Spark retries it from the start of the partition.
    """

    def write_partition(rows: Iterable[Row]) -> None:
        with closing(writer_factory()) as writer:
            for batch in batched(rows, batch_size):
                writer.put([row.asDict() for row in batch])
            writer.flush()

    items_df.foreachPartition(write_partition)


class FolderWriter:
    """An :class:`ItemWriter` that writes JSON Lines files to a shared directory, for dry runs and bulk imports."""

    def __init__(self, folder: str, buffer_items: int = 10_000):
        self._system, self._folder = fs.FileSystem.from_uri(folder)
        self._buffer_items = buffer_items
        self._buffer: list[Item] = []

    def put(self, items: Sequence[Item]) -> None:
        self._buffer.extend(items)
        if len(self._buffer) >= self._buffer_items:
            self.flush()

    def flush(self) -> None:
        if not self._buffer:
            return
        file_name = f"{uuid.uuid4().hex}.json"
        self._system.create_dir(self._folder)
        # Readers skip names that start with an underscore, so they never see a partially written file.
        with self._system.open_output_stream(f"{self._folder}/_{file_name}") as stream:
            stream.write(
                "".join(
                    f"{json.dumps(item, default=str)}\n" for item in self._buffer
                ).encode()
            )
        self._system.move(f"{self._folder}/_{file_name}", f"{self._folder}/{file_name}")
        self._buffer.clear()

    def close(self) -> None:
        self._buffer.clear()


def read_exported_items(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the items written by a :class:`FolderWriter`, deduplicating any that were resent."""
    return read_or_empty(spark, folder, schema, "json", mode="FAILFAST").distinct()
