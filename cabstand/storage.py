"""Directory and small-file operations on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession

STAGING = "_staging"

# Renames are I/O-bound, so bulk moves run in a thread pool.
MOVES_PER_THREAD = 16
MAX_THREADS = 32


class Storage:
    """A thin Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, so it resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def names(self, directory: str, limit: int | None = None) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist.

        ``limit`` is applied before sorting, so it selects an arbitrary subset.
        """
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in islice(fs.listStatus(hadoop_path), limit)
        )

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def find_json(self, path: str) -> Any:
        """Read the JSON at ``path``, or return None if it is missing or malformed, e.g. after an interrupted write."""
        try:
            return self.read_json(path) if self.exists(path) else None
        except json.JSONDecodeError:
            return None

    def write_json(self, path: str, document: Any) -> None:
        self.write_bytes(path, json.dumps(document).encode())

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    def move_all(self, moves: Mapping[str, str]) -> None:
        """Rename each source to its target, in no guaranteed order."""
        with ThreadPoolExecutor(
            min(len(moves) // MOVES_PER_THREAD + 1, MAX_THREADS)
        ) as pool:
            list(pool.map(self.move, moves, moves.values()))

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new staging directory under ``parent`` that is hidden from readers.

        It is deleted on success and kept on failure, because it may hold the only copy of rows
        needed for recovery.
        """
        staging_dir = f"{parent}/{STAGING}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(staging_dir)
        fs.mkdirs(hadoop_path)
        yield staging_dir
        fs.delete(hadoop_path, True)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
