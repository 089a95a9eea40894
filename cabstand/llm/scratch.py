"""Intermediate tables in the shared directory, used to truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cabstand.session import new_workspace_path, get_shared_dir, temporary_settings
from cabstand.storage import Storage

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are never reread after materialization, so Spark can delete them without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame and reads it back. The files are deleted on exit."""
    with Storage(spark).staging(get_shared_dir(spark)) as staging_dir:
        yield lambda rows: _materialize(rows, f"{staging_dir}/{uuid.uuid4().hex}")


def keep(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a retained workspace path, so a lazy result can read it later."""
    return _materialize(rows, new_workspace_path(rows.sparkSession))


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
