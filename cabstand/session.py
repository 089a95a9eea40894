"""Helpers for the Spark session and the shared directory that holds intermediate data."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Maximum factor by which a small input's partition count is increased to use idle cores.
MAX_SPREAD = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs have more distinct stages than the default 100 entries, so streams would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("cabstand").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabstand-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/cabstand-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is kept, so lost partitions are recomputed."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    # Without this, a small aggregate would be cached as hundreds of tiny partitions.
    with temporary_settings(rows.sparkSession, {COALESCE_CACHED_SETTING: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, to parallelize expensive per-row work.

    ``key`` should be a high-cardinality column.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(min(num_cores, num_partitions * MAX_SPREAD), key)
        if 0 < num_partitions < num_cores
        else df
    )


@contextmanager
def alongside(
    spark: SparkSession, *actions: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run independent Spark ``actions`` concurrently with the block to make use of idle cores.

    On exit, wait for all actions and raise the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield futures
    for future in futures:
        future.result()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` without affecting queries planned by other threads."""
    new_session = spark.newSession()
    inherited = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for name, value in {**dict(inherited), **settings}.items():
        new_session.conf.set(name, value)
    return new_session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings for the duration of the block, then restore the previous values.

    Settings that already have the requested value are skipped, so overlapping blocks do not leak overrides.
    """
    current = {name: spark.conf.get(name, None) for name in settings}
    to_restore = {
        name: value for name, value in current.items() if value != settings[name]
    }
    try:
        for name in to_restore:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as metrics or weights. Missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
