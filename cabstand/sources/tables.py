"""Read Parquet tables with explicit schemas."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand import schemas
from cabstand.session import create_small_dataframe
from cabstand.storage import Storage

TABLE_SCHEMAS = {
    "trips": schemas.TRIPS,
    "trip_lines": schemas.FILE_LINES,
    "extract_lines": schemas.FILE_LINES,
    "training_rows": schemas.TRAINING_ROWS,
    "vendor_items": schemas.VENDOR_ITEMS,
    "zone_items": schemas.ZONE_ITEMS,
    "saved_models": schemas.SAVED_MODELS,
    "model_packages": schemas.MODEL_PACKAGES,
    "scoring_requests": schemas.SCORING_REQUESTS,
    "sms_messages": schemas.SMS_MESSAGES,
}


def get_table_path(tables_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``tables_dir``. It may be a single file or a directory."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load a table from ``tables_dir`` using its schema in ``TABLE_SCHEMAS``."""
    return read_parquet(spark, get_table_path(tables_dir, name), TABLE_SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema``, plus any partition columns."""
    return spark.read.schema(schema).parquet(path)


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read only the columns in ``schema``, or return an empty DataFrame if ``path`` does not exist yet."""
    if not Storage(spark).exists(path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.load(path, file_format, schema, **options).select(schema.names)


def read_with_required_columns(
    spark: SparkSession, path: str, required_columns: Iterable[str]
) -> DataFrame:
    """Read a table with its stored schema. A missing required column raises an error instead of reading as null."""
    return require_columns(spark.read.parquet(path), required_columns, path)


def require_columns(
    table: DataFrame, required_columns: Iterable[str], path: str
) -> DataFrame:
    """Return ``table``, or raise a ``ValueError`` naming its source ``path`` if a required column is missing."""
    actual_columns = {name.lower() for name in table.columns}
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return table


def compute_fingerprint(
    spark: SparkSession, paths: Iterable[str], *settings: object
) -> str:
    """Hash ``settings`` together with the path, size and modification time of every file under ``paths``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_stats = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return digest(*file_stats, *settings)


def digest(*values: object) -> str:
    """Return a short, deterministic hash of ``values``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]
