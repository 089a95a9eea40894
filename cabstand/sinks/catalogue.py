"""Append-only tables for the model catalogue and saved models. Each file is added atomically."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.schemas import MODEL_PACKAGES, SAVED_MODELS
from cabstand.session import create_small_dataframe
from cabstand.sinks.reports import build_evaluation_report
from cabstand.sources.tables import read_or_empty
from cabstand.storage import Storage


class AppendOnlyTable:
    """An unpartitioned, append-only Parquet table. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._storage = Storage(spark)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return read_or_empty(self.spark, self.path, self._schema)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, writing one file per partition. Each file is added atomically."""
        with self._storage.staging(self.path) as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            for name in self._storage.names(f"{staging_dir}/rows"):
                if name.endswith(".parquet"):
                    self._storage.move(
                        f"{staging_dir}/rows/{name}", f"{self.path}/{name}"
                    )


class ModelStore(AppendOnlyTable):
    """Saved models, keyed by ``model_id``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SAVED_MODELS)

    def add(self, models: DataFrame) -> None:
        """Append the ``models`` whose ``model_id`` is not already stored."""
        self.append(
            models.join(self.read().select("model_id"), "model_id", "left_anti")
        )


class Catalogue(AppendOnlyTable):
    """Model packages, keyed by group and version."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MODEL_PACKAGES)

    def registered_by(self, registration_id: str) -> DataFrame:
        """Return the packages appended under ``registration_id``."""
        return self.read().filter(F.col("registration") == registration_id)

    def register(
        self,
        models: Sequence[tuple[int, float]],
        group: str,
        status: str,
        registration_id: str,
    ) -> None:
        """Register ``models``, given as ``(model_id, mse)`` pairs, in order as the next versions of ``group``.

        The write is atomic and idempotent: retrying with the same ``registration_id`` is a no-op.
        """
        already_registered, max_package_id, max_version = (
            self.read()
            .agg(
                F.bool_or(F.col("registration") == registration_id),
                F.max("package_id"),
                F.max(F.when(F.col("model_group") == group, F.col("version"))),
            )
            .first()
        )
        if already_registered or not models:
            return
        now = datetime.now(UTC).replace(tzinfo=None)
        packages = [
            {
                "package_id": (max_package_id or 0) + offset,
                "model_group": group,
                "version": (max_version or 0) + offset,
                "status": status,
                "created_at": now,
                "model_id": model_id,
                "report": json.dumps(build_evaluation_report("mse", mse)),
                "registration": registration_id,
            }
            for offset, (model_id, mse) in enumerate(models, start=1)
        ]
        self.append(
            create_small_dataframe(self.spark, packages, MODEL_PACKAGES).coalesce(1)
        )
