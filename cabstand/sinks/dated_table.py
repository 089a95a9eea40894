"""A plain Parquet or CSV table partitioned by date, with writes that are safe to rerun.

Any Spark job can read the table. Concurrent writers are not supported.
"""

import dataclasses
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand.date_range import days_in_months, distinct_dates
from cabstand.operators.balancing import rebalance_by_date
from cabstand.operators.lookups import lookup_join
from cabstand.session import (
    cached,
    checkpoint,
    create_small_dataframe,
    temporary_settings,
)
from cabstand.sinks import swap
from cabstand.storage import Storage

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
}

# Each date needs its own file, however small. Without this, AQE would coalesce all small dates into one task.
SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}


@dataclasses.dataclass
class DatedTable:
    """A table at ``path``, partitioned by ``date_column`` and sorted by ``order`` within each file.

    A ``summary`` table has few rows per date and writes one file per partition. Otherwise, Spark splits
    large partitions across tasks and files as needed; ``sizes`` holds the expected row count per date.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str = "service_date"
    file_format: str = "parquet"
    order: Sequence[str] = ()
    summary: bool = False
    sizes: Mapping[date | None, int] = dataclasses.field(default_factory=dict)

    def expecting(self, df: DataFrame) -> "DatedTable":
        """Return a copy of this table that uses the per-date row counts of ``df`` to handle skew on write."""
        return dataclasses.replace(
            self, sizes=dict(df.groupBy(self.date_column).count().collect())
        )

    def read(self, dates: Container[date | None] | None = None) -> DataFrame:
        """Read the partitions for ``dates`` (all by default). Files in other partitions are not listed."""
        selected_dates = [
            day for day in self.stored_dates() if dates is None or day in dates
        ]
        if not selected_dates:
            return create_small_dataframe(self.spark, [], self.schema)
        paths = (
            [self.path]
            if dates is None
            else [self._folder(day) for day in selected_dates]
        )
        df = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path, **self._options
        )
        return df.select(self.schema.names)

    def stored_dates(self) -> list[date | None]:
        """List the dates that have a partition directory."""
        prefix = f"{self.date_column}="
        values = (
            name[len(prefix) :]
            for name in self._storage.names(self.path)
            if name.startswith(prefix)
        )
        return [_parse_date(value) for value in values]

    def dates_in(self, df: DataFrame) -> set[date | None]:
        """Return the distinct partition dates in ``df``."""
        return set(distinct_dates(df, self.date_column))

    def append(self, df: DataFrame, change: str | None = None) -> None:
        """Append ``df`` without modifying existing files. Record ``change``, if given, for :meth:`has_applied`.

        Spark's append mode is avoided because it would also commit files left by an interrupted writer.
        """
        self.recover()
        with self._staged(df) as staged:
            self.commit(staged, change=change)

    def replace(self, df: DataFrame, dates: Container[date | None]) -> None:
        """Overwrite the partitions present in ``df`` and drop any other existing partitions in ``dates``.

        ``df`` must not be derived from this table; use :meth:`rewrite` in that case.
        """
        self.recover()
        existing_dates = (day for day in self.stored_dates() if day in dates)
        old_files = [
            (day, name)
            for day in existing_dates
            for name in self._storage.names(self._folder(day), limit=1)
        ]
        self._save(df, "overwrite")
        # Dynamic partition overwrite skips dates with no new rows. File names are unique per write, so a
        # partition that still contains an old file is stale.
        stale_dates = [
            day
            for day, name in old_files
            if self._storage.exists(f"{self._folder(day)}/{name}")
        ]
        if stale_dates:
            with self._storage.staging(self.path) as staging_dir:
                self.commit(StagedRows(self, staging_dir), stale_dates)

    def rewrite(
        self, df: DataFrame, dates: Iterable[date | None], change: str | None = None
    ) -> None:
        """Overwrite partitions like :meth:`replace`, for ``df`` derived from this table after :meth:`recover`.

        Spark deletes a partition before moving in its replacement, so a crash in between would lose the only
        copy of the data. The output is instead staged and swapped in, which can be resumed after a restart.
        """
        with self._staged(df) as staged:
            self.commit(staged, {*dates, *staged.table.stored_dates()}, change)

    def commit(
        self,
        staged: "StagedRows",
        replaced: Iterable[date | None] = (),
        change: str | None = None,
    ) -> None:
        """Drop the ``replaced`` partitions and add the ``staged`` files, using only renames."""
        partition_names = map(self._folder_name, replaced)
        swap.commit_staged(
            self._storage,
            self.path,
            staged.staging,
            staged.name,
            partition_names,
            change,
        )

    def write_new(self, df: DataFrame, *outer_partition_cols: str) -> None:
        """Create the table from ``df``, partitioned by ``outer_partition_cols`` and then by date."""
        self._save(df, "error", *outer_partition_cols)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``. Only the partitions present in ``df`` are read and rewritten."""
        self.recover()
        if not self.stored_dates():
            self.append(df)
            return
        with cached(df):
            dates = self.dates_in(df)
            if dates:
                unchanged_df = self.read(dates).join(df, list(keys), "left_anti")
                self.rewrite(
                    unchanged_df.unionByName(df.select(self.schema.names)), dates
                )

    def reload_files(self, df: DataFrame, files_df: DataFrame) -> None:
        """Replace all rows previously loaded from the files in ``files_df`` with ``df``."""
        self.forget_files(files_df)
        self.append(df)

    def forget_files(self, files_df: DataFrame) -> None:
        """Delete rows whose ``file_path`` is in ``files_df`` by rewriting the affected partitions."""
        self.recover()
        if self.stored_dates():
            sources_df = checkpoint(
                files_df.select("file_path", "file_date").distinct()
            )
            if dates := self.dates_of_files(sources_df):
                retained_df = lookup_join(
                    self.read(dates),
                    sources_df.select("file_path"),
                    ["file_path"],
                    "left_anti",
                )
                self.rewrite(retained_df, dates)

    def dates_of_files(self, files_df: DataFrame) -> set[date | None]:
        """Return the partition dates containing rows whose ``file_path`` is in ``files_df``.

        A file's rows have a null date or fall in the month of its ``file_date``, so only those partitions are scanned.
        """
        self.recover()
        candidate_dates = {None, *days_in_months(files_df, "file_date")}.intersection(
            self.stored_dates()
        )
        if not candidate_dates:
            return set()
        paths_df = files_df.select("file_path")
        return self.dates_in(
            lookup_join(
                self.read(candidate_dates), paths_df, ["file_path"], "left_semi"
            )
        )

    def has_applied(self, change: str) -> bool:
        """Return whether the write identified by ``change`` has been committed."""
        return swap.has_applied(self._storage, self.path, change)

    def recover(self) -> None:
        """Complete any commit that a previous run staged but did not finish."""
        swap.recover_interrupted_commits(self._storage, self.path)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator["StagedRows"]:
        with self._storage.staging(self.path) as staging_dir:
            staged = StagedRows(self, staging_dir)
            staged.table.write_new(df)
            yield staged

    def _by_date(self, df: DataFrame) -> DataFrame:
        df = df.select(self.schema.names)
        if self.summary:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, self.date_column
            )
        return rebalance_by_date(df, self.date_column, self.sizes)

    def _save(self, df: DataFrame, mode: str, *outer_partition_cols: str) -> None:
        partition_cols = [*outer_partition_cols, self.date_column]
        writer = (
            self._by_date(df)
            .sortWithinPartitions(*partition_cols, *self.order)
            .write.options(**self._options)
        )
        with temporary_settings(
            df.sparkSession, {} if self.summary else SMALL_WRITE_CONF
        ):
            writer.save(
                self.path,
                self.file_format,
                mode,
                partition_cols,
                partitionOverwriteMode="dynamic",
            )

    def _folder(self, day: date | None) -> str:
        return f"{self.path}/{self._folder_name(day)}"

    def _folder_name(self, day: date | None) -> str:
        return f"{self.date_column}={day.isoformat() if day else NULL_PARTITION}"

    @property
    def _options(self) -> dict[str, str]:
        return CSV_OPTIONS if self.file_format == "csv" else {}

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark)


@dataclasses.dataclass(frozen=True)
class StagedRows:
    """Uncommitted rows for ``target``, written with its layout to subdirectory ``name`` of ``staging``."""

    target: DatedTable
    staging: str
    name: str = "rows"

    @property
    def table(self) -> DatedTable:
        return dataclasses.replace(self.target, path=f"{self.staging}/{self.name}")


def _parse_date(value: str) -> date | None:
    return None if value == NULL_PARTITION else date.fromisoformat(value)
