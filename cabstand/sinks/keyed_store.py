"""Keyed storage for small daily results, such as vendor and zone items."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.date_range import DateRange, distinct_dates
from cabstand.schemas import DATE, VENDOR_ITEMS, ZONE_ITEMS, build_schema
from cabstand.sinks.dated_table import DatedTable


class KeyedStore:
    """A Parquet table with one row per ``service_date`` and ``keys``.

    It is partitioned by month, as a date has at most a few hundred rows. Writes touch only the affected months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ):
        self.path = path
        self._keys = ("service_date", *keys)
        self._table = DatedTable(
            spark,
            path,
            build_schema(schema, service_month=DATE),
            "service_month",
            order=self._keys,
            summary=True,
        )

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._table.read().drop("service_month")

    def dates(self) -> list[date]:
        """Recover any interrupted commit, then return the distinct service dates."""
        self._table.recover()
        return distinct_dates(self.read(), "service_date")

    def changes(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are new or differ from the stored version."""
        self._table.recover()
        existing_df = self.read()
        return df.select(existing_df.columns).subtract(existing_df)

    def add(self, df: DataFrame) -> None:
        """Append ``df``, whose keys must be new. A date's rows go into one file, so they appear atomically."""
        self._table.append(_with_month(df))

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by key, leaving all other rows unchanged."""
        self._table.upsert(_with_month(df), self._keys)

    def replace_range(self, df: DataFrame, date_range: DateRange) -> None:
        """Overwrite ``date_range`` with the rows of ``df`` in that range, leaving other dates unchanged."""
        self._table.recover()
        months = [
            month
            for month in self._table.stored_dates()
            if month in date_range.whole_months()
        ]
        in_range = date_range.covers(F.col("service_date"))
        unchanged_df = self._table.read(months).filter(~in_range)
        self._table.rewrite(
            unchanged_df.unionByName(_with_month(df.filter(in_range))), months
        )


def vendor_store(spark: SparkSession, path: str) -> KeyedStore:
    """Return the store of daily vendor items at ``path``."""
    return KeyedStore(spark, path, VENDOR_ITEMS, ["vendorid"])


def zone_store(spark: SparkSession, path: str) -> KeyedStore:
    """Return the store of daily zone items at ``path``."""
    return KeyedStore(spark, path, ZONE_ITEMS, ["location"])


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("service_month", F.trunc("service_date", "month"))
