"""File naming conventions and schemas for monthly trip CSVs and daily extract CSVs."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.date_range import DateRange
from cabstand.schemas import EXTRACT_RECORD, TRIP_RECORD


@dataclass(frozen=True)
class FileKind:
    """A CSV file type. ``name_pattern`` must match the full file name and capture its date in the first group."""

    name_pattern: str
    columns: StructType
    monthly: bool

    def reading(self, *names: str) -> "FileKind":
        """Return a copy pruned to the named columns, so invalid values in other columns do not reject a line."""
        return replace(
            self,
            columns=StructType(
                [field for field in self.columns if field.name in names]
            ),
        )

    def file_date(self, path: Column) -> Column:
        """Parse the date from a file name, using the first of the month for monthly files.

        Returns null if the name does not match or the date is invalid.
        """
        date_str = F.regexp_extract(
            F.substring_index(path, "/", -1), rf"\A{self.name_pattern}\z", 1
        )
        return F.replace(date_str, F.lit("_"), F.lit("-")).try_cast("date")

    def with_file_date(self, df: DataFrame) -> DataFrame:
        """Add a ``file_date`` column parsed from ``file_path``."""
        return df.withColumn("file_date", self.file_date(F.col("file_path")))

    def file_dates(self, dates: DateRange) -> DateRange:
        """Return the range of file dates needed to cover ``dates``."""
        return dates.whole_months() if self.monthly else dates


# File name patterns for incoming trip files and published extracts.
MONTHLY_TRIP_FILES = FileKind(
    r"yellow_tripdata_((?!0000)\d{4}-\d\d)\.csv", TRIP_RECORD, monthly=True
)
EXTRACT_FILES = FileKind(
    r"((?!0000)\d{4}_\d\d_\d\d)_df\.csv", EXTRACT_RECORD, monthly=False
)
EXTRACT_NAME_FORMAT = "{0.year:04}_{0.month:02}_{0.day:02}_df.csv"

# An extract is a single file or a directory of the same name containing part files, each with its own header.
PART_PATTERN = r"(?<=_df\.csv)/part-[^/]+\.csv\z"


def logical_file_path(path: Column) -> Column:
    """Strip the part file suffix from an extract path. Other paths are unchanged."""
    return F.regexp_replace(path, PART_PATTERN, "")


def parent_dir(path: Column) -> Column:
    """Return the parent directory of ``path``, or an empty string if it contains no slash."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)
