"""Read training tables from Parquet or from CSV with a header row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.csv_fields import is_not_missing, parse_field
from cabstand.functions.keys import DIGEST_COLUMNS
from cabstand.operators.numbering import number_duplicates
from cabstand.schemas import DATASET, FEATURES, TRAINING_ROWS
from cabstand.sources.tables import read_with_required_columns, require_columns


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the file or directory at ``path`` as CSV with headers if it ends in ``.csv``, otherwise as Parquet.

    Fails on a missing feature or label column, or on a non-numeric CSV feature. If a CSV has no ``row_id``
    column, ids are generated deterministically, independent of row order and file layout.
    """
    if not path.rstrip("/").endswith(".csv"):
        return read_with_required_columns(spark, path, TRAINING_ROWS.names)
    trim_options = {"ignoreLeadingWhiteSpace": True, "ignoreTrailingWhiteSpace": True}
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, mode="FAILFAST", **trim_options
    )
    columns = [*FEATURES, "duration"]
    parsed_df = require_columns(raw_df, columns, path).withColumns(
        {name: _parse_feature(name) for name in FEATURES}
    )
    if "row_id" in map(str.lower, parsed_df.columns):
        return parsed_df.withColumn("row_id", F.col("row_id").cast("long"))
    return number_duplicates(parsed_df.select(columns), columns).withColumn(
        "row_id", F.xxhash64(*DIGEST_COLUMNS, "occurrence")
    )


def _parse_feature(name: str) -> Column:
    error_expr = (
        f"raise_error(concat('The training table has an invalid {name}: ', {name}))"
    )
    return F.expr(
        f"coalesce({parse_field(name, DATASET[name].dataType)}, if({is_not_missing(name)}, {error_expr}, NULL))"
    )
