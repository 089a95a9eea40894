"""Result tables that are overwritten on every job run."""

from pyspark.sql import DataFrame


def write_result(
    df: DataFrame,
    output: str,
    table_name: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as ``table_name`` under ``output`` and return a DataFrame that reads it back.

    Only that table is overwritten, never the ``output`` directory itself. CSV files include a header.
    """
    path = f"{output}/{table_name}"
    options = {"header": "true"} if file_format == "csv" else {}
    df.write.save(path, file_format, "overwrite", partition_by, **options)
    return df.sparkSession.read.load(path, file_format, df.schema, **options).select(
        df.columns
    )
