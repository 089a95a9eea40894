"""Utilities for running NumPy code over size-bounded Arrow batches.

A ``compute`` function returns a mapping from column names to arrays. Schemas are DDL strings.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.llm.arrays import find_runs

Columns = Mapping[str, Any]

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 512 * 1024

# At Spark's default size, a text batch takes tens of megabytes and is copied several times off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with a column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def rechunk(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``chunk_bytes`` bytes, without splitting any row."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = _row_sizes(batch)
        for start, count in zip(
            *find_runs(
                (buffered_bytes + np.cumsum(row_sizes) - row_sizes) // chunk_bytes
            )
        ):
            buffer.append(batch.slice(start, count))
            buffered_bytes += int(row_sizes[start : start + count].sum())
            if buffered_bytes >= chunk_bytes:
                yield pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = buffered_bytes % chunk_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def with_computed_columns(
    rows: DataFrame,
    input_cols: Iterable[Column],
    compute: Callable[..., Columns],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``compute`` to ``input_cols`` as arrays, and add or replace the columns declared in ``output_ddl``.

    The other columns of ``rows`` never leave the JVM.
    """
    _set_default_batch_size(rows.sparkSession)
    schema, arrow_schema = _parse_schemas(output_ddl)

    def evaluate(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in rechunk(
            map(pa.RecordBatch.from_struct_array, structs), chunk_bytes
        ):
            yield _to_record_batch(
                compute(*chunk.columns), arrow_schema
            ).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic so that filtering on an output field does not make Spark evaluate it twice.
    compute_udf = F.arrow_udf(evaluate, schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input{index}") for index, column in enumerate(input_cols))
    )
    result_col = unique_column_name(rows, "_fields")
    computed_df = rows.withColumn(result_col, compute_udf(input_struct))
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each chunk of ``rows``. Each call may return any number of rows."""
    return map_partition_chunks(
        rows, lambda chunks: map(compute, chunks), columns, chunk_bytes
    )


def map_partition_chunks(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, but ``compute`` iterates over a partition's chunks and can keep state across them."""
    _set_default_batch_size(rows.sparkSession)
    schema, arrow_schema = _parse_schemas(columns)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(result, arrow_schema)
            for result in compute(rechunk(batches, chunk_bytes))
        )
        _release_memory()

    return rows.mapInArrow(evaluate, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[[pa.RecordBatch], Columns],
    columns: str,
) -> DataFrame:
    """Apply ``compute`` to each group, producing any number of rows. The caller must bound the group size."""
    schema, arrow_schema = _parse_schemas(columns)
    groups = repartition_for_compute(rows, *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: _to_arrow_table(compute(_table_to_batch(group)), arrow_schema),
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    compute: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    columns: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames and process only the keys present in both."""
    schema, arrow_schema = _parse_schemas(columns)

    def evaluate(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not (left_group.num_rows and right_group.num_rows):
            return arrow_schema.empty_table()
        return _to_arrow_table(
            compute(_table_to_batch(left_group), _table_to_batch(right_group)),
            arrow_schema,
        )

    # toDF assigns new expression ids, avoiding ambiguous columns when both sides derive from the same DataFrame.
    left, right = (
        repartition_for_compute(df.toDF(*df.columns), *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(evaluate, schema)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small, compute-heavy data into too few tasks."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def build_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def explode_list_column(column: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
    """Explode a list-of-structs column into parent row indices and a record batch. Null lists count as empty."""
    return pc.list_parent_indices(column).to_numpy(), pa.RecordBatch.from_struct_array(
        column.flatten()
    )


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured. It is not restored, as lazy plans read it at execution."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Reused workers would otherwise retain it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    _release_memory()
    return pa.table(_to_record_batch(columns, arrow_schema))


def _parse_schemas(columns: str) -> tuple[StructType, pa.Schema]:
    schema = StructType.fromDDL(columns)
    return schema, to_arrow_schema(schema)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def _table_to_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(table.to_batches())


def _row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, 8 * batch.num_columns, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
    return sizes
