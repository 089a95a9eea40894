"""Helpers for processing Arrow batches with NumPy and summing the results across tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabstand.schemas import FEATURES, LABEL

# A (features, labels) pair. The feature matrix has seven columns, with nulls as NaN.
LabelledBatch = tuple[np.ndarray, np.ndarray]

# Process batches in slices so that intermediate matrices fit in the CPU cache.
SLICE_ROWS = 768


def as_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow double columns into a NumPy matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[LabelledBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Stream each partition of a labelled DataFrame through ``partition_fn`` and sum the resulting vectors.

    The element-wise sum runs in Spark, so the driver collects only ``size`` values regardless of the task count.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (as_matrix(batch.columns) for batch in batches)
        vector = partition_fn((matrix[:, :-1], matrix[:, -1]) for matrix in matrices)
        yield pa.record_batch({"entry": np.arange(size), "value": vector})

    numeric_df = df.selectExpr(
        *(f"CAST({name} AS DOUBLE)" for name in (*FEATURES, LABEL))
    )
    sums = (
        numeric_df.mapInArrow(process_partition, "entry long, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``batch_fn(features, labels)`` over all batches of a labelled DataFrame."""

    def sum_partition(batches: Iterator[LabelledBatch]) -> np.ndarray:
        total = np.zeros(size)
        for features, labels in batches:
            for start in range(0, len(labels), SLICE_ROWS):
                total += batch_fn(
                    features[start : start + SLICE_ROWS],
                    labels[start : start + SLICE_ROWS],
                )
        return total

    return sum_over_partitions(df, sum_partition, size)
