"""Preprocess a training table into stored train and test sets and a fitted transformer."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.durations import is_missing_duration
from cabstand.models.transformer import STATISTICS, FeatureTransformer, TableTransformer
from cabstand.operators.splits import filter_test_rows, train_rows
from cabstand.operators.training_rows import build_labelled_dataset
from cabstand.schemas import DATASET
from cabstand.session import cached, repartition_if_small
from cabstand.sinks.results import write_result
from cabstand.sources.tables import read_parquet
from cabstand.sources.training_tables import read_training_table
from cabstand.storage import Storage

log = logging.getLogger(__name__)

# Preprocessing artifact paths, relative to the output folder.
DATASETS_DIR = "datasets"
TRANSFORMER_DIR = "transformer"
LABEL_REPORT_FILE = "labels.json"


@dataclass(frozen=True)
class Dataset:
    """Labelled ``rows`` with a train/test split, and the transformer fitted on the train set if one was saved."""

    rows: DataFrame
    saved_transformer: TableTransformer | None = None

    @property
    def train(self) -> DataFrame:
        return train_rows(self.rows)

    @property
    def test(self) -> DataFrame:
        return filter_test_rows(self.rows)

    def transformer(self) -> FeatureTransformer:
        """Return the saved transformer, or fit a new one on the train set."""
        return (self.saved_transformer or TableTransformer.fit(self.train)).for_model()


def preprocess(
    spark: SparkSession, training_rows: str, output: str, split_by: str = "row_id"
) -> DataFrame:
    """Label and split a training table, fit the transformer on the train set, and return the stored dataset.

    The input is Parquet, or CSV with a header if its path ends in ``.csv``. Rows with the same ``split_by`` value
    share a split. Features and label are stored together under ``datasets/split=train`` and ``datasets/split=test``.
    ``labels.json`` reports how many rows were dropped for a missing or invalid duration.
    """
    input_metrics = Observation()
    output_metrics = Observation()
    missing_count = F.count_if(is_missing_duration(F.col("duration"))).alias("missing")
    input_df = read_training_table(spark, training_rows).observe(
        input_metrics, F.count("*").alias("rows"), missing_count
    )
    labelled_df = (
        build_labelled_dataset(input_df, split_by)
        .to(DATASET)
        .observe(output_metrics, F.count("*").alias("ok"))
    )
    stored_df = write_result(labelled_df, output, DATASETS_DIR, partition_by="split")

    label_counts = {
        "ok": output_metrics.get["ok"],
        "missing": input_metrics.get["missing"],
    }
    label_counts["invalid"] = input_metrics.get["rows"] - sum(label_counts.values())
    log.info(
        "%(missing)d rows have no duration and %(invalid)d an invalid one", label_counts
    )
    Storage(spark).write_json(f"{output}/{LABEL_REPORT_FILE}", label_counts)
    TableTransformer.fit(train_rows(stored_df)).save(f"{output}/{TRANSFORMER_DIR}")
    return stored_df


def read_dataset(spark: SparkSession, path: str) -> Dataset:
    """Read the output of :func:`preprocess`, or read a raw training table and label and split it."""
    if Storage(spark).exists(f"{path}/{TRANSFORMER_DIR}/{STATISTICS}"):
        df = read_parquet(spark, f"{path}/{DATASETS_DIR}", DATASET)
        return Dataset(df, TableTransformer.load(spark, f"{path}/{TRANSFORMER_DIR}"))
    return Dataset(
        build_labelled_dataset(
            repartition_if_small(read_training_table(spark, path), "row_id")
        )
    )


@contextmanager
def open_dataset(spark: SparkSession, path: str) -> Iterator[Dataset]:
    """Like :func:`read_dataset`, but label a raw training table once and cache it for reuse within the context."""
    dataset = read_dataset(spark, path)
    with nullcontext() if dataset.saved_transformer else cached(dataset.rows):
        yield dataset
