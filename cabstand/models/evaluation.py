"""Evaluation metrics for duration models. Rows are weighted equally and outliers are not removed."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.models.batches import sum_over_batches
from cabstand.models.duration import DurationModel, iter_model_batches
from cabstand.operators.splits import TEST, TRAIN
from cabstand.operators.training_rows import build_trip_features
from cabstand.schemas import FEATURES, LABEL


class EvaluationResult(NamedTuple):
    """Row count and per-model mean squared error (MSE). Each MSE is None for an empty dataset."""

    rows: int
    errors: list[float | None]


@dataclass(frozen=True)
class ModelMetrics:
    """Test-set metrics for a saved model."""

    model_id: int
    test_rows: int
    mse: float | None


def mean_squared_error() -> Column:
    """Return the ``mse`` aggregate expression over the label and ``prediction`` columns."""
    error = F.col("prediction") - F.col(LABEL)
    return F.avg(error * error).alias("mse")


def compute_mse(predictions_df: DataFrame) -> float | None:
    """Return the MSE of the predictions, or None if the DataFrame is empty."""
    return predictions_df.agg(mean_squared_error()).first().mse


def mean_predictor_mse(dataset: DataFrame) -> float | None:
    """Return the test MSE of a baseline that predicts the mean training label, or None if either split is empty."""
    train_label, test_label = (
        F.when(F.col("split") == split, F.col(LABEL)) for split in (TRAIN, TEST)
    )
    bias = F.avg(test_label) - F.avg(train_label)
    return dataset.agg(F.var_pop(test_label) + bias * bias).first()[0]


def compute_model_mses(
    df: DataFrame, models: Sequence[DurationModel]
) -> EvaluationResult:
    """Compute each model's MSE in a single pass over a labelled DataFrame."""

    def evaluate_batch(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        squared_errors = (
            np.square(model.predict(features) - labels).sum() for model in models
        )
        return np.array([len(labels), *squared_errors])

    count, *sums = sum_over_batches(df, evaluate_batch, 1 + len(models)).tolist()
    return EvaluationResult(
        int(count), [total / count if count else None for total in sums]
    )


def compute_saved_model_metrics(
    df: DataFrame, saved_models: DataFrame
) -> list[ModelMetrics]:
    """Evaluate every saved model on a labelled DataFrame."""
    metrics = []
    for model_batch in iter_model_batches(saved_models):
        result = compute_model_mses(df, list(model_batch.values()))
        metrics += [
            ModelMetrics(model_id, result.rows, mse)
            for model_id, mse in zip(model_batch, result.errors)
        ]
    return metrics


def errors_by_zone_and_hour(df: DataFrame, model: DurationModel) -> DataFrame:
    """Compute error metrics by pickup zone and hour. Null keys are grouped under their imputed values."""
    return (
        model.transform(model.transformer.fill(df))
        .groupBy("pulocationid", "pickup_hour")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(LABEL).alias("mean_label"),
            F.avg("prediction").alias("mean_prediction"),
            mean_squared_error(),
        )
    )


def errors_by_date(trips: DataFrame, model: DurationModel) -> DataFrame:
    """Compute the MSE of completed trips by service date. Supports streaming DataFrames."""
    completed_df = (
        build_trip_features(trips)
        .filter(F.isnotnull(LABEL))
        .select("service_date", *FEATURES, LABEL)
    )
    return (
        model.transform(completed_df)
        .groupBy("service_date")
        .agg(F.count("*").alias("trip_count"), mean_squared_error())
    )
