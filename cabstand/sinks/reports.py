"""Evaluation reports, stored as one nested JSON document per model."""

from pyspark.sql import SparkSession

from cabstand.schemas import METRIC_PATHS
from cabstand.storage import Storage

REPORT_NAME = "evaluation.json"


def build_evaluation_report(metric: str, value: float | None) -> dict:
    """Build the report for ``metric``. The standard deviation is ``"NaN"`` because there is only one test set."""
    metric_group, metric_name, value_key = METRIC_PATHS[metric]
    return {
        metric_group: {metric_name: {value_key: value, "standard_deviation": "NaN"}}
    }


def write_report(
    spark: SparkSession, folder: str, metric: str, value: float | None
) -> None:
    """Write the report of one metric as ``evaluation.json`` in ``folder``."""
    Storage(spark).write_json(
        f"{folder}/{REPORT_NAME}", build_evaluation_report(metric, value)
    )


def read_report(spark: SparkSession, folder: str, metric: str) -> float | None:
    """Read the metric value written by :func:`write_report`."""
    metric_group, metric_name, value_key = METRIC_PATHS[metric]
    return Storage(spark).read_json(f"{folder}/{REPORT_NAME}")[metric_group][
        metric_name
    ][value_key]
