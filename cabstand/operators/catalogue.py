"""Model catalogue queries: selecting each group's package for deployment and applying the quality gate."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cabstand.functions.json_values import (
    ANY_VALUE,
    get_json_field,
    json_object_schema,
    extract_json_number,
    parse_json_object,
)
from cabstand.schemas import METRIC_PATHS

APPROVED = "Approved"
STATUSES = (APPROVED, "Rejected", "PendingManualApproval")

# Quality gate thresholds. MAX_MSE corresponds to an RMSE of ten minutes.
MIN_ACCURACY = 0.8
MAX_MSE = 360_000.0


class NoApprovedPackageError(LookupError):
    """Raised when a model group has no approved package to deploy."""


def get_latest_approved_packages(packages: DataFrame) -> DataFrame:
    """Return the latest approved package for each model group, breaking ties by highest version."""
    latest = F.max(F.struct("created_at", "version", "package_id", "model_id")).alias(
        "newest"
    )
    return (
        packages.filter(F.col("status") == APPROVED)
        .groupBy("model_group")
        .agg(latest)
        .select(
            "model_group",
            "newest.package_id",
            "newest.version",
            "newest.created_at",
            "newest.model_id",
        )
    )


def get_latest_approved_package(packages: DataFrame, model_group: str) -> Row:
    """Return the latest approved package for ``model_group``."""
    package = get_latest_approved_packages(
        packages.filter(F.col("model_group") == model_group)
    ).first()
    if package is None:
        raise NoApprovedPackageError(
            f"Model group {model_group!r} has no package with status {APPROVED!r}"
        )
    return package


def with_report_metrics(packages: DataFrame) -> DataFrame:
    """Add ``mse`` and ``accuracy`` from each package's JSON report. Missing or non-numeric metrics are null."""
    report_schema = json_object_schema(
        **{path[0]: ANY_VALUE for path in METRIC_PATHS.values()}
    )
    metrics = {
        metric: extract_json_number(get_json_field(F.col("parsed"), root_key), path)
        for metric, (root_key, *path) in METRIC_PATHS.items()
    }
    return (
        packages.withColumn("parsed", parse_json_object(F.col("report"), report_schema))
        .withColumns(metrics)
        .drop("parsed")
    )


def apply_quality_gate(
    packages: DataFrame, min_accuracy: float = MIN_ACCURACY, max_mse: float = MAX_MSE
) -> DataFrame:
    """Flag each package as ``admitted`` if its reported MSE, or accuracy when MSE is absent, meets the threshold.

    Accuracy is used as reported, but a value outside 0 to 1 is flagged as ``suspect`` because it is
    probably a mislabelled MSE.
    """
    mse, accuracy = F.col("mse"), F.col("accuracy")
    false_lit = F.lit(False)
    return with_report_metrics(packages).select(
        "package_id",
        F.when(mse.isNotNull(), "mse")
        .when(accuracy.isNotNull(), "accuracy")
        .alias("metric"),
        F.coalesce(mse, accuracy).alias("value"),
        F.coalesce(mse <= max_mse, accuracy >= min_accuracy, false_lit).alias(
            "admitted"
        ),
        F.coalesce(mse.isNull() & ~accuracy.between(0, 1), false_lit).alias("suspect"),
    )
