"""Plans for training, evaluating and registering duration models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.date_range import DateRange
from cabstand.jobs import registry, training
from cabstand.models.duration import get_latest_model, explode_parameters
from cabstand.models.evaluation import errors_by_zone_and_hour
from cabstand.models.training import TrainingSettings
from cabstand.operators import catalogue
from cabstand.operators.extracts import DATED_KEYS
from cabstand.operators.splits import filter_test_rows
from cabstand.operators.training_rows import build_labelled_dataset
from cabstand.plans import sql
from cabstand.plans.files import TRAINING_DATES
from cabstand.schemas import DROPOFF, LABEL, PICKUP, SURCHARGE
from cabstand.session import new_workspace_path
from cabstand.sinks.catalogue import Catalogue
from cabstand.sources.tables import load_table, get_table_path

_MODEL_ERRORS_SQL = f"""
{sql.TRAINING_ROWS},
{sql.scoring_ctes('''
    SELECT *, unnest((SELECT list(model_id) FROM saved_models)) AS model_id
    FROM labelled WHERE split = 'test' ''')},
errors AS (
    SELECT model_id, count(prediction) AS test_rows, avg((prediction - duration_seconds) ** 2) AS mse
    FROM saved_models LEFT JOIN scored USING (model_id) GROUP BY model_id
)"""


def copy_catalogue(spark: SparkSession, tables: str) -> Catalogue:
    """Create a working copy of the model catalogue."""
    catalogue_copy = Catalogue(spark, f"{new_workspace_path(spark)}/model_packages")
    catalogue_copy.append(load_table(spark, tables, "model_packages"))
    return catalogue_copy


def train_network_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train a network on the seven unencoded features and return its parameters."""
    training_path = get_table_path(tables, "training_rows")
    settings = TrainingSettings(encoded=False)
    saved_model = training.train_duration_model(
        spark, training_path, new_workspace_path(spark), settings
    )
    return explode_parameters(saved_model).drop("model_id")


def duration_model_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train a network on the encoded features and return its test predictions."""
    return training.run_duration_workflow(
        spark, get_table_path(tables, "training_rows"), new_workspace_path(spark)
    )


def duration_loss_history(spark: SparkSession, tables: str) -> DataFrame:
    """Train a network on the encoded features and return its training and validation loss per epoch."""
    output = new_workspace_path(spark)
    training.train_duration_model(
        spark, get_table_path(tables, "training_rows"), output
    )
    return training.read_loss_history(spark, output)


def trips_to_duration_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train a network directly from the trips and return each extract row with its prediction."""
    scored = training.train_from_trips(
        spark, get_table_path(tables, "trips"), new_workspace_path(spark)
    )
    return scored.select(*DATED_KEYS, LABEL, "split", "prediction")


def extracts_to_duration_model(
    spark: SparkSession, tables: str, dates: DateRange = TRAINING_DATES
) -> DataFrame:
    """Train a network on the published extracts for a date range and score each row that has a duration."""
    scored = training.train_from_extracts(
        spark, get_table_path(tables, "extract_lines"), new_workspace_path(spark), dates
    )
    input_columns = (
        "file_path",
        PICKUP,
        DROPOFF,
        "day",
        "pulocationid",
        "dolocationid",
        "month",
        SURCHARGE,
    )
    return scored.select(*input_columns, LABEL, "split", "prediction", "test_mse")


def linear_duration_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Train a ridge regression baseline for the network and return the baseline's test predictions."""
    return training.train_linear_baseline(
        spark, get_table_path(tables, "training_rows"), new_workspace_path(spark)
    )


def resume_network_training(spark: SparkSession, tables: str) -> DataFrame:
    """Resume training the latest saved model and return its train and test errors over five more updates."""
    models_path = get_table_path(tables, "saved_models")
    training_path = get_table_path(tables, "training_rows")
    return training.resume_training(
        spark, models_path, training_path, new_workspace_path(spark)
    )


def evaluate_models_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the test MSE of each saved model."""
    models_path = get_table_path(tables, "saved_models")
    training_path = get_table_path(tables, "training_rows")
    return training.evaluate_models(
        spark, models_path, training_path, new_workspace_path(spark)
    )


EVALUATE_MODELS_JOB_SQL = f"WITH {_MODEL_ERRORS_SQL} SELECT * FROM errors"


def model_error_by_zone_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the latest model's test MSE by pickup zone and hour."""
    test_df = filter_test_rows(
        build_labelled_dataset(load_table(spark, tables, "training_rows"))
    )
    return errors_by_zone_and_hour(
        test_df, get_latest_model(load_table(spark, tables, "saved_models"))
    )


MODEL_ERROR_BY_ZONE_HOUR_SQL = f"""
WITH {sql.TRAINING_ROWS},
{sql.scoring_ctes(f"SELECT *, {sql.LATEST_MODEL} AS model_id FROM labelled WHERE split = 'test'")}
SELECT x[2]::INT AS pulocationid, x[6]::INT AS pickup_hour, count(*) AS test_rows,
    avg(duration_seconds) AS mean_label, avg(prediction) AS mean_prediction,
    avg((prediction - duration_seconds) ** 2) AS mse
FROM scored GROUP BY 1, 2"""


def register_models_job(spark: SparkSession, tables: str) -> DataFrame:
    """Register saved models that match or beat the mean-label baseline and return the updated catalogue."""
    catalogue_copy = copy_catalogue(spark, tables)
    models_path = get_table_path(tables, "saved_models")
    training_path = get_table_path(tables, "training_rows")
    registry.register_models(
        spark,
        models_path,
        training_path,
        catalogue_copy.path,
        run_id=catalogue_copy.path,
    )
    is_new = F.col("registration").eqNullSafe(catalogue_copy.path)
    packages = catalogue_copy.read().withColumns(
        {"is_new": is_new, "report": F.when(is_new, F.col("report"))}
    )
    return catalogue.with_report_metrics(packages).select(
        "model_group", "version", "status", "model_id", "is_new", "mse"
    )


REGISTER_MODELS_JOB_SQL = f"""
WITH {_MODEL_ERRORS_SQL},
threshold AS (
    SELECT avg((duration_seconds - (SELECT avg(duration_seconds) FROM labelled WHERE split = 'train')) ** 2)
    FROM labelled WHERE split = 'test'
)
SELECT model_group, version, status, model_id, false AS is_new, NULL::DOUBLE AS mse FROM model_packages
UNION ALL
SELECT 'trip-duration',
    (SELECT coalesce(max(version), 0) FROM model_packages WHERE model_group = 'trip-duration')
        + row_number() OVER (ORDER BY mse DESC, model_id),
    'Approved', model_id, true, mse
FROM errors WHERE mse <= (FROM threshold)"""


def latest_approved_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest approved package to deploy for each model group."""
    return catalogue.get_latest_approved_packages(
        load_table(spark, tables, "model_packages")
    )


LATEST_APPROVED_MODEL_SQL = f"WITH {sql.SERVING_PACKAGES} SELECT * FROM serving"


def model_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Check each package's reported metric against its quality threshold."""
    return catalogue.apply_quality_gate(load_table(spark, tables, "model_packages"))


MODEL_QUALITY_GATE_SQL = f"""
WITH reported AS (
    SELECT package_id, {sql.json_number("document", "$.regression_metrics.mse.value")} AS mse,
        {sql.json_number("document", "$.classification_metrics.accuracy.value")} AS accuracy
    FROM (SELECT package_id, CASE WHEN json_valid(report) THEN report END AS document FROM model_packages)
)
SELECT package_id, CASE WHEN mse IS NOT NULL THEN 'mse' WHEN accuracy IS NOT NULL THEN 'accuracy' END AS metric,
    coalesce(mse, accuracy) AS value,
    CASE metric WHEN 'mse' THEN mse <= 360000 WHEN 'accuracy' THEN accuracy >= 0.8 ELSE false END AS admitted,
    CASE metric WHEN 'accuracy' THEN accuracy NOT BETWEEN 0 AND 1 ELSE false END AS suspect
FROM reported"""
