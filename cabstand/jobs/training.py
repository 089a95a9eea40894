"""Training and evaluation jobs for duration models.

``dataset`` is the path to preprocessing output or a training table. Training jobs save their model to
``output/model`` as a one-row saved-models table, which the evaluation, registry and scoring jobs read.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.date_range import ALL_DATES, DateRange
from cabstand.jobs.datasets import Dataset, open_dataset, preprocess, read_dataset
from cabstand.jobs.extracts import gather_extracts, consolidated_extracts_table
from cabstand.models.duration import DurationModel, get_latest_model
from cabstand.models.evaluation import compute_mse, compute_saved_model_metrics
from cabstand.models.fine_tuning import fine_tune
from cabstand.models.linear import REG_PARAM, LinearDurationModel
from cabstand.models.training import TrainingSettings, train_network
from cabstand.operators.extracts import trip_extract
from cabstand.operators.splits import hash_split
from cabstand.operators.training_rows import (
    build_dataset_from_extract,
    label_extract_rows,
    training_table,
)
from cabstand.operators.trips import filter_trips_by_date
from cabstand.schemas import (
    DOUBLE,
    FEATURES,
    INT,
    LABEL,
    LONG,
    MODEL_ERRORS,
    SAVED_MODELS,
    TRIPS,
    build_schema,
)
from cabstand.session import create_small_dataframe
from cabstand.sinks.reports import read_report, write_report
from cabstand.sinks.results import write_result
from cabstand.sources.tables import digest, compute_fingerprint, read_parquet
from cabstand.storage import Storage

log = logging.getLogger(__name__)

MODEL = "model"
HISTORY = "history.json"

# Output directories for the workflow stages.
GATHERED = "gather"
PREPROCESSED = "preprocess"
TRAINED = "train"
EVALUATED = "evaluate"
TRAINING_CSV = "training_rows.csv"

PREDICTIONS = build_schema(row_id=LONG, duration_seconds=DOUBLE, prediction=DOUBLE)
EPOCH_LOSSES = build_schema(epoch=INT, loss=DOUBLE, validation_loss=DOUBLE)
STEP_LOSSES = build_schema(step=INT, train_mse=DOUBLE, test_mse=DOUBLE)


def train_duration_model(
    spark: SparkSession,
    dataset: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train the network, save it with its transformer and per-epoch losses, and return the saved model row."""
    with open_dataset(spark, dataset) as data:
        return _train_and_save(data, output, settings)


def read_loss_history(spark: SparkSession, output: str) -> DataFrame:
    """Read the per-epoch losses of the training run saved in ``output``."""
    return create_small_dataframe(
        spark, Storage(spark).read_json(f"{output}/{HISTORY}"), EPOCH_LOSSES
    )


def evaluate_models(
    spark: SparkSession, models: str, dataset: str, reports: str
) -> DataFrame:
    """Evaluate every saved model on the test set, write a JSON report for each, and return the metrics."""
    model_metrics = compute_saved_model_metrics(
        read_dataset(spark, dataset).test, read_parquet(spark, models, SAVED_MODELS)
    )
    for metrics in model_metrics:
        write_report(
            spark, f"{reports}/model_id={metrics.model_id}", "mse", metrics.mse
        )
    return create_small_dataframe(spark, map(asdict, model_metrics), MODEL_ERRORS)


def run_duration_workflow(
    spark: SparkSession,
    training_rows: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    split_by: str = "row_id",
) -> DataFrame:
    """Run preprocessing, training and evaluation, and return the test set predictions.

    A restart skips stages that already completed with the same input files and settings.
    """
    preprocess_dir, train_dir, eval_dir = (
        f"{output}/{stage}" for stage in (PREPROCESSED, TRAINED, EVALUATED)
    )
    data_fingerprint = compute_fingerprint(spark, [training_rows], split_by)
    model_fingerprint = digest(data_fingerprint, settings)
    _run_stage(
        spark,
        preprocess_dir,
        data_fingerprint,
        lambda: preprocess(spark, training_rows, preprocess_dir, split_by),
    )
    _run_stage(
        spark,
        train_dir,
        model_fingerprint,
        lambda: train_duration_model(spark, preprocess_dir, train_dir, settings),
    )
    _run_stage(
        spark,
        eval_dir,
        model_fingerprint,
        lambda: _predict_test_set(spark, train_dir, preprocess_dir, eval_dir),
    )
    return read_parquet(spark, f"{eval_dir}/predictions", PREDICTIONS)


def train_from_extracts(
    spark: SparkSession,
    source: str,
    output: str,
    dates: DateRange,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train and evaluate a model on the published extracts for ``dates``, and return their rows with predictions.

    Writes the consolidated extracts, gaps, quarantine and training table to ``output/gather``. The training table
    is a CSV with a header and is the duration workflow's input. A restart skips stages whose inputs are unchanged.
    """
    gather_dir = f"{output}/{GATHERED}"

    def prepare_training_data() -> None:
        training_df = training_table(
            label_extract_rows(gather_extracts(spark, source, gather_dir, dates))
        )
        write_result(
            training_df.select("row_id", "trip_key", *FEATURES, "duration"),
            gather_dir,
            TRAINING_CSV,
            "csv",
        )

    _run_stage(
        spark,
        gather_dir,
        compute_fingerprint(spark, [source], dates),
        prepare_training_data,
    )
    run_duration_workflow(
        spark, f"{gather_dir}/{TRAINING_CSV}", output, settings, split_by="trip_key"
    )
    model = get_latest_model(
        read_parquet(spark, f"{output}/{TRAINED}/{MODEL}", SAVED_MODELS)
    )
    test_mse = F.lit(read_report(spark, f"{output}/{EVALUATED}", "mse")).cast("double")
    scored_df = model.transform(
        label_extract_rows(consolidated_extracts_table(spark, gather_dir).read())
    )
    return scored_df.withColumns(
        {"split": hash_split(F.col("trip_key")), "test_mse": test_mse}
    )


def train_from_trips(
    spark: SparkSession,
    trips: str,
    output: str,
    dates: DateRange = ALL_DATES,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train and evaluate a model on trips, and return the stored training table with predictions."""
    extract_df = trip_extract(
        filter_trips_by_date(read_parquet(spark, trips, TRIPS), dates)
    )
    data = Dataset(
        write_result(
            build_dataset_from_extract(extract_df),
            output,
            "training_table",
            partition_by="split",
        )
    )
    model = get_latest_model(_train_and_save(data, output, settings))
    write_report(spark, output, "mse", compute_mse(model.transform(data.test)))
    return model.transform(data.rows)


def train_linear_baseline(
    spark: SparkSession, dataset: str, output: str, penalty: float = REG_PARAM
) -> DataFrame:
    """Fit and save a ridge regression model, report its test MSE, and return its test set predictions."""
    model_path = f"{output}/linear_model.json"
    with open_dataset(spark, dataset) as data:
        LinearDurationModel.fit(data.train, data.transformer(), penalty).save(
            spark, model_path
        )
        return _write_predictions(
            LinearDurationModel.load(spark, model_path), data.test, output
        )


def resume_training(
    spark: SparkSession, models: str, dataset: str, output: str, steps: int = 5
) -> DataFrame:
    """Fine-tune the latest saved model with full-batch updates, and return the losses after each step.

    The original model is not modified. Checkpointed steps are not recomputed after an interruption.
    """
    checkpoint_path = (
        f"{output}/progress/{compute_fingerprint(spark, [models, dataset])}"
    )
    base_model = get_latest_model(read_parquet(spark, models, SAVED_MODELS))
    with open_dataset(spark, dataset) as data:
        tuned_model, losses = fine_tune(
            base_model, data.train, data.test, steps, checkpoint_path
        )
    write_result(tuned_model.to_table(spark), output, MODEL)
    return create_small_dataframe(spark, map(asdict, losses), STEP_LOSSES)


def _train_and_save(
    data: Dataset, output: str, settings: TrainingSettings
) -> DataFrame:
    spark = data.rows.sparkSession
    model, history = train_network(
        data.train, data.transformer(), settings, validation=data.test
    )
    Storage(spark).write_json(
        f"{output}/{HISTORY}", [asdict(epoch) for epoch in history]
    )
    return write_result(model.to_table(spark), output, MODEL)


def _predict_test_set(
    spark: SparkSession, trained: str, dataset: str, output: str
) -> None:
    model = get_latest_model(read_parquet(spark, f"{trained}/{MODEL}", SAVED_MODELS))
    _write_predictions(model, read_dataset(spark, dataset).test, output)


def _write_predictions(
    model: DurationModel | LinearDurationModel, test_df: DataFrame, output: str
) -> DataFrame:
    predictions_df = write_result(
        model.transform(test_df).select("row_id", LABEL, "prediction"),
        output,
        "predictions",
    )
    write_report(test_df.sparkSession, output, "mse", compute_mse(predictions_df))
    return predictions_df


def _run_stage(
    spark: SparkSession, folder: str, inputs: str, stage: Callable[[], object]
) -> None:
    """Run ``stage`` unless ``folder`` already contains completed output for the ``inputs`` fingerprint."""
    storage = Storage(spark)
    marker_path = f"{folder}/_inputs.json"
    if storage.find_json(marker_path) == inputs:
        log.info("Reusing %s", folder)
        return
    storage.write_json(marker_path, None)
    stage()
    storage.write_json(marker_path, inputs)
