"""Register evaluated models in the model catalogue."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from cabstand.jobs.datasets import open_dataset
from cabstand.jobs.training import MODEL, PREPROCESSED, TRAINED, run_duration_workflow
from cabstand.models.evaluation import mean_predictor_mse, compute_saved_model_metrics
from cabstand.models.training import TrainingSettings
from cabstand.operators.catalogue import APPROVED, STATUSES
from cabstand.schemas import BOOLEAN, DOUBLE, MODEL_ERRORS, SAVED_MODELS, build_schema
from cabstand.session import create_small_dataframe
from cabstand.sinks.catalogue import Catalogue, ModelStore
from cabstand.sources.tables import compute_fingerprint, read_parquet

log = logging.getLogger(__name__)

DURATION_GROUP = "trip-duration"

DECISIONS_SCHEMA = build_schema(MODEL_ERRORS, max_mse=DOUBLE, admitted=BOOLEAN)


def meets_mse_threshold(mse: float | None, max_mse: float | None) -> bool:
    """Return whether ``mse`` is at most ``max_mse``, or False if either is None."""
    return mse is not None and max_mse is not None and mse <= max_mse


def register_models(
    spark: SparkSession,
    models: str,
    dataset: str,
    catalogue: str,
    group: str = DURATION_GROUP,
    max_mse: float | None = None,
    status: str = APPROVED,
    run_id: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Register saved models whose test MSE is at most ``max_mse``, and return the decision for each model.

    The threshold defaults to the MSE of a baseline that predicts the mean training label. The best model gets
    the highest version, which makes it the serving model. Registration is idempotent: retries are identified by
    ``run_id`` or, if it is omitted, by a fingerprint of the input files and settings.

    Pass ``model_store`` if the next training run will overwrite ``models``. Accepted models are copied there
    before their packages are registered, and are loaded from there for serving.
    """
    if status not in STATUSES:
        raise ValueError(
            f"The status must be one of {', '.join(STATUSES)}, not {status!r}"
        )
    idempotency_key = run_id or compute_fingerprint(
        spark, [models, dataset], group, max_mse, status
    )
    models_df = read_parquet(spark, models, SAVED_MODELS)
    with open_dataset(spark, dataset) as data:
        threshold = mean_predictor_mse(data.rows) if max_mse is None else max_mse
        candidates = compute_saved_model_metrics(data.test, models_df)

    accepted = {
        model.model_id: model.mse
        for model in candidates
        if meets_mse_threshold(model.mse, threshold)
    }
    if model_store and accepted:
        ModelStore(spark, model_store).add(
            models_df.filter(models_df["model_id"].isin(*accepted))
        )
    by_mse_desc = sorted(accepted.items(), key=lambda entry: (-entry[1], entry[0]))
    Catalogue(spark, catalogue).register(by_mse_desc, group, status, idempotency_key)
    for model in candidates:
        if model.model_id not in accepted:
            log.warning(
                "Model %d is turned away: error %s, threshold %s",
                model.model_id,
                model.mse,
                threshold,
            )
    decisions = (
        {**asdict(model), "max_mse": threshold, "admitted": model.model_id in accepted}
        for model in candidates
    )
    return create_small_dataframe(spark, decisions, DECISIONS_SCHEMA)


def release_model(
    spark: SparkSession,
    training_rows: str,
    output: str,
    catalogue: str,
    model_store: str,
    group: str = DURATION_GROUP,
    max_mse: float | None = None,
    status: str = APPROVED,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run the duration workflow, register the model if it meets the MSE threshold, and return the decision.

    Once approved, the model serves requests for ``group``. A rerun with unchanged input does not retrain
    or re-register it.
    """
    run_duration_workflow(spark, training_rows, output, settings)
    model_path = f"{output}/{TRAINED}/{MODEL}"
    dataset_path = f"{output}/{PREPROCESSED}"
    return register_models(
        spark,
        model_path,
        dataset_path,
        catalogue,
        group,
        max_mse,
        status,
        model_store=model_store,
    )
