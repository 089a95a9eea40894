"""Plans for scoring trips and logged requests with saved models."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.jobs import registry, scoring
from cabstand.models.serving import answer_requests, format_responses
from cabstand.operators.requests import deduplicate_requests, explode_trip_samples
from cabstand.plans import sql
from cabstand.plans.models import copy_catalogue
from cabstand.session import new_workspace_path
from cabstand.sinks.catalogue import ModelStore
from cabstand.sources.tables import load_table, get_table_path


def score_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Return the actual duration and the latest saved model's prediction for each trip with a service date."""
    trips_path = get_table_path(tables, "trips")
    models_path = get_table_path(tables, "saved_models")
    return scoring.score_trips(
        spark, trips_path, models_path, new_workspace_path(spark)
    )


SCORE_TRIPS_SQL = f"""
WITH {sql.SCORED_TRIPS}
SELECT service_date, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    improvement_surcharge, duration_seconds, prediction
FROM scored"""


def request_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Explode JSON requests into one typed feature row per sample."""
    return explode_trip_samples(load_table(spark, tables, "scoring_requests"))


REQUEST_SAMPLES_SQL = (
    f"WITH {sql.TRIP_SAMPLES} SELECT * EXCLUDE (model_group, accept) FROM trip_samples"
)


def request_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each servable sample with the transformer of its model group's serving model."""
    input_paths = (
        get_table_path(tables, name)
        for name in ("scoring_requests", "model_packages", "saved_models")
    )
    return scoring.encode_requests(spark, *input_paths, new_workspace_path(spark))


REQUEST_FEATURE_VECTORS_SQL = f"""
WITH {sql.TRIP_SAMPLES}, {sql.SERVING_PACKAGES},
filled AS (
    SELECT *, list_transform([{sql.FEATURES}], lambda given, i: coalesce(given, fills[i])) AS x
    FROM trip_samples JOIN serving USING (model_group) JOIN saved_models USING (model_id)
    WHERE accept = 'application/json'
)
SELECT request_id, position, package_id, (x[5] - surcharge_mean) / surcharge_scale AS surcharge_scaled,
    list_filter(
        list_transform([1, 2, 3, 4, 6, 7], lambda place, i:
            (len(flatten(categories[:i - 1])) + list_position(categories[i]::DOUBLE[], x[place]))::INT),
        lambda slot: slot IS NOT NULL
    ) AS hot_slots,
    (6 - len(hot_slots))::INT AS unseen, (1 + len(flatten(categories)))::INT AS width
FROM filled"""


def score_requests_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return a prediction for each sample in the servable requests."""
    input_paths = (
        get_table_path(tables, name)
        for name in ("scoring_requests", "model_packages", "saved_models")
    )
    return scoring.score_requests(spark, *input_paths, new_workspace_path(spark))


SCORE_REQUESTS_JOB_SQL = f"""
WITH {sql.TRIP_SAMPLES}, {sql.SERVING_PACKAGES},
{sql.scoring_ctes("SELECT * FROM trip_samples JOIN serving USING (model_group) WHERE accept = 'application/json'")}
SELECT request_id, position, package_id, prediction FROM scored"""


def release_and_score_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Train a new model and apply the quality gate, then score each servable sample."""
    catalogue = copy_catalogue(spark, tables)
    output = new_workspace_path(spark)
    model_store = ModelStore(spark, f"{output}/saved_models")
    model_store.append(load_table(spark, tables, "saved_models"))
    registry.release_model(
        spark,
        get_table_path(tables, "training_rows"),
        output,
        catalogue.path,
        model_store.path,
    )
    requests_path = get_table_path(tables, "scoring_requests")
    return scoring.score_requests(
        spark, requests_path, catalogue.path, model_store.path, output
    )


def scoring_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Build the response to each distinct request: a JSON array of durations or a rejection reason."""
    requests = deduplicate_requests(load_table(spark, tables, "scoring_requests"))
    packages = load_table(spark, tables, "model_packages")
    models = load_table(spark, tables, "saved_models")
    return format_responses(answer_requests(requests, packages, models))
