"""Batch scoring jobs for trips and logged requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.date_range import ALL_DATES, DateRange
from cabstand.models.duration import get_latest_model
from cabstand.models.serving import (
    STATUS_SERVED,
    answer_requests,
    encode_samples,
    get_rejected_requests,
    route_requests,
    explode_predictions,
)
from cabstand.operators.requests import deduplicate_requests
from cabstand.operators.training_rows import build_trip_features
from cabstand.schemas import (
    MODEL_PACKAGES,
    SAVED_MODELS,
    SCORED_TRIPS,
    SCORING_REQUESTS,
    TRIPS,
)
from cabstand.session import cached
from cabstand.sinks.dated_table import DatedTable
from cabstand.sinks.results import write_result
from cabstand.sources.tables import read_parquet


def score_trips(
    spark: SparkSession,
    trips: str,
    models: str,
    table: str,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Predict the duration of each trip in ``dates`` with the latest saved model, and return the stored scores.

    Scores are partitioned by service date and overwrite any existing scores for ``dates``.
    """
    model = get_latest_model(read_parquet(spark, models, SAVED_MODELS))
    features_df = build_trip_features(read_parquet(spark, trips, TRIPS), dates)
    scores_table = DatedTable(spark, table, SCORED_TRIPS)
    scores_table.expecting(features_df).replace(model.transform(features_df), dates)
    return scores_table.read()


def score_requests(
    spark: SparkSession, requests: str, catalogue: str, models: str, output: str
) -> DataFrame:
    """Score logged requests with their group's serving model, and return one prediction per sample.

    Writes one JSON line per served request to ``output/responses`` and rejected requests to ``output/refused``.
    """
    responses_df = answer_requests(
        deduplicate_requests(read_parquet(spark, requests, SCORING_REQUESTS)),
        read_parquet(spark, catalogue, MODEL_PACKAGES),
        read_parquet(spark, models, SAVED_MODELS),
    )
    with cached(responses_df):
        write_result(get_rejected_requests(responses_df), output, "refused")
        served_df = responses_df.filter(F.col("status") == STATUS_SERVED).select(
            "request_id", "package_id", "predictions"
        )
        return explode_predictions(
            write_result(served_df, output, "responses", file_format="json")
        )


def encode_requests(
    spark: SparkSession, requests: str, catalogue: str, models: str, output: str
) -> DataFrame:
    """Encode the samples of logged requests as their group's serving model would, and return the encodings.

    Writes the encodings to ``output/encodings`` and rejected requests, with reasons, to ``output/refused``.
    """
    models_df = read_parquet(spark, models, SAVED_MODELS)
    requests_df = deduplicate_requests(read_parquet(spark, requests, SCORING_REQUESTS))
    with cached(
        route_requests(
            requests_df, read_parquet(spark, catalogue, MODEL_PACKAGES), models_df
        )
    ) as routed_df:
        write_result(get_rejected_requests(routed_df), output, "refused")
        return write_result(encode_samples(routed_df, models_df), output, "encodings")
