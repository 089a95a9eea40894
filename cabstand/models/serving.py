"""Batch inference over a table of prediction requests, routed by model group."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.models.batches import as_matrix
from cabstand.models.duration import DurationModel, iter_model_batches
from cabstand.models.transformer import one_hot, with_slots
from cabstand.operators.catalogue import get_latest_approved_packages
from cabstand.operators.lookups import Lookup, lookup_join
from cabstand.operators.requests import is_json, parse_trip_samples
from cabstand.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    SAMPLE_PREDICTIONS,
    SURCHARGE,
)
from cabstand.session import checkpoint

STATUS_SERVED = "ok"


def route_requests(
    requests: DataFrame, packages: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Add ``samples``, ``status`` and the serving ``package_id`` and ``model_id`` to deduplicated ``requests``.

    The status is the first of ``bad_content_type``, ``bad_body``, ``bad_accept`` and ``no_model`` that applies,
    else ``ok``. If the model for a group's latest approved package is missing, there is no fallback to an older one.
    """
    approved_df = get_latest_approved_packages(packages).select(
        "model_group", "package_id", "model_id"
    )
    routes_df = approved_df.join(
        saved_models.select("model_id"), "model_id", "left_semi"
    )
    status = (
        F.when(~is_json("content_type"), "bad_content_type")
        .when(F.isnull("samples"), "bad_body")
        .when(~is_json("accept"), "bad_accept")
        .when(F.isnull("model_id"), "no_model")
        .otherwise(STATUS_SERVED)
    )
    # The explode blocks predicate pushdown. Without it, filtering on status would parse each body again.
    return (
        lookup_join(requests, routes_df, ["model_group"], "left")
        .withColumn("samples", F.explode(F.array(parse_trip_samples(F.col("body")))))
        .withColumn("status", status)
    )


def encode_samples(routed_df: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return one row per sample of each served request, encoded by its model's transformer. Weights are not read."""
    samples_df = routed_df.filter(F.col("status") == STATUS_SERVED).select(
        "request_id",
        "package_id",
        "model_id",
        F.posexplode("samples").alias("position", "sample"),
    )
    feature_categories = F.transform(
        F.arrays_zip(F.lit(list(CATEGORICAL_FEATURES)).alias("name"), "categories"),
        lambda feature: F.transform(
            feature["categories"],
            lambda category: F.struct(
                feature["name"].alias("feature"),
                category.cast("double").alias("category"),
            ),
        ),
    )
    categories_df = saved_models.select(
        "model_id", F.posexplode(F.flatten(feature_categories)).alias("place", "entry")
    )
    slot_lookup = Lookup(
        categories_df.selectExpr("model_id", "entry.*", "place + 1 AS slot")
    )
    stats_df = saved_models.selectExpr(
        "model_id",
        "fills",
        "surcharge_mean",
        "surcharge_scale",
        "1 + size(flatten(categories)) AS width",
    )
    imputed = {
        name: F.coalesce(F.col("sample")[name], F.col("fills")[index])
        for index, name in enumerate(FEATURES)
    }
    scaled = (imputed.pop(SURCHARGE) - F.col("surcharge_mean")) / F.col(
        "surcharge_scale"
    )
    indexed_df = with_slots(
        lookup_join(samples_df, stats_df, ["model_id"]),
        slot_lookup,
        imputed,
        ["model_id"],
    )
    return indexed_df.select(
        "request_id",
        "position",
        "package_id",
        scaled.alias("surcharge_scaled"),
        *one_hot(),
        "width"
    )


def answer_requests(
    requests: DataFrame, packages: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Add ``status`` and ``package_id`` from :func:`route_requests`, plus ``predictions`` for served requests.

    Samples are scored within each request row, so assembling responses requires no shuffle.
    """
    routed_df = route_requests(requests, packages, saved_models)
    scored_df = routed_df.withColumn("predictions", F.lit(None).cast("array<double>"))
    active_models = saved_models.join(
        get_latest_approved_packages(packages).select("model_id").distinct(),
        "model_id",
        "left_semi",
    )
    for batch_index, models in enumerate(iter_model_batches(active_models)):
        # Checkpoint intermediate results to release each model batch before the next is sent to the tasks.
        previous_df = checkpoint(scored_df) if batch_index else scored_df
        scored_df = previous_df.withColumn(
            "predictions", F.coalesce("predictions", _predictions_column(models))
        )
    return scored_df.drop("samples", "model_id")


def format_responses(scored_df: DataFrame) -> DataFrame:
    """Return each request's ``status`` and, if served, its predictions as a JSON array in sample order."""
    return scored_df.select(
        "request_id",
        "status",
        F.array_size("predictions").alias("sample_count"),
        F.to_json("predictions").alias("response"),
    )


def explode_predictions(scored_df: DataFrame) -> DataFrame:
    """Explode the predictions of served requests into one row per sample."""
    predictions = F.posexplode("predictions").alias("position", "prediction")
    return scored_df.select("request_id", "package_id", predictions).select(
        SAMPLE_PREDICTIONS.names
    )


def get_rejected_requests(scored_df: DataFrame) -> DataFrame:
    """Return rejected requests with their original logged columns and the rejection ``reason``."""
    rejected_df = scored_df.filter(F.col("status") != STATUS_SERVED)
    return rejected_df.drop(
        "package_id", "model_id", "samples", "predictions"
    ).withColumnRenamed("status", "reason")


def _predictions_column(models: dict[int, DurationModel]) -> Column:
    """Build a column of predictions for served requests routed to one of ``models``; null for all others."""

    @F.arrow_udf("array<double>")
    def predict_samples(model_ids: pa.Array, samples: pa.Array) -> pa.Array:
        features = as_matrix(samples.flatten().flatten())
        sample_counts = samples.value_lengths().fill_null(0).to_numpy()
        model_indices = pc.index_in(
            model_ids, value_set=pa.array(list(models), pa.int64())
        )
        sample_model_indices = np.repeat(
            model_indices.fill_null(-1).to_numpy(), sample_counts
        )
        predictions = np.zeros(len(features))
        for index, model in enumerate(models.values()):
            mask = sample_model_indices == index
            predictions[mask] = model.predict(features[mask])
        return pa.ListArray.from_arrays(
            np.cumsum([0, *sample_counts]), predictions, mask=model_indices.is_null()
        )

    return predict_samples(
        F.when(F.col("status") == STATUS_SERVED, F.col("model_id")), "samples"
    )
