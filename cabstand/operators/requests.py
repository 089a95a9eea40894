"""Parse logged prediction requests, whose JSON bodies contain a ``samples`` array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from cabstand.functions.json_values import (
    ANY_VALUE,
    get_json_field,
    json_object_schema,
    parse_json_number,
    parse_json_object,
    json_string,
)

JSON_MEDIA_TYPE = "application/json"

# JSON field names of the seven features in a trip sample, in feature order.
SAMPLE_FIELDS = (
    "day",
    "PULocationID",
    "DOLocationID",
    "month",
    "improvement_surcharge",
    "pickup_hour",
    "dropoff_hour",
)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate the request log by ``request_id``. Supports streaming input."""
    return requests.dropDuplicates(["request_id"])


def is_json(column_name: str) -> Column:
    """Check whether the named column exactly matches the JSON media type. The result is never null."""
    return F.col(column_name).eqNullSafe(JSON_MEDIA_TYPE)


def parse_trip_samples(body: Column) -> Column:
    """Parse a body's samples into structs of the seven features, or null unless all samples are objects.

    A missing or non-numeric feature becomes null without affecting the rest of its sample.
    """
    sample_schema = json_object_schema(**dict.fromkeys(SAMPLE_FIELDS, ANY_VALUE))

    def parse_features(sample: Column) -> Column:
        feature_columns = (
            parse_json_number(get_json_field(sample, name)).alias(name.lower())
            for name in SAMPLE_FIELDS
        )
        return F.when(sample.isNotNull(), F.struct(*feature_columns))

    return _null_if_incomplete(
        F.transform(_parse_samples(body, sample_schema), parse_features)
    )


def parse_text_samples(body: Column) -> Column:
    """Parse a body's samples into a string array, or null unless all samples are strings."""
    return _null_if_incomplete(
        F.transform(_parse_samples(body, ANY_VALUE), json_string)
    )


def parse_text_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and ``texts`` for each distinct text request that sends and accepts JSON."""
    json_requests = deduplicate_requests(
        requests.filter(is_json("content_type") & is_json("accept"))
    )
    texts = F.explode(F.array_compact(F.array(parse_text_samples(F.col("body")))))
    return json_requests.select("request_id", texts.alias("texts"))


def explode_trip_samples(requests: DataFrame) -> DataFrame:
    """Explode each distinct JSON request into one typed row per trip sample, with a zero-based ``position``."""
    samples = F.posexplode(parse_trip_samples(F.col("body"))).alias(
        "position", "sample"
    )
    exploded_df = deduplicate_requests(requests.filter(is_json("content_type"))).select(
        "request_id", samples
    )
    return exploded_df.select("request_id", "position", "sample.*")


def _parse_samples(body: Column, element_type: DataType) -> Column:
    return get_json_field(
        parse_json_object(body, json_object_schema(samples=ArrayType(element_type))),
        "samples",
    )


def _null_if_incomplete(samples: Column) -> Column:
    complete = F.filter(
        F.array(samples),
        lambda values: F.forall(values, lambda value: value.isNotNull()),
    )
    return F.get(complete, 0)
