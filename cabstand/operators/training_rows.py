"""Build the duration model's features and label from trips and extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.date_range import ALL_DATES, DateRange
from cabstand.functions.dates import day_and_month, trip_seconds
from cabstand.functions.durations import (
    duration_status,
    format_duration,
    is_valid_duration,
    parse_duration,
    parse_valid_duration,
)
from cabstand.functions.keys import DIGEST_COLUMNS, all_not_null
from cabstand.operators.extracts import DATED_KEYS
from cabstand.operators.numbering import number_duplicates
from cabstand.operators.splits import hash_split
from cabstand.operators.trips import filter_trips_by_date
from cabstand.schemas import (
    DATASET,
    DROPOFF,
    EXTRACT_RECORD,
    FEATURES,
    LABEL,
    PICKUP,
    SURCHARGE,
)


def build_trip_features(trips: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return trips within ``dates`` with the seven features and actual duration. Supports streaming input."""
    features_df = _with_hours_and_seconds(filter_trips_by_date(trips, dates))
    return features_df.withColumns(
        {**day_and_month(), LABEL: F.col(LABEL).cast("double")}
    )


def build_dataset_from_extract(extract: DataFrame) -> DataFrame:
    """Add features, the label and a ``split`` derived from each extract row's date and keys."""
    keyed_df = _with_hours_and_seconds(extract).withColumn(
        "row_id", F.xxhash64(*DATED_KEYS)
    )
    return keyed_df.withColumns(
        {"split": hash_split(F.col("row_id")), LABEL: F.col(LABEL).cast("double")}
    )


def training_table(extract_rows: DataFrame) -> DataFrame:
    """Add the columns that preprocessing expects to parsed extract rows: ``row_id``, hours and ``duration``.

    Duplicate rows are kept and get distinct ids. ``counts`` is passed through and is not used as a weight.
    """
    numbered_df = number_duplicates(extract_rows, ["file_path", *EXTRACT_RECORD.names])
    return (
        _with_hours_and_seconds(numbered_df)
        .withColumns(
            {
                "row_id": F.xxhash64(*DIGEST_COLUMNS, "occurrence"),
                "duration": format_duration(F.col(LABEL)),
            }
        )
        .drop(*DIGEST_COLUMNS, "occurrence")
    )


def label_extract_rows(extract_rows: DataFrame) -> DataFrame:
    """Keep extract rows that have both timestamps, and add hours, the label and a ``trip_key``.

    Duplicates of a trip share the same key, so splitting on it prevents train/test leakage.
    """
    features_df = _with_hours_and_seconds(
        extract_rows.filter(all_not_null(PICKUP, DROPOFF))
    )
    key = F.xxhash64(PICKUP, DROPOFF, *FEATURES)
    return features_df.withColumns(
        {"trip_key": key, LABEL: F.col(LABEL).cast("double")}
    )


def parse_labels(training_rows: DataFrame) -> DataFrame:
    """Parse each duration into ``seconds``, with a ``status`` that distinguishes missing from invalid labels."""
    duration_text = F.col("duration")
    return training_rows.select(
        "row_id",
        parse_duration(duration_text).alias("seconds"),
        duration_status(duration_text).alias("status"),
    )


def select_features_and_label(training_rows: DataFrame) -> DataFrame:
    """Select ``row_id``, the seven features and the label in seconds (null if missing or invalid)."""
    return _with_label(training_rows, parse_duration(F.col("duration"))).select(
        "row_id", *FEATURES, LABEL
    )


def build_labelled_dataset(
    training_rows: DataFrame, split_by: str = "row_id"
) -> DataFrame:
    """Keep rows with a valid label and assign each to the train or test set by hashing ``split_by``."""
    duration_text = F.col("duration")
    labelled_df = _with_label(
        training_rows.filter(is_valid_duration(duration_text)),
        parse_valid_duration(duration_text),
    )
    return labelled_df.withColumn("split", hash_split(F.col(split_by))).select(
        DATASET.names
    )


def _with_label(training_rows: DataFrame, seconds: Column) -> DataFrame:
    return training_rows.withColumns(
        {SURCHARGE: F.col(SURCHARGE).cast("double"), LABEL: seconds}
    )


def _with_hours_and_seconds(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "pickup_hour": F.hour(PICKUP),
            "dropoff_hour": F.hour(DROPOFF),
            LABEL: trip_seconds(),
        }
    )
