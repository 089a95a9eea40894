"""Trip duration statistics. Zero, negative and day-long durations are retained so that anomalies stay visible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.dates import trip_seconds
from cabstand.functions.keys import all_not_null
from cabstand.operators.ranks import compute_grouped_mean_and_median
from cabstand.schemas import DROPOFF, PICKUP

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_route_duration_stats(trips: DataFrame) -> DataFrame:
    """Compute the mean and exact median duration per route and pickup hour, as a baseline for models."""
    durations_df = trips.filter(
        all_not_null(PICKUP, DROPOFF, "pulocationid", "dolocationid")
    ).withColumns({"pickup_hour": F.hour(PICKUP), "seconds": trip_seconds()})
    stats_df = compute_grouped_mean_and_median(
        durations_df, ["pulocationid", "dolocationid", "pickup_hour"], "seconds"
    )
    return stats_df.withColumnsRenamed(
        {"rows": "trip_count", "mean": "mean_seconds", "median": "median_seconds"}
    )


def compute_zone_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 durations per pickup zone."""
    quantiles = F.percentile_approx(
        trip_seconds(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        trips.filter(all_not_null(PICKUP, DROPOFF, "pulocationid"))
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("trip_count"),
            quantiles.cast("array<double>").alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
