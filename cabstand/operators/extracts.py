"""The daily training extract, which aggregates trips with identical keys into one row with a count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.dates import day_and_month
from cabstand.functions.keys import all_not_null
from cabstand.operators.trips import filter_trips_by_date, with_service_date
from cabstand.schemas import EXTRACT, EXTRACT_KEYS

DATED_KEYS = ("service_date", *EXTRACT_KEYS)

# 2**15 HyperLogLog registers give the size estimate a standard error of about 0.6%.
SKETCH_BITS = 15


def trip_extract(
    trips: DataFrame, keep_null_keys: bool = False, strict_date: bool = False
) -> DataFrame:
    """Group trips by date and extract keys, with the number of trips per group in ``counts``.

    Trips with a null key or date are dropped, which can remove entire months. With ``keep_null_keys``,
    nulls are grouped like any other value and ``counts`` sums to the total number of trips.
    """
    return merge_extract_rows(to_extract_rows(trips, keep_null_keys, strict_date))


def build_extract_from_counts(counts_df: DataFrame) -> DataFrame:
    """Build :func:`trip_extract` from trips pre-aggregated into ``copies`` at the extract's grain or finer."""
    valid_df = counts_df.filter(all_not_null(*DATED_KEYS)).withColumnRenamed(
        "copies", "counts"
    )
    if set(valid_df.columns) != {*DATED_KEYS, "counts"}:
        return merge_extract_rows(valid_df)
    return valid_df.withColumns(day_and_month()).select(EXTRACT.names)


def to_extract_rows(
    trips: DataFrame, keep_null_keys: bool = False, strict_date: bool = False
) -> DataFrame:
    """Project each eligible trip to its keys, with ``counts`` set to 1. ``trips`` may be a streaming DataFrame."""
    dated_df = with_service_date(trips, strict_date)
    eligible_df = (
        dated_df if keep_null_keys else dated_df.filter(all_not_null(*DATED_KEYS))
    )
    return eligible_df.select(*DATED_KEYS, F.lit(1).alias("counts"))


def merge_extract_rows(df: DataFrame) -> DataFrame:
    """Sum ``counts`` across extract rows with the same keys, such as rows from two deliveries."""
    merged_df = df.groupBy(*DATED_KEYS).agg(F.sum("counts").alias("counts"))
    return merged_df.withColumns(day_and_month()).select(EXTRACT.names)


def compute_extract_losses(trips: DataFrame) -> DataFrame:
    """Break down each date's trip count into trips dropped for null keys, merged duplicates and extract rows."""
    has_all_keys = all_not_null(*EXTRACT_KEYS)
    non_surcharge_keys = [key for key in EXTRACT_KEYS if key != "congestion_surcharge"]
    extract_row_count = F.count_distinct(*EXTRACT_KEYS)
    return (
        filter_trips_by_date(trips)
        .groupBy("service_date")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(~has_all_keys).alias("dropped"),
            F.count_if(~has_all_keys & all_not_null(*non_surcharge_keys)).alias(
                "dropped_for_congestion"
            ),
            (F.count_if(has_all_keys) - extract_row_count).alias("merged"),
            extract_row_count.alias("extract_rows"),
        )
    )


def estimate_extract_size(trips: DataFrame) -> DataFrame:
    """Estimate the extract row count per date. Only one small sketch per date and task is shuffled."""
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*EXTRACT_KEYS), SKETCH_BITS)
    )
    return (
        filter_trips_by_date(trips.filter(all_not_null(*EXTRACT_KEYS)))
        .groupBy("service_date")
        .agg(
            F.count("*").alias("trip_count"),
            F.least(estimate, F.count("*")).alias("extract_rows"),
        )
    )
