"""Exact order statistics without a global sort or collecting all values on one node."""

from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 4096

Number = float | Decimal


def find_values_at_ranks(
    rows: DataFrame,
    value: Column,
    ranks: tuple[int, int],
    bounds: tuple[Number, Number],
) -> tuple[Number, Number]:
    """Return the values at two equal or adjacent zero-based ``ranks``, given the min and max in ``bounds``.

    Each pass builds a histogram of ``BINS`` equal-width bins and narrows the search to the bin containing the
    ranks, so a few passes suffice for any row count. Only per-bin aggregates are shuffled and collected.
    """
    (left_rank, right_rank), (low, high) = ranks, bounds
    while low < high:
        normalised_value = (value - F.lit(low)).cast("double") / float(high - low)
        bins = sorted(
            rows.filter(value.between(low, high))
            .groupBy(F.floor(normalised_value * BINS).alias("bin"))
            .agg(
                F.count("*").alias("rows"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
            .collect()
        )
        cumulative_counts = list(accumulate(bin_stats.rows for bin_stats in bins))
        left_bin = bisect_right(cumulative_counts, left_rank)
        right_bin = bisect_right(cumulative_counts, right_rank)
        if left_bin != right_bin:
            return bins[left_bin].high, bins[right_bin].low
        offset = cumulative_counts[left_bin] - bins[left_bin].rows
        left_rank = left_rank - offset
        right_rank = right_rank - offset
        low = bins[left_bin].low
        high = bins[left_bin].high
    return low, high


def compute_grouped_mean_and_median(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute the count (``rows``), ``mean`` and exact ``median`` of the non-null integer column ``value`` per group.

    Rows are pre-aggregated to a count per distinct value, so even a heavily skewed group sorts only one
    row per distinct value.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    ranked_df = (
        rows.groupBy(*keys, value)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "end": F.sum("copies").over(
                    window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
                "total": F.sum("copies").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )
    value_count = F.col("copies")
    cumulative_count = F.col("end")
    is_middle_value = F.col("total").between(
        2 * (cumulative_count - value_count), 2 * cumulative_count
    )
    return ranked_df.groupBy(*keys).agg(
        F.sum(value_count).alias("rows"),
        (F.sum(F.col(value).cast("double") * value_count) / F.sum(value_count)).alias(
            "mean"
        ),
        F.avg(F.when(is_middle_value, F.col(value))).alias("median"),
    )
