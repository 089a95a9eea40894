"""Feature statistics for imputation, standardisation and one-hot encoding."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cabstand.operators.numbering import add_row_number
from cabstand.operators.ranks import find_values_at_ranks
from cabstand.schemas import CATEGORICAL_FEATURES

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


@dataclass(frozen=True)
class NumericStats:
    """A column's exact median, and its mean and population standard deviation after median imputation.

    A constant column has scale 1. A column with no non-null values has no median, mean or scale.
    """

    missing_count: int
    median: float | None = None
    mean: float | None = None
    scale: float | None = None


def compute_numeric_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, NumericStats]:
    """Compute statistics for each of the numeric ``columns``. ``df`` is scanned several times."""
    df = df.select(*(F.col(name).cast("double") for name in columns))
    summaries = df.agg(
        *(
            F.struct(
                F.count(name).alias("present"),
                F.count_if(F.isnull(name)).alias("missing"),
                F.min(name).alias("low"),
                F.max(name).alias("high"),
                F.avg(name).alias("mean"),
                F.var_pop(name).alias("variance"),
            ).alias(name)
            for name in columns
        )
    ).first()
    return {name: _compute_imputed_stats(df, name, summaries[name]) for name in columns}


def compute_approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``value_count`` and an approximate ``median`` for each of ``columns`` in a single pass."""
    medians = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, 0.5, MEDIAN_ACCURACY).alias("median"),
        )
        for name in columns
    )
    return df.agg(F.array(*medians).alias("medians")).select(F.inline("medians"))


def count_categories(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` per categorical ``feature`` and ``category``, including nulls, in a single pass."""
    unpivoted_df = df.unpivot([], list(CATEGORICAL_FEATURES), "feature", "category")
    return unpivoted_df.groupBy("feature", "category").agg(
        F.count("*").alias("row_count")
    )


def compute_category_modes(counts_df: DataFrame) -> DataFrame:
    """Compute each feature's mode, mode frequency, null count and cardinality.

    ``counts_df`` is the output of :func:`count_categories`. Ties for the mode resolve to the smallest value.
    """
    category = F.col("category")
    row_count = F.col("row_count")
    non_null_count = F.when(category.isNotNull(), row_count)
    modes_df = counts_df.groupBy("feature").agg(
        F.min_by(category, F.struct(category.isNull(), -row_count, category)).alias(
            "fill_value"
        ),
        F.max(non_null_count).alias("fill_count"),
        F.sum(F.when(category.isNull(), row_count)).alias("missing_count"),
        F.count(category).alias("category_count"),
    )
    features_df = counts_df.sparkSession.tvf.explode(
        F.lit(list(CATEGORICAL_FEATURES))
    ).toDF("feature")
    return features_df.join(modes_df, "feature", "left").fillna(
        0, ["fill_count", "missing_count", "category_count"]
    )


def assign_category_slots(counts_df: DataFrame, first_slot: int) -> DataFrame:
    """Assign a ``slot`` index to each non-null category, ordered by feature and then by ascending category.

    ``counts_df`` is the output of :func:`count_categories` and is scanned several times.
    """
    categories_df = counts_df.filter(F.isnotnull("category"))
    # The unpartitioned window and the broadcast each hold only one row per feature.
    feature_window = Window.orderBy(
        F.array_position(F.lit(list(CATEGORICAL_FEATURES)), F.col("feature"))
    )
    slot_offset = first_slot + F.sum("count").over(feature_window) - F.col("count")
    offsets_df = (
        categories_df.groupBy("feature")
        .count()
        .select("feature", slot_offset.alias("start"))
    )
    numbered_df = add_row_number(
        categories_df, ["feature"], ["category"], "place"
    ).join(F.broadcast(offsets_df), "feature")
    return numbered_df.selectExpr(
        "feature", "category", "int(start + place) AS slot", "row_count"
    )


def _compute_imputed_stats(df: DataFrame, name: str, summary: Row) -> NumericStats:
    value_count = summary.present
    missing_count = summary.missing
    if not value_count:
        return NumericStats(missing_count)
    if summary.low == summary.high:
        return NumericStats(
            missing_count, median=summary.low, mean=summary.low, scale=1.0
        )
    middle_values = find_values_at_ranks(
        df,
        F.col(name),
        ((value_count - 1) // 2, value_count // 2),
        (summary.low, summary.high),
    )
    median = sum(middle_values) / 2
    # The imputed column is the non-null values plus a point mass at the median, so no extra scan is needed.
    null_fraction = missing_count / (value_count + missing_count)
    offset = median - summary.mean
    variance = (1 - null_fraction) * (summary.variance + null_fraction * offset**2)
    return NumericStats(
        missing_count,
        median,
        summary.mean + null_fraction * offset,
        math.sqrt(variance),
    )
