"""Feature transformers that impute nulls, standardise numeric columns and one-hot encode categorical ones.

An encoding has one slot per numeric column, then one per category of each categorical feature. A value that was
not seen during fitting sets no slot. Fitted categories stay in a DataFrame regardless of cardinality. They are
only collected to the driver for a model, which already holds weights for each category.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.feature_stats import (
    count_categories,
    compute_category_modes,
    assign_category_slots,
    compute_numeric_stats,
)
from cabstand.operators.lookups import Lookup, lookup_join
from cabstand.schemas import (
    CATEGORICAL_FEATURES,
    INT,
    LONG,
    STRING,
    SURCHARGE,
    build_schema,
)
from cabstand.session import alongside, checkpoint, create_small_dataframe
from cabstand.sinks.results import write_result
from cabstand.sources.tables import read_parquet
from cabstand.storage import Storage

# Artifacts of a saved transformer.
STATISTICS = "statistics.json"
CATEGORIES = "categories"
CATEGORY_COUNTS = build_schema(feature=STRING, category=INT, row_count=LONG)

# Categories whose value range is below this limit use an array lookup indexed by value. Wider ranges use a join.
MAX_INDEXED_SPAN = 2000

NO_SLOT = -1


@dataclass(frozen=True)
class _FeatureStatistics:
    """A transformer's imputation and scaling statistics. They are None for a column with no non-null values."""

    fills: dict[str, float | None]
    means: dict[str, float | None]
    scales: dict[str, float | None]

    def fill(self, rows: DataFrame) -> DataFrame:
        """Impute nulls in ``rows`` with the fitted medians and modes."""
        return rows.withColumns({name: self._filled(name) for name in self.fills})

    def _filled(self, name: str) -> Column:
        return F.coalesce(name, F.lit(self.fills[name]))

    def _scaled(self, name: str) -> Column:
        return (self._filled(name).cast("double") - F.lit(self.means[name])) / F.lit(
            self.scales[name]
        )

    def _encoding(self, width: int) -> list[Column]:
        return [
            F.array(*map(self._scaled, self.means)).alias("scaled"),
            *one_hot(),
            F.lit(width).alias("width"),
        ]


@dataclass(frozen=True)
class TableTransformer(_FeatureStatistics):
    """A fitted transformer that keeps its ``categories`` and their counts in a DataFrame."""

    categories: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, numeric_columns: Sequence[str] = (SURCHARGE,)
    ) -> "TableTransformer":
        """Fit medians, scales, modes and categories on ``rows``, which is scanned several times."""

        def fit_categorical() -> tuple[DataFrame, dict]:
            counts_df = checkpoint(
                count_categories(rows).filter(F.isnotnull("category"))
            )
            return counts_df, dict(
                compute_category_modes(counts_df)
                .select("feature", "fill_value")
                .collect()
            )

        with alongside(rows.sparkSession, fit_categorical) as (categorical_future,):
            numeric_stats = compute_numeric_stats(rows, numeric_columns)
        categories_df, modes = categorical_future.result()
        return cls(
            fills={name: stats.median for name, stats in numeric_stats.items()} | modes,
            means={name: stats.mean for name, stats in numeric_stats.items()},
            scales={name: stats.scale for name, stats in numeric_stats.items()},
            categories=categories_df,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TableTransformer":
        categories_df = read_parquet(spark, f"{folder}/{CATEGORIES}", CATEGORY_COUNTS)
        return cls(
            **Storage(spark).read_json(f"{folder}/{STATISTICS}"),
            categories=categories_df,
        )

    def save(self, folder: str) -> None:
        write_result(self.categories, folder, CATEGORIES)
        statistics = {"fills": self.fills, "means": self.means, "scales": self.scales}
        Storage(self.categories.sparkSession).write_json(
            f"{folder}/{STATISTICS}", statistics
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add each row's encoding in sparse form.

        ``scaled`` holds the standardised numeric values, ``hot_slots`` the active one-hot indices in ascending
        order, ``unseen`` the number of values without a slot, and ``width`` the total number of slots.
        """
        slot_lookup = Lookup(
            assign_category_slots(self.categories, len(self.means)).drop("row_count")
        )
        indexed_df = with_slots(
            rows,
            slot_lookup,
            {name: self._filled(name) for name in CATEGORICAL_FEATURES},
        )
        return indexed_df.select(
            *rows.columns, *self._encoding(len(self.means) + slot_lookup.rows)
        )

    def for_model(self) -> "FeatureTransformer":
        """Collect the categories to the driver and return an equivalent in-memory transformer."""
        arrow_table = (
            self.categories.select("feature", "category").toArrow().sort_by("category")
        )
        categories = {
            name: arrow_table.filter(pc.field("feature") == name)[
                "category"
            ].to_pylist()
            for name in CATEGORICAL_FEATURES
        }
        return FeatureTransformer(self.fills, self.means, self.scales, categories)


@dataclass(frozen=True)
class FeatureTransformer(_FeatureStatistics):
    """The in-memory transformer used by a model, with each feature's ``categories`` in ascending order."""

    categories: dict[str, list[int]]

    @classmethod
    def fit(cls, rows: DataFrame) -> "FeatureTransformer":
        return TableTransformer.fit(rows).for_model()

    @property
    def width(self) -> int:
        """The number of slots in an encoding."""
        return len(self.means) + sum(map(len, self.categories.values()))

    def first_slot(self, feature: str) -> int:
        """Return the slot index of a categorical feature's smallest category."""
        preceding_features = CATEGORICAL_FEATURES[: CATEGORICAL_FEATURES.index(feature)]
        return len(self.means) + sum(
            len(self.categories[name]) for name in preceding_features
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add each row's encoding in sparse form, as in :meth:`TableTransformer.encode`."""
        return reduce(self._with_slot, CATEGORICAL_FEATURES, rows).select(
            *rows.columns, *self._encoding(self.width)
        )

    def _with_slot(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the feature's slot index column, which is null for unseen values."""
        slots = {
            category: slot
            for slot, category in enumerate(
                self.categories[name], self.first_slot(name)
            )
        }
        value = self._filled(name)
        min_category = min(slots, default=0)
        max_category = max(slots, default=0)
        if max_category - min_category < MAX_INDEXED_SPAN:
            slots_sql = ", ".join(
                str(slots.get(category, "NULL"))
                for category in range(min_category, max_category + 1)
            )
            slot_array = F.expr(f"CAST(array({slots_sql}) AS ARRAY<INT>)")
            return rows.withColumn(
                f"{name}_slot",
                F.get(slot_array, F.try_subtract(value, F.lit(min_category))),
            )
        records = (
            {"category": category, f"{name}_slot": slot}
            for category, slot in slots.items()
        )
        lookup_df = create_small_dataframe(
            rows.sparkSession,
            records,
            build_schema(category=INT, **{f"{name}_slot": INT}),
        )
        return lookup_join(
            rows.withColumn("category", value), lookup_df, ["category"], "left"
        ).drop("category")


def with_slots(
    rows: DataFrame,
    slots: Lookup,
    values: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``<feature>_slot`` for each of ``values`` by joining ``slots`` on ``keys``, ``feature`` and ``category``."""
    for name, value in values.items():
        keyed_df = rows.withColumns({"feature": F.lit(name), "category": value})
        joined_df = slots.join(keyed_df, [*keys, "feature", "category"], "left")
        rows = joined_df.withColumnRenamed("slot", f"{name}_slot").drop(
            "feature", "category"
        )
    return rows


def one_hot() -> list[Column]:
    """Build the ``hot_slots`` and ``unseen`` columns from each categorical feature's ``<feature>_slot``."""
    slots = (
        F.coalesce(f"{name}_slot", F.lit(NO_SLOT)) for name in CATEGORICAL_FEATURES
    )
    # Avoid ``array_compact``, which would disable Spark codegen for the whole encoding.
    hot_slots = F.array_remove(F.array(*slots), NO_SLOT)
    return [
        hot_slots.alias("hot_slots"),
        (len(CATEGORICAL_FEATURES) - F.size(hot_slots)).alias("unseen"),
    ]


def feature_vectors(rows: DataFrame, transformer: FeatureTransformer) -> DataFrame:
    """Add the encoding as a sparse ``features`` vector for Spark ML estimators."""
    scaled_columns = {
        f"{name}_scaled": F.zeroifnull(F.col("scaled")[slot])
        for slot, name in enumerate(transformer.means)
    }
    encoded_df = transformer.encode(rows).withColumns(
        {**scaled_columns, "hot_slots": F.col("hot_slots").cast("array<string>")}
    )
    input_columns = list(scaled_columns)
    vocabulary = [str(slot) for slot in range(len(scaled_columns), transformer.width)]
    if vocabulary:
        encoded_df = CountVectorizerModel.from_vocabulary(
            vocabulary, "hot_slots", "one_hot"
        ).transform(encoded_df)
        input_columns.append("one_hot")
    assembled_df = VectorAssembler(
        inputCols=input_columns, outputCol="features"
    ).transform(encoded_df)
    return assembled_df.select(*rows.columns, "features")
