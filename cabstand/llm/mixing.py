"""Mix sources to target weights by systematic sampling, using only native DataFrame operations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.batches import unique_column_name
from cabstand.llm.scratch import keep, scratch
from cabstand.llm.skew import join_lookup, with_running_aggregate
from cabstand.llm.words import WORD_PATTERN
from cabstand.operators.lookups import lookup_join

# Decimal sums are exact, so the result does not depend on how the prefix sums are partitioned.
_COPIES_TYPE = "decimal(18, 12)"
_SUM_TYPE = "decimal(34, 12)"


@dataclass(frozen=True)
class Mixture:
    """Sampling weights and limits for mixing sources.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence of weights is assigned
    round-robin to the sources in code-point order, nulls last. The total word budget is ``budget`` times the
    corpus word count, with each source capped at ``max_epochs`` epochs.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mixture needs weights and a budget that are not negative, and at least one epoch"
            )


def plan_mix(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many times to sample each row of ``documents`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, ``taken`` (sampled words),
    ``source`` and ``copies``. Each document's expected copy count is ``target / source_size``. These are summed
    cumulatively per source from a seeded offset, and a document is sampled once per integer in its interval.
    Sorting by size bounds each source's deviation from its target by the size of its longest document.

    Null text has size 0, null sources form their own group, and a source with no words yields no copies. Null ids
    and duplicate rows are treated as ordinary documents. A seeded hash breaks ties in size deterministically.
    """
    return _build_plan(documents, mixture).select(
        F.col("key.doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        F.col("key.source"),
        "copies",
    )


def mix_sources(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each row unchanged as many times as ``plan_mix`` samples it. The text column is shuffled once."""
    copies_by_key = (
        _build_plan(documents, mixture)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    )
    joined, key_col, plan_col = join_lookup(
        documents, _row_key(), copies_by_key.filter("copies > 0"), "inner"
    )
    total_copies = F.col(plan_col)["copies"]
    row_count = F.col(plan_col)["rows"]
    # Distribute copies evenly across rows with the same key.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(total_copies))
    copies_col = unique_column_name(joined, "_copies")
    with_copies = joined.withColumn(
        copies_col,
        F.floor((total_copies + row_count - row_number) / row_count).cast("int"),
    )
    return with_copies.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(key_col, plan_col, copies_col)


def compute_source_targets(source_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: each target is ``min(ceiling, weight * level)`` for a shared level. With sources sorted by
    the level at which they saturate, the shared level is the maximum obtained by saturating any prefix of them.
    """
    weighted = source_sizes.withColumns(
        {
            "weight": _source_weight(mixture.weights),
            "ceiling": F.col("source_size") * float(mixture.max_epochs),
        }
    ).withColumn(
        "ceiling", F.when(F.col("weight") > 0, F.col("ceiling")).otherwise(0.0)
    )
    saturation_window = Window.orderBy(F.try_divide("ceiling", "weight"), "source")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(name: str) -> Column:
        return F.coalesce(
            F.sum(name).over(
                saturation_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0.0),
        )

    remaining_words = F.sum("source_size").over(full_window) * float(
        mixture.budget
    ) - sum_preceding("ceiling")
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding("weight")
    with_levels = weighted.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    target = F.least("ceiling", F.col("weight") * F.max("level").over(full_window))
    return with_levels.select(*source_sizes.columns, target.alias("target"))


def _build_plan(documents: DataFrame, mixture: Mixture) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with scratch(documents.sparkSession) as store:
        document_sizes = store(
            documents.select(_row_key().alias("key"), word_count.alias("size"))
        )
        source_sizes = document_sizes.groupBy(F.col("key.source").alias("source")).agg(
            F.sum("size").alias("source_size")
        )
        # Wrap the source in a struct to make the join null-safe.
        rates = compute_source_targets(source_sizes, mixture).select(
            F.struct("source").alias("stratum"),
            "source_size",
            "target",
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
            .cast(_COPIES_TYPE)
            .alias("expected"),
        )
        stratified = document_sizes.withColumns(
            {
                "stratum": F.struct("key.source"),
                "draw": F.xxhash64("key", F.lit(mixture.seed)),
            }
        )
        with_rates = lookup_join(stratified, rates, ["stratum"])
        with_prefix_sums = with_running_aggregate(
            with_rates, "stratum", ["size", "draw"], F.sum, F.col("expected"), store
        )

        offset = F.pmod(F.xxhash64("stratum", F.lit(mixture.seed)), F.lit(1 << 30)) / (
            1 << 30
        )
        start = F.coalesce(F.col("running").cast(_SUM_TYPE), F.lit(0)) + offset.cast(
            _COPIES_TYPE
        )
        copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("long")
        return keep(
            with_prefix_sums.select(
                "key", "size", "source_size", "target", copies.alias("copies")
            )
        )


def _row_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("version"))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)), F.lit(list(named_weights.values()))
        ).cast("map<string, double>")
        mapped_weight = F.coalesce(
            F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
        )
        return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )
