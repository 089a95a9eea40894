"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from cabstand.llm.arrays import distinct, counts_to_group_ids
from cabstand.llm.batches import (
    CHUNK_BYTES,
    Columns,
    build_list_array,
    map_partition_chunks,
    columns_to_numpy,
    rechunk,
    with_computed_columns,
)
from cabstand.llm.scratch import scratch
from cabstand.llm.words import to_python_strings
from cabstand.storage import Storage

# The prime nearest to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2_654_435_761)
# Number of counts packed into each shuffled row.
_SLICE_SIZE = 2048


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. N-grams of ``orders`` characters are hashed to ``hash_bits`` bits and counted once per text.

    Feature selection keeps the top ``max_features`` hashes with a G statistic of at least ``min_evidence``.
    By default one hash in 10,000 passes by chance, which keeps noise from accumulating in long texts. Small
    training sets cannot reach that threshold, so the top ``min_features``, including ties, are exempt from it.
    """

    orders: tuple[int, ...] = (4, 5, 6)
    hash_bits: int = 20
    smoothing: float = 1.0
    min_evidence: float = 15.1
    max_features: int = 20_000
    penalty: float = 1.0
    max_iterations: int = 30
    min_features: int = 32


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with a log-odds weight for the presence of each hashed n-gram in ``features``."""

    orders: list[int]
    hash_bits: int
    features: list[int]
    weights: list[float]
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        Storage(spark).write_json(path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(**Storage(spark).read_json(path))


def fit_toxicity(
    train_df: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the ``text`` and ``toxic`` (0 or 1) columns of ``train_df``, which is scanned once.

    One pass counts n-grams by class to compute log-count ratios. A logistic regression is then trained on the
    n-grams scaled by these ratios, so regularization shrinks features that are weak predictors on their own.

    Rows with any other label are ignored, null texts are treated as empty, and duplicate rows are all counted.
    If either class is missing, or no n-gram differs in frequency between the classes, the model predicts the
    smoothed fraction of toxic labels for every text.
    """
    labelled_df = train_df.select(
        "text", F.col("toxic").cast("double").alias("label")
    ).where("label in (0, 1)")
    build_model = partial(ToxicityModel, list(settings.orders), settings.hash_bits)
    with scratch(train_df.sparkSession) as store:
        labelled_df = store(labelled_df)
        n_toxic, n_clean = labelled_df.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        features, ratios = (
            _log_count_ratios(labelled_df, n_toxic, n_clean, settings)
            if n_toxic and n_clean
            else ([], [])
        )
        if not len(features):
            return build_model([], [], math.log((n_toxic + 1) / (n_clean + 1)))
        estimator = LogisticRegression(
            regParam=settings.penalty / (n_toxic + n_clean),
            maxIter=settings.max_iterations,
            standardization=False,
        )
        lr_model = estimator.fit(
            store(_build_scaled_vectors(labelled_df, features, ratios, settings))
        )
    return build_model(
        features.tolist(),
        (lr_model.coefficients.toArray() * ratios).tolist(),
        lr_model.intercept,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted``, 1 if ``score >= threshold``.

    Null or empty texts are scored by the intercept alone. Only ``text`` is read, duplicate rows are preserved, and
    existing ``score`` or ``predicted`` columns are overwritten. No shuffle is required.
    """
    features = np.array(model.features, np.int64)
    weights = np.array(model.weights)
    orders = model.orders
    hash_bits = model.hash_bits
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> Columns:
        row_idx, hashes = _hash_ngrams(texts, orders, hash_bits, features)
        margin = intercept + np.bincount(
            row_idx, weights[np.searchsorted(features, hashes)], len(texts)
        )
        return {"score": np.exp(-np.logaddexp(0, -margin))}

    scored_df = with_computed_columns(
        documents, [F.col("text")], score_batch, "score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _hash_ngrams(
    texts: pa.Array,
    orders: list[int] | tuple[int, ...],
    hash_bits: int,
    selected_features: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash) pairs of the lowercased texts."""
    padded = [f" {text.lower()} " for text in to_python_strings(texts)]
    # Map line breaks and other control characters to spaces so that they act as word boundaries.
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), ord(" ")
    )
    row_idx = counts_to_group_ids(np.array([len(text) for text in padded]))
    feature_mask = np.full(1 << hash_bits, selected_features is None)
    if selected_features is not None:
        feature_mask[selected_features] = True
    state = np.ones(len(code_points) + 1, np.uint32)
    packed_pairs = []
    for order in range(1, max(orders) + 1):
        state = (state[:-1] + code_points[order - 1 :]) * _HASH_MULTIPLIER
        if order in orders:
            hashes = state >> (32 - hash_bits)
            starts = np.flatnonzero(feature_mask.take(hashes))
            starts = starts[row_idx[starts] == row_idx[starts + order - 1]]
            packed_pairs.append(row_idx[starts] << hash_bits | hashes[starts])
    pairs = distinct(np.concatenate(packed_pairs))
    return pairs >> hash_bits, pairs & ((1 << hash_bits) - 1)


def _count_ngrams(labelled_df: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts containing each ``feature``, shuffling slices of dense count arrays."""

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2 << settings.hash_bits, np.int32)
        for chunk in chunks:
            row_idx, hashes = _hash_ngrams(
                chunk["text"], settings.orders, settings.hash_bits
            )
            np.add.at(
                counts,
                2 * hashes + chunk["label"].to_numpy().astype(np.int64)[row_idx],
                np.int32(1),
            )
        starts = np.arange(0, len(counts), _SLICE_SIZE)
        yield {
            "start": starts,
            "counts": build_list_array(np.append(starts, len(counts)), counts),
        }

    def merge_counts(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(2 << settings.hash_bits, np.int64)
        for chunk in chunks:
            for start, counts in zip(chunk["start"].to_pylist(), chunk["counts"]):
                totals[start : start + _SLICE_SIZE] += counts.values.to_numpy()
        clean_counts = totals[0::2]
        toxic_counts = totals[1::2]
        features = np.flatnonzero(clean_counts | toxic_counts)
        yield {
            "feature": features,
            "clean": clean_counts[features],
            "toxic": toxic_counts[features],
        }

    slices_df = map_partition_chunks(
        labelled_df, count_partition, "start long, counts array<int>"
    ).repartition("start")
    return map_partition_chunks(
        slices_df, merge_counts, "feature long, clean long, toxic long"
    )


def _log_count_ratios(
    labelled_df: DataFrame, n_toxic: int, n_clean: int, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected feature hashes in ascending order and their toxic-to-clean log-count ratios."""
    ranked = (
        _count_ngrams(labelled_df, settings)
        .where(F.col("toxic") * n_clean != F.col("clean") * n_toxic)
        .withColumn("evidence", _g_statistic(n_toxic, n_clean))
        .orderBy(F.desc("evidence"), "feature")
        .limit(settings.max_features)
        .toArrow()
    )
    g_scores = ranked["evidence"].to_numpy()
    selected = ranked.filter(
        g_scores >= g_scores[: settings.min_features].min(initial=settings.min_evidence)
    )
    features, toxic_counts, clean_counts = columns_to_numpy(
        selected.sort_by("feature"), "feature", "toxic", "clean"
    )
    prior = settings.smoothing
    return features, np.log(
        (toxic_counts + prior)
        / (n_toxic + 2 * prior)
        * (n_clean + 2 * prior)
        / (clean_counts + prior)
    )


def _g_statistic(n_toxic: int, n_clean: int) -> Column:
    """Return the G-test (likelihood-ratio) statistic for independence between the label and n-gram presence."""

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        terms = [
            F.when(count > 0, count * F.log(count / (positives + negatives))).otherwise(
                0.0
            )
            for count in (positives, negatives)
        ]
        return terms[0] + terms[1]

    with_ngram = log_likelihood(F.col("toxic"), F.col("clean"))
    without_ngram = log_likelihood(n_toxic - F.col("toxic"), n_clean - F.col("clean"))
    return 2 * (
        with_ngram
        + without_ngram
        - log_likelihood(F.lit(float(n_toxic)), F.lit(float(n_clean)))
    )


def _build_scaled_vectors(
    labelled_df: DataFrame,
    features: np.ndarray,
    ratios: np.ndarray,
    settings: ToxicitySettings,
) -> DataFrame:
    schema = StructType().add("label", DoubleType()).add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk(batches, CHUNK_BYTES):
            row_idx, hashes = _hash_ngrams(
                chunk["text"], settings.orders, settings.hash_bits, features
            )
            feature_idx = np.searchsorted(features, hashes).astype(np.int32)
            offsets = np.searchsorted(row_idx, np.arange(len(chunk) + 1))
            sparse_type = np.zeros(len(chunk), np.int8)
            size = np.full(len(chunk), len(features), np.int32)
            fields = [
                sparse_type,
                size,
                build_list_array(offsets, feature_idx),
                build_list_array(offsets, ratios[feature_idx]),
            ]
            vectors = pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)
            yield pa.record_batch(
                [chunk["label"], vectors.cast(arrow_schema.field("features").type)],
                schema=arrow_schema,
            )

    return labelled_df.mapInArrow(vectorize_batches, schema)
