"""Cluster near-duplicate documents using Order MinHash candidates verified by banded alignment.

Identical texts are deduplicated into one *node*, and nodes that share a sketch form a *bucket*. Only texts whose nodes
are in a bucket go on to verification; see :mod:`cabstand.llm.buckets`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.batches import (
    Columns,
    build_list_array,
    unique_column_name,
    with_computed_columns,
)
from cabstand.llm.buckets import cluster_bucket_members
from cabstand.llm.components import with_component
from cabstand.llm.order_minhash import (
    NearDuplicateSettings,
    label_occurrences,
    compute_order_sketches,
    hash_word_kmers,
)
from cabstand.llm.scratch import keep, scratch
from cabstand.llm.skew import salted_join, collect_salts, with_group_aggregates


def find_near_duplicate_clusters(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` per row of ``documents`` (``doc_id``, ``text``).

    A cluster is a connected component of the similarity graph. Its id is its minimum ``doc_id``, and that document
    is marked ``kept``. Texts are compared in full, ignoring whitespace differences. A text shorter than a shingle
    only matches texts with the same words, so null and empty texts form one cluster. A cluster's id is null only
    if all its ids are null. Duplicate rows get identical results, and rows that share only an id are clustered
    independently. Other columns are ignored.
    """
    digests = documents.select("doc_id", _text_digest().alias("digest"))
    return salted_join(
        digests,
        _cluster_distinct_texts(documents, settings),
        ["digest"],
        F.col("doc_id"),
    ).select(
        "doc_id",
        F.col("key.doc_id").alias("class_id"),
        "class_size",
        (F.col("key") == F.struct("doc_id", "digest")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep exactly one row per cluster from ``find_near_duplicate_clusters``, with its columns unchanged.

    If several rows have the representative's id and text, a hash of the other columns breaks the tie.
    """
    key_col, tiebreak_col, row_number_col = (
        unique_column_name(documents, name) for name in ("_key", "_draw", "_place")
    )
    representatives = (
        _cluster_distinct_texts(documents, settings)
        .filter(F.col("digest") == F.col("key.digest"))
        .select("key")
        .toDF(key_col)
    )
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    keyed = documents.withColumns(
        {
            key_col: _row_key().cast(representatives.schema[key_col].dataType),
            tiebreak_col: F.xxhash64(metadata_json),
        }
    )
    # Deduplicate before joining so duplicates are pruned ahead of the shuffle and the join reuses the window's sort.
    ranked = keyed.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreak_col)),
    )
    return (
        ranked.filter(F.col(row_number_col) == 1)
        .join(representatives, key_col)
        .drop(key_col, tiebreak_col, row_number_col)
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _row_key() -> Column:
    return F.struct("doc_id", _text_digest().alias("digest"))


def _cluster_distinct_texts(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ``digest``, ``salts``, the cluster representative's ``key`` and ``class_size`` for each distinct text."""
    texts = documents.select(_row_key().alias("key"), "text")
    with scratch(documents.sparkSession) as store:
        nodes = store(_build_sketch_nodes(texts, settings))
        bucket_entries = nodes.select(
            "node", "length", F.explode("sketches").alias("bucket")
        )
        collisions = with_group_aggregates(
            bucket_entries,
            ["bucket"],
            F.col("node"),
            {"size": F.count("*")},
            "size > 1",
        )
        members = store(collisions.select("bucket", "node", "length"))
        candidates = nodes.join(members, "node", "left_semi").select(
            F.struct("doc_id", "digest").alias("key"), "node"
        )
        candidate_texts = store(
            texts.join(candidates, "key").dropDuplicates(["key"]).drop("key")
        )

        components = cluster_bucket_members(members, candidate_texts, settings, store)
        clustered = with_component(
            nodes.select("node", "doc_id", "digest", "rows", "row_salts"), components
        )
        aggregates = {
            "key": F.min_by(
                F.struct("doc_id", "digest"),
                F.struct(F.isnull("doc_id"), "doc_id", "digest"),
            ),
            "class_size": F.sum("rows"),
        }
        with_cluster_stats = with_group_aggregates(
            clustered, ["component"], F.col("node"), aggregates
        )
        return keep(
            with_cluster_stats.select(
                "digest", F.col("row_salts").alias("salts"), *aggregates
            )
        )


def _build_sketch_nodes(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def compute_sketches(chunk: pa.Array) -> Columns:
        kmers, offsets = hash_word_kmers(chunk, settings.shingle_words)
        sketches = compute_order_sketches(
            label_occurrences(kmers, offsets),
            offsets,
            settings.sketches,
            settings.sampled,
        )
        sketch_offsets = settings.sketches * np.arange(len(offsets))
        return {
            "length": np.diff(offsets),
            "sketches": build_list_array(
                sketch_offsets, sketches.ravel().view(np.int64)
            ),
        }

    return (
        with_computed_columns(
            texts, [F.col("text")], compute_sketches, "length int, sketches array<long>"
        )
        .select("key.*", "length", "sketches")
        .groupBy("digest", "length", "sketches")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("rows"),
            collect_salts(F.col("doc_id")),
        )
        .withColumnRenamed("salts", "row_salts")
        .withColumn("node", F.monotonically_increasing_id())
    )
