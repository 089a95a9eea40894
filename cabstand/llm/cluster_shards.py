"""Partition vectors into overlapping shards, splitting with spherical k-means until each shard fits in a task."""

import math
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import mix64
from cabstand.llm.batches import Columns, map_cogroups, map_groups, columns_to_numpy
from cabstand.llm.scratch import Materializer
from cabstand.llm.skew import with_group_aggregates

# Each split fits at most MAX_CENTROIDS centroids, sampling about SAMPLES_PER_CENTROID vectors for each.
MAX_CENTROIDS = 512
SAMPLES_PER_CENTROID = 40
KMEANS_ITERATIONS = 8
# Target number of vectors per assignment block. Each block receives one copy of the centroids.
ASSIGNMENT_BLOCK_ROWS = 4_000


def normalize_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """L2-normalize the ``vector`` column in double precision. Vectors must be nonzero and have the same dimension."""
    vectors = (
        batch["vector"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(batch.num_rows, -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cluster_shards(
    nodes: DataFrame, max_rows: int, overlap: int, store: Materializer
) -> DataFrame:
    """Replicate ``nodes`` (``node``, ``vector`` and the hash ``draw``) into shards of at most ``max_rows`` rows.

    Adds ``shard`` and ``is_home``, which marks the one shard reached by taking the nearest centroid at every split.
    The first split assigns each node to ``overlap`` clusters, and later splits assign it to two. Vectors of
    different dimensions never share a shard.
    """
    pending = nodes.select(
        "node",
        "draw",
        "vector",
        F.size("vector").cast("long").alias("shard"),
        F.lit(True).alias("is_home"),
    )
    schema, finished = pending.schema.toDDL(), []
    for depth in count():
        with_sizes = store(
            with_group_aggregates(
                pending, ["shard"], F.col("draw"), {"size": F.count("*")}
            )
        )
        finished.append(with_sizes.filter(F.col("size") <= max_rows).drop("size"))
        oversized = with_sizes.filter(F.col("size") > max_rows)
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        pending = store(
            _split_oversized_shards(
                oversized, max_rows, 2 if depth else overlap, depth, schema
            )
        )


def _split_oversized_shards(
    oversized: DataFrame, max_rows: int, overlap: int, depth: int, schema: str
) -> DataFrame:
    # Target a cluster size well below the limit, because k-means produces unbalanced clusters.
    num_centroids = F.least(
        F.ceil(3 * overlap * F.col("size") / max_rows), F.lit(MAX_CENTROIDS)
    )
    num_blocks = F.ceil(F.col("size") / ASSIGNMENT_BLOCK_ROWS)

    def hash_bucket(num_buckets: Column) -> Column:
        return F.pmod(F.xxhash64("draw", "shard"), num_buckets)

    sample = oversized.withColumn("cells", num_centroids).filter(
        hash_bucket(F.col("size")) < SAMPLES_PER_CENTROID * F.col("cells")
    )
    centroids = map_groups(
        sample,
        ["shard"],
        partial(_fit_centroids, depth),
        "shard long, size long, centres binary",
    )
    return map_cogroups(
        oversized.withColumn("block", hash_bucket(num_blocks)),
        centroids.withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1))),
        ["shard", "block"],
        partial(_assign_to_centroids, overlap, depth),
        schema,
    )


def _fit_centroids(depth: int, sample: pa.RecordBatch) -> Columns:
    sample = sample.sort_by("draw")
    points = normalize_vectors(sample)
    num_centroids = sample["cells"][0].as_py()
    centroids = points[np.arange(num_centroids) % len(points)]
    for _ in range(KMEANS_ITERATIONS):
        # Give the previous centroid a tiny weight so that an empty cluster keeps its position.
        sums = 1e-6 * centroids
        np.add.at(
            sums,
            _jittered_similarities(sample, points, centroids, depth).argmax(axis=1),
            points,
        )
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return {
        "shard": sample["shard"][:1],
        "size": sample["size"][:1],
        "centres": [centroids.tobytes()],
    }


def _assign_to_centroids(
    overlap: int, depth: int, rows: pa.RecordBatch, model: pa.RecordBatch
) -> Columns:
    points = normalize_vectors(rows)
    centroids = np.frombuffer(model["centres"][0].as_py()).reshape(-1, points.shape[1])
    cluster_ids = np.argsort(
        -_jittered_similarities(rows, points, centroids, depth), axis=1
    )[:, :overlap]
    replicas = rows.take(np.repeat(np.arange(len(rows)), overlap))
    shard_ids, is_home = columns_to_numpy(rows, "shard", "is_home")
    return {name: replicas[name] for name in ("node", "draw", "vector")} | {
        "shard": mix64(mix64(shard_ids)[:, None] + cluster_ids.view(np.uint64))
        .ravel()
        .view(np.int64),
        "is_home": (is_home[:, None] & (np.arange(overlap) == 0)).ravel(),
    }


def _jittered_similarities(
    rows: pa.RecordBatch, points: np.ndarray, centroids: np.ndarray, depth: int
) -> np.ndarray:
    """Return cosine similarities plus deterministic jitter that grows with depth, so even parallel vectors split."""
    hashes, shard_ids = columns_to_numpy(rows, "draw", "shard")
    jitter = (
        mix64(
            mix64(hashes ^ shard_ids)[:, None]
            + np.arange(len(centroids), dtype=np.uint64)
        )
        / 2.0**64
    )
    return points @ centroids.T + math.pow(100, depth - 5) * jitter
