"""Cluster bucketed candidate texts into the components that aligning all pairs in each bucket would produce.

1. Align each node with one pivot from its buckets. This merges duplicate groups of any size. A bucket is
   resolved once all of its nodes are in the same component.
2. Split each unresolved bucket into *tiles*, each pairing a subset of the nodes outside its largest component with
   a subset of all its nodes. Pairs are only generated inside the task that processes their tile.
3. If tiling would replicate each text many times, the usual cause is a passage shared by many texts. In that case,
   prune a node from oversized buckets if too many of its k-mers are unique to its component for any alignment to
   succeed, and repeat steps 1 and 3 while they substantially reduce the remaining work.
"""

import math
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.batches import map_chunks, map_cogroups, map_partition_chunks
from cabstand.llm.components import connected_components, with_component
from cabstand.llm.order_minhash import NearDuplicateSettings
from cabstand.llm.scratch import Materializer
from cabstand.llm.skew import salted_join, collect_salts, with_group_aggregates
from cabstand.llm.verification import count_private, kmer_holders, link_tiles

# Target k-mer counts per tile side and per task batch. Each node adds a fixed overhead of NODE_KMERS.
TILE_KMERS = 50_000
BATCH_KMERS = 600_000
NODE_KMERS = 100
# Buckets are pruned while the average number of tiles per member exceeds this limit.
MAX_TILES_PER_MEMBER = 2


def cluster_bucket_members(
    members: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
    store: Materializer,
) -> DataFrame:
    """Return the connected components of ``members`` (``bucket``, ``node``, ``length``), using ``text`` from ``texts``."""
    members = members.withColumn("component", F.col("node"))
    components = members.select("node", F.col("node").alias("other")).limit(0)

    def verify_and_merge(tiles: DataFrame) -> DataFrame:
        links = _verified(store(tiles), with_component(texts, components), settings)
        return connected_components(components.union(links), store)

    prev_num_assignments = math.inf
    for iteration in count():
        components = verify_and_merge(_build_pivot_tiles(members, iteration, settings))
        buckets = store(_find_unresolved_buckets(with_component(members, components)))
        num_assignments, num_members = _estimate_remaining_work(buckets)
        if num_assignments > MAX_TILES_PER_MEMBER * num_members:
            buckets = store(
                _find_unresolved_buckets(
                    store(_prune_unmatchable_nodes(buckets, texts, settings))
                )
            )
            num_assignments, num_members = _estimate_remaining_work(buckets)
        if not num_members:
            return components
        if (
            num_assignments <= MAX_TILES_PER_MEMBER * num_members
            or num_assignments > 0.75 * prev_num_assignments
        ):
            return verify_and_merge(_build_remaining_tiles(buckets))
        members = buckets.select(*members.columns)
        prev_num_assignments = num_assignments


def _parts(num_kmers: Column) -> Column:
    """Return the number of tile sides needed, rounded up to a power of two so similar buckets split the same way."""
    return F.pow(2, F.ceil(F.log2(F.ceil(num_kmers / TILE_KMERS)))).cast("int")


def _part(num_parts_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_parts_col)


def _build_pivot_tiles(
    members: DataFrame, iteration: int, settings: NearDuplicateSettings
) -> DataFrame:
    """Build one tile per node, pairing it with the pivot from another component that shares the most buckets."""
    aggregates = {
        "pivot": F.min_by(
            F.struct("node", "length", "component"),
            F.xxhash64("node", F.lit(iteration)),
        ),
        "parts": _parts(F.sum(F.col("length") + NODE_KMERS)),
    }
    max_length = F.greatest("length", "pivot.length")
    best_pivot = F.max(F.struct("buckets", "other", "parts")).alias("best")
    return (
        with_group_aggregates(members, ["bucket"], F.col("node"), aggregates)
        .filter(F.col("component") != F.col("pivot.component"))
        .filter(
            F.abs(F.col("length") - F.col("pivot.length"))
            <= settings.edit_share * max_length
        )
        .repartition("node")
        .groupBy("node", "length", F.col("pivot.node").alias("other"))
        .agg(F.count("*").alias("buckets"), F.max("parts").alias("parts"))
        .groupBy("node", "length")
        .agg(best_pivot)
        .select(
            F.xxhash64("best.other", _part("best.parts")).alias("place"),
            (2 * F.col("length") + NODE_KMERS).alias("kmers"),
            F.array("best.other").alias("lefts"),
            F.array("node").alias("rights"),
        )
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with each bucket's largest (``main``) component and tile layout."""
    members = members.select("bucket", "node", "length", "component")
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum(F.col("length") + NODE_KMERS).alias("kmers"),
        F.min("node").alias("least"),
        collect_salts(F.col("node")),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("classes"),
        F.max_by("component", F.struct("kmers", "component")).alias("main"),
        F.min("least").alias("least"),
        _parts(F.sum("kmers") - F.max("kmers")).alias("left_parts"),
        _parts(F.sum("kmers")).alias("right_parts"),
        F.bit_or("salts").alias("salts"),
    )
    return salted_join(
        members, bucket_stats.filter("classes > 1"), ["bucket"], F.col("node")
    )


def _estimate_remaining_work(buckets: DataFrame) -> tuple[int, int]:
    """Return the estimated number of member-to-tile assignments and the number of members."""
    num_tiles = F.col("left_parts") + F.when(
        F.col("component") != F.col("main"), F.col("right_parts") - 1
    ).otherwise(0)
    return tuple(buckets.agg(F.zeroifnull(F.sum(num_tiles)), F.count("*")).first())


def _build_remaining_tiles(buckets: DataFrame) -> DataFrame:
    """Build tiles that cover all cross-component pairs.

    Buckets with the same minimum node mostly contain the same texts, and their count is bounded by the number of
    sketches per node, so their tiles are co-located under the same ``place`` key.
    """

    def build_side(df: DataFrame, side: str) -> DataFrame:
        grouped = df.groupBy(
            "bucket", "least", _part(f"{side}_parts").alias(f"{side}_part")
        )
        return grouped.agg(
            F.collect_list("node").alias(f"{side}s"),
            F.sum("length").alias(f"{side}_kmers"),
        )

    tiles = build_side(buckets.filter("component != main"), "left").join(
        build_side(buckets, "right"), ["bucket", "least"]
    )
    return tiles.select(
        F.xxhash64("least", "left_part", "right_part").alias("place"),
        F.greatest("left_kmers", "right_kmers").alias("kmers"),
        "lefts",
        "rights",
    )


def _prune_unmatchable_nodes(
    buckets: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop nodes from oversized buckets if they cannot match any node of another component within the edit limit."""
    is_oversized = F.col("left_parts") > 1
    candidates = (
        buckets.filter(is_oversized)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
    num_partitions = (
        buckets.filter(is_oversized).agg(F.sum("length")).first()[0] or 0
    ) // (2 * BATCH_KMERS) + 1
    node_kmers = map_chunks(
        candidates.join(texts, "node"),
        partial(kmer_holders, settings, num_partitions),
        "part long, node long, component long, labels array<long>",
    )
    counts = map_partition_chunks(
        node_kmers.repartition(num_partitions, "part"),
        count_private,
        "node long, private long",
        8 * BATCH_KMERS,
    )
    with_counts = buckets.join(
        counts.groupBy("node").agg(F.sum("private").alias("private")), "node", "left"
    )
    return with_counts.filter(
        ~is_oversized
        | (F.zeroifnull("private") <= settings.edit_share * F.col("length"))
    )


def _verified(
    tiles: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the verified links in ``tiles``. Each text is sent once per batch, even if several tiles reference it."""
    num_batches = (tiles.agg(F.sum("kmers")).first()[0] or 0) // BATCH_KMERS + 1
    batched_tiles = tiles.select(
        F.pmod("place", F.lit(num_batches)).alias("batch"), "lefts", "rights"
    )
    batch_nodes = batched_tiles.select(
        "batch", F.explode(F.array_union("lefts", "rights")).alias("node")
    ).distinct()
    verify_batch = partial(link_tiles, settings)
    return map_cogroups(
        batched_tiles,
        batch_nodes.join(texts, "node"),
        ["batch"],
        verify_batch,
        "node long, other long",
    )
