"""Find groups of near-duplicate embeddings by range search over a robust-pruned graph.

1. Deduplicate identical vectors into one *node*, and replicate nodes into overlapping cluster shards.
2. Build a graph per shard, and merge each node's adjacency lists across its shards.
3. Query each of a node's shards starting from their medoids, and verify the matches in double precision.
   If a match has a different home shard, route the query to that shard as well.
4. Count each link once, in the larger of its endpoints' home shard ids. Tasks emit counts and a spanning forest
   instead of pairs, so a large dense cluster costs time but produces no more rows than there are searches.
5. Audit recall by comparing blocks of nodes with all vectors, until enough sampled nodes have a link or none
   remain. If recall is too low, retry with a wider search.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.llm.arrays import counts_to_offsets
from cabstand.llm.batches import (
    Columns,
    build_list_array,
    map_cogroups,
    map_groups,
    map_partition_chunks,
    columns_to_numpy,
)
from cabstand.llm.cluster_shards import cluster_shards, normalize_vectors
from cabstand.llm.components import connected_components, with_component
from cabstand.llm.flat_graph import (
    build_adjacency,
    build_graph,
    select_medoids,
    range_search,
)
from cabstand.llm.scratch import Materializer, keep, scratch
from cabstand.llm.skew import salted_join, collect_salts, with_group_aggregates
from cabstand.session import create_small_dataframe

ENTRY_POINTS = 8
# Expand through points slightly outside the search radius, since they can lead to points inside it.
RANGE_SLACK = 1.5
ATTEMPTS = 3

_FINDINGS = (
    "node long, links long, other long, leads array<struct<shard: long, seed: long>>"
)


@dataclass(frozen=True)
class GraphSettings:
    """Graph search settings. Vectors are linked when their cosine similarity is at least ``cosine``.

    To check ``min_recall``, vectors are audited in blocks of ``audit_rows`` until ``audit_linked`` of them have a link.
    """

    cosine: float = 0.95
    shard_rows: int = 4_500
    overlap: int = 3
    degree: int = 20
    beam: int = 24
    alpha: float = 1.2
    audit_rows: int = 2_000
    min_recall: float = 0.9
    audit_linked: int = 200


def find_embedding_duplicates(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Compute the link count and duplicate group for each row of ``embeddings`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the minimum id in the component), ``kept``
    (whether the row has that id) and the run's ``audited_recall``. Raises ``RuntimeError`` if recall is still too low
    after widening the search. Recall is null if no two distinct vectors are linked; confirming this requires the
    audit to compare every pair.

    A row has no links if its id is null, or its vector is null, empty, zero or contains a null or non-finite
    element. Vectors of different dimensions are never linked. Duplicate rows are linked to each other, and the
    cosine threshold is inclusive. Other columns are ignored.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    rows = rows.withColumns(
        {"draw": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")}
    )
    is_valid = F.coalesce(
        F.isnotnull("vec_id") & _is_finite_nonzero(F.col("vector")), F.lit(False)
    )
    with scratch(embeddings.sparkSession) as store:
        nodes = store(
            rows.filter(is_valid)
            .groupBy("draw", "check")
            .agg(
                F.first("vector").alias("vector"),
                F.min("vec_id").alias("least_id"),
                F.count("*").alias("copies"),
                collect_salts(F.col("vec_id")),
            )
            .withColumnRenamed("salts", "row_salts")
            .withColumn("node", F.monotonically_increasing_id())
        )
        search_results, recall = _search_with_recall_check(nodes, settings, store)
        link_counts = _with_link_counts(nodes.drop("vector"), search_results)
        node_components = with_component(
            link_counts, connected_components(search_results, store)
        )
        groups = keep(
            with_group_aggregates(
                node_components,
                ["component"],
                F.col("node"),
                {"component_id": F.min("least_id")},
            ).select(
                "draw",
                "check",
                F.col("row_salts").alias("salts"),
                (F.col("links") + F.col("copies") - 1).alias("n_links"),
                "component_id",
            )
        )
    valid_rows = salted_join(
        rows.filter(is_valid), groups, ["draw", "check"], F.col("vec_id")
    )
    invalid_rows = rows.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
    result = valid_rows.select("vec_id", "n_links", "component_id").union(invalid_rows)
    audited_recall = F.lit(recall).cast("double")
    return result.withColumns(
        {
            "kept": F.equal_null("vec_id", "component_id"),
            "audited_recall": audited_recall,
        }
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )


def _with_link_counts(nodes: DataFrame, results: DataFrame) -> DataFrame:
    return nodes.join(
        results.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).fillna(0, "links")


def _search_with_recall_check(
    nodes: DataFrame, settings: GraphSettings, store: Materializer
) -> tuple[DataFrame, float | None]:
    ground_truth = store(_count_sample_exact_links(nodes, settings))
    for _ in range(ATTEMPTS):
        results = _search_all_shards(
            _build_shard_indexes(nodes, settings, store), settings, store
        )
        recall_expr = F.avg(F.col("links") / F.col("exact_links"))
        recall = _with_link_counts(ground_truth, results).agg(recall_expr).first()[0]
        if recall is None or recall >= settings.min_recall:
            return results, recall
        settings = replace(
            settings,
            overlap=settings.overlap + 1,
            degree=2 * settings.degree,
            beam=2 * settings.beam,
        )
    raise RuntimeError(
        f"The graph search reached a recall of {recall:.3f}, not {settings.min_recall}"
    )


def _build_shard_indexes(
    nodes: DataFrame, settings: GraphSettings, store: Materializer
) -> DataFrame:
    """Return the members of every shard with their ``home`` shard, ``copies`` count and merged ``neighbours``."""

    def build_index(shard: pa.RecordBatch) -> Columns:
        shard = shard.sort_by("draw")
        points = normalize_vectors(shard).astype(np.float32)
        graph = build_graph(
            points,
            select_medoids(points, ENTRY_POINTS),
            settings.degree,
            settings.beam,
            settings.alpha,
        )
        neighbours = build_list_array(
            counts_to_offsets((graph >= 0).sum(axis=1)),
            shard["node"].take(graph[graph >= 0]),
        )
        home_shard = pc.if_else(shard["is_home"], shard["shard"], None)
        return {"node": shard["node"], "home": home_shard, "neighbours": neighbours}

    members = cluster_shards(nodes, settings.shard_rows, settings.overlap, store)
    merged_adjacency = (
        map_groups(
            members,
            ["shard"],
            build_index,
            "node long, home long, neighbours array<long>",
        )
        .groupBy("node")
        .agg(
            F.max("home").alias("home"),
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
        )
    )
    return store(
        members.drop("is_home")
        .join(merged_adjacency, "node")
        .join(nodes.select("node", "copies"), "node")
    )


def _search_all_shards(
    members: DataFrame, settings: GraphSettings, store: Materializer
) -> DataFrame:
    """Query each shard with its own members, then run cross-shard queries from ``leads`` until no new ones remain."""
    search = partial(_search_shard, settings)
    results = latest_results = store(map_groups(members, ["shard"], search, _FINDINGS))
    searched = members.select("node", "shard")
    query_nodes = members.filter("shard = home").drop("shard", "neighbours")
    while True:
        routes = (
            latest_results.select("node", F.inline("leads"))
            .groupBy("node", "shard")
            .agg(F.min("seed").alias("seed"))
        )
        pending = store(routes.join(searched, ["node", "shard"], "left_anti"))
        if pending.isEmpty():
            return results
        aggregates = {"blocks": F.ceil(F.count("*") / settings.shard_rows)}
        queries = with_group_aggregates(
            pending, ["shard"], F.col("node"), aggregates
        ).join(query_nodes, "node")
        queries = store(queries.withColumn("block", F.pmod("draw", "blocks")))
        shard_replicas = members.join(
            queries.select("shard", "block").distinct(), "shard"
        )
        latest_results = store(
            map_cogroups(shard_replicas, queries, ["shard", "block"], search, _FINDINGS)
        )
        results = results.union(latest_results)
        searched = searched.union(pending.select("node", "shard"))


def _search_shard(
    settings: GraphSettings,
    shard: pa.RecordBatch,
    visitors: pa.RecordBatch | None = None,
) -> Columns:
    """Search a shard with the cross-shard queries in ``visitors``, or with its own members if omitted."""
    shard = shard.sort_by("draw")
    queries = shard if visitors is None else visitors
    hits = _find_verified_matches(
        settings, shard, queries, queries["draw" if visitors is None else "seed"]
    )
    if visitors is None:
        hits |= hits.T
        np.fill_diagonal(hits, False)

    columns = ["node", "home", "copies", "draw"]
    combined = pa.concat_batches(
        [batch.select(columns) for batch in (shard, visitors) if batch is not None]
    )
    nodes, home_ids, copy_counts, hashes = columns_to_numpy(combined, *columns)
    shard_id = shard["shard"][0].as_py()
    query_offset = len(combined) - len(queries)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    routes = [[] for _ in nodes]
    for query in query_offset + np.flatnonzero(hits.any(axis=1)):
        matches = np.flatnonzero(hits[query - query_offset])
        remote_matches = matches[
            (home_ids[matches] > home_ids[query]) & (home_ids[matches] != shard_id)
        ]
        seed_rows = remote_matches[
            np.unique(home_ids[remote_matches], return_index=True)[1]
        ]
        routes[query] = list(
            zip(home_ids[seed_rows].tolist(), hashes[seed_rows].tolist())
        )

        local_matches = matches[
            (home_ids[matches] == shard_id)
            & (
                (home_ids[query] < shard_id)
                | (home_ids[query] == shard_id) & (matches > query)
            )
        ]
        link_counts[query] += copy_counts[local_matches].sum()
        link_counts[local_matches] += copy_counts[query]
        if (roots[local_matches] != roots[query]).any():
            roots_to_merge = np.append(roots[local_matches], roots[query])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    output_rows = np.flatnonzero(
        (link_counts > 0) | [bool(node_routes) for node_routes in routes]
    )
    return {
        "node": nodes[output_rows],
        "links": link_counts[output_rows],
        "other": roots[output_rows],
        "leads": [routes[row] for row in output_rows],
    }


def _find_verified_matches(
    settings: GraphSettings,
    shard: pa.RecordBatch,
    queries: pa.RecordBatch,
    seeds: pa.Array,
) -> np.ndarray:
    """Return a boolean query-by-member match matrix.

    Each search starts from the medoids and from the member whose ``draw`` hash equals the query's seed.
    """
    member_vectors = normalize_vectors(shard)
    query_vectors = normalize_vectors(queries)
    points = member_vectors.astype(np.float32)
    targets = pc.index_in(shard["neighbours"].flatten(), shard["node"])
    sources = (
        pc.list_parent_indices(shard["neighbours"])
        .filter(targets.is_valid())
        .to_numpy()
    )
    max_degree = np.bincount(sources).max(initial=1)
    graph = np.sort(
        build_adjacency(
            sources, targets.drop_null().to_numpy(), len(points), max_degree
        ),
        axis=1,
    )
    seed_rows = pc.index_in(seeds, shard["draw"]).to_numpy()
    entry_points = np.column_stack(
        [
            np.tile(select_medoids(points, ENTRY_POINTS), (len(query_vectors), 1)),
            seed_rows,
        ]
    )
    min_similarity = 1 - RANGE_SLACK * (1 - settings.cosine) - 1e-5

    hits = np.zeros((len(query_vectors), len(points)), bool)
    for query, candidates in enumerate(
        range_search(
            points,
            graph,
            query_vectors.astype(np.float32),
            entry_points,
            settings.beam,
            min_similarity,
        )
    ):
        hits[query, candidates] = (
            member_vectors[candidates] @ query_vectors[query] >= settings.cosine
        )
    return hits


def _count_sample_exact_links(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return ``exact_links`` for sampled nodes with at least one link. The sample grows when links are rare."""
    nodes = remaining = nodes.select("node", "draw", "copies", "vector")
    link_counts: list[dict] = []
    while len(link_counts) < settings.audit_linked:
        block = remaining.orderBy("draw", "node").limit(settings.audit_rows).toArrow()
        if not len(block):
            break
        link_counts += _count_exact_links(block, nodes, settings)
        last_hash = block["draw"][-1].as_py()
        last_node = block["node"][-1].as_py()
        remaining = nodes.filter(
            (F.col("draw") > last_hash)
            | (F.col("draw") == last_hash) & (F.col("node") > last_node)
        )
    return create_small_dataframe(
        nodes.sparkSession,
        link_counts,
        StructType.fromDDL("node long, exact_links long"),
    )


def _count_exact_links(
    block: pa.Table, nodes: DataFrame, settings: GraphSettings
) -> list[dict]:
    """Count ``exact_links`` for each ``node`` in ``block`` by brute force, omitting nodes without links."""
    dim_groups = (
        group
        for batch in block.combine_chunks().to_batches()
        for group in _group_by_dimension(batch)
    )
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        {
            dim: (group["node"].to_numpy(), normalize_vectors(group))
            for dim, group in dim_groups
        }
    )

    def count_partition_links(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts_by_dim = {
            dim: np.zeros(len(sample_ids), np.int64)
            for dim, (sample_ids, _) in broadcast_sample.value.items()
        }
        for chunk in chunks:
            for dim, group in _group_by_dimension(chunk):
                if dim in counts_by_dim:
                    (sample_ids, vectors), (other_ids, copy_counts) = (
                        broadcast_sample.value[dim],
                        columns_to_numpy(group, "node", "copies"),
                    )
                    row, column = np.nonzero(
                        vectors @ normalize_vectors(group).T >= settings.cosine
                    )
                    np.add.at(
                        counts_by_dim[dim],
                        row,
                        copy_counts[column] * (sample_ids[row] != other_ids[column]),
                    )
        for dim, counts in counts_by_dim.items():
            yield {
                "node": broadcast_sample.value[dim][0][counts > 0],
                "links": counts[counts > 0],
            }

    partial_counts = map_partition_chunks(
        nodes, count_partition_links, "node long, links long"
    )
    link_counts = (
        partial_counts.groupBy("node")
        .agg(F.sum("links").alias("exact_links"))
        .toArrow()
        .to_pylist()
    )
    broadcast_sample.destroy()
    return link_counts


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = pc.list_value_length(batch["vector"]).to_numpy()
    for dim in np.unique(dims).tolist():
        yield dim, batch.filter(dims == dim)
