import numpy as np
import pytest

from cabstand.llm import embedding_dedup
from cabstand.llm.cluster_shards import cluster_shards
from cabstand.llm.embedding_dedup import GraphSettings, find_embedding_duplicates
from cabstand.llm.flat_graph import (
    build_graph,
    select_medoids,
    range_search,
    robust_prune,
)
from cabstand.llm.scratch import keep
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
NAN, INFINITY = float("nan"), float("inf")


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors() -> np.ndarray:
    """Generate random unit vectors, with pairs on both sides of the threshold and a third in one dense cluster."""
    rng = np.random.default_rng(2)
    base = l2_normalise(rng.normal(size=(700, 32)))
    neighbours = base[:200] + 0.3 * l2_normalise(rng.normal(size=(200, 32)))
    return l2_normalise(
        rng.permutation(
            np.vstack([base, neighbours, base[-1] + 0.02 * rng.normal(size=(450, 32))])
        )
    )


def test_robust_prune_drops_candidate_occluded_by_closer_neighbour():
    angles = np.radians([0, 10, 20, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        points, np.array([0]), np.array([[2, -1, 3, 0, 1]]), 3, 1.2
    ).tolist() == [[1, 3, -1]]


def test_range_search_from_medoids_has_high_recall_beyond_beam_width():
    points = make_clustered_vectors().astype(np.float32)
    entry_points = select_medoids(points, 8)
    graph = build_graph(points, entry_points, 16, 24, 1.2)
    results = range_search(
        points, graph, points, np.tile(entry_points, (len(points), 1)), 24, 0.95
    )
    recalls = [
        len(set(neighbours)) / np.sum(points @ point >= 0.95)
        for point, neighbours in zip(points, results)
    ]
    assert np.mean(recalls) > 0.95 and max(recalls) == 1


def test_sharded_search_has_high_recall_and_no_false_positives(spark):
    points = make_clustered_vectors()
    adjacency = (points @ points.T >= 0.95) & ~np.eye(len(points), dtype=bool)
    rows = enumerate((points * np.arange(1, len(points) + 1)[:, None]).tolist())
    result = find_embedding_duplicates(
        table(spark, rows, EMBEDDINGS_SCHEMA), GraphSettings(shard_rows=300)
    )
    result = result.orderBy("vec_id").toPandas()

    degrees = adjacency.sum(axis=1)
    components = np.array(
        reference_connected_components(len(points), zip(*np.nonzero(adjacency)))
    )
    assert (
        result.n_links <= degrees
    ).all() and result.n_links.sum() >= 0.99 * degrees.sum()
    assert result.audited_recall[0] == pytest.approx((result.n_links / degrees).mean())
    assert result.n_links[degrees == 1].mean() >= 0.95 and result.n_links.sum() % 2 == 0
    assert (components[result.component_id] == components).all() and (
        result.component_id == components
    ).mean() > 0.99
    assert list(result.kept) == list(result.vec_id == result.component_id)


def test_collinear_vectors_are_split_into_bounded_shards(spark):
    nodes = table(
        spark,
        ((n, n, [n, 2.0 * n]) for n in range(1, 401)),
        "node long, draw long, vector array<double>",
    )
    assignments = cluster_shards(nodes, 100, 2, keep).toPandas()
    assert assignments.groupby("shard").size().max() <= 100
    assert sorted(assignments.node[assignments.is_home]) == list(range(1, 401))


def test_invalid_vectors_are_singletons_and_exact_duplicates_count_as_links(spark):
    singletons = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, NAN],
        [INFINITY, 0],
        [1.0, 0, 0],
    ]
    linked = [
        (20, [1.0, 0.0]),
        (21, [1.0, 0.0]),
        (21, [1.0, 0.0]),
        (22, [1e300, 3e299]),
        (23, [1e-300, 6e-301]),
    ]
    df = with_conflicting_columns(
        table(
            spark,
            [*enumerate(singletons), *linked, (None, [1.0, 0.0])],
            EMBEDDINGS_SCHEMA,
        ),
        "kept",
    )
    expected = [
        (20, 3, 20),
        (21, 3, 20),
        (21, 3, 20),
        (22, 4, 20),
        (23, 1, 20),
        (None, 0, None),
    ]
    expected += [(vec_id, 0, vec_id) for vec_id in range(len(singletons))]
    assert_same_rows(
        find_embedding_duplicates(df).select("vec_id", "n_links", "component_id"),
        expected,
    )


def test_unreachable_min_recall_raises(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "ATTEMPTS", 2)
    with pytest.raises(RuntimeError, match="recall of 1.000"):
        find_embedding_duplicates(
            table(spark, [(1, [1.0]), (2, [2.0])], EMBEDDINGS_SCHEMA),
            GraphSettings(min_recall=1.1),
        )


def test_recall_audit_keeps_sampling_when_links_are_rare(spark):
    points = np.eye(10)[[0, 1, 2, 3, 4, 5, 6, 7, 7, 8, 4]].tolist()
    rows = ((node, node // 3, 1, point) for node, point in enumerate(points))
    nodes = table(
        spark, rows, "node long, draw long, copies long, vector array<double>"
    )
    count_links = embedding_dedup._count_sample_exact_links
    assert_same_rows(
        count_links(nodes, GraphSettings(audit_rows=4)),
        [(4, 1), (7, 1), (8, 1), (10, 1)],
    )
    assert_same_rows(
        count_links(nodes, GraphSettings(audit_rows=4, audit_linked=2)),
        [(4, 1), (7, 1)],
    )


def test_audited_recall_is_null_without_links(spark):
    result = find_embedding_duplicates(
        table(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])], EMBEDDINGS_SCHEMA)
    )
    assert dict(result.dtypes)["audited_recall"] == "double"
    assert [(row.n_links, row.audited_recall) for row in result.collect()] == [
        (0, None)
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )
