"""A robust-pruned proximity graph over the unit vectors of one shard (Subramanya et al., 2019).

Adjacency lists are stored as a matrix of row indices, padded with -1. Searches and insertions run in vectorized batches.
"""

from collections.abc import Iterator

import numpy as np

from cabstand.llm.arrays import concat_ranges, find_runs

_BLOCK = 256


def select_medoids(points: np.ndarray, max_medoids: int) -> np.ndarray:
    """Partition the points into at most ``max_medoids`` clusters and return the index of each cluster's medoid.

    Clusters are seeded by farthest-point sampling, so that one dense region cannot contain every entry point.
    """
    similarities = [points @ points[np.argmax(points @ points.mean(axis=0))]]
    while len(similarities) < min(max_medoids, len(points)):
        similarities.append(points @ points[np.argmin(np.max(similarities, axis=0))])
    labels = np.argmax(similarities, axis=0)
    clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    return np.array(
        [rows[np.argmax(points[rows] @ points[rows].mean(axis=0))] for rows in clusters]
    )


def build_graph(
    points: np.ndarray,
    entry_points: np.ndarray,
    degree: int,
    beam_width: int,
    alpha: float,
) -> np.ndarray:
    """Insert points in growing batches: search from ``entry_points``, prune the candidates and add reverse edges."""
    # Adjacency lists may exceed the target degree by 25% before they are pruned again.
    graph = np.full((len(points), degree + degree // 4), -1)
    graph[entry_points, :degree] = robust_prune(
        points,
        entry_points,
        np.tile(entry_points, (len(entry_points), 1)),
        degree,
        alpha,
    )
    pending = np.setdiff1d(np.arange(len(points)), entry_points)
    while len(pending):
        batch, pending = np.split(pending, [min(_BLOCK, len(points) - len(pending))])
        candidates, _ = greedy_search(
            points,
            graph,
            points[batch],
            np.tile(entry_points, (len(batch), 1)),
            beam_width,
        )
        graph[batch, :degree] = robust_prune(points, batch, candidates, degree, alpha)

        source, slot = np.nonzero(graph[batch] >= 0)
        incoming = build_adjacency(
            graph[batch][source, slot], batch[source], len(points), beam_width
        )
        updated_nodes = np.flatnonzero(incoming[:, 0] >= 0)
        merged = -np.sort(
            -np.hstack([graph[updated_nodes], incoming[updated_nodes]]), axis=1
        )
        graph[updated_nodes] = merged[:, : graph.shape[1]]
        is_oversized = merged[:, graph.shape[1]] >= 0
        oversized_lists = merged[is_oversized]
        graph[updated_nodes[is_oversized], degree:] = -1
        graph[updated_nodes[is_oversized], :degree] = robust_prune(
            points,
            updated_nodes[is_oversized],
            oversized_lists[:, (oversized_lists >= 0).any(axis=0)],
            degree,
            alpha,
        )
    return graph


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int, max_degree: int
) -> np.ndarray:
    """Convert an edge list to a padded matrix holding the first ``max_degree`` targets of each source."""
    order = np.argsort(sources, kind="stable")
    slots = concat_ranges(0, find_runs(sources[order])[1])
    in_bounds = slots < max_degree
    matrix = np.full((num_nodes, max_degree), -1)
    matrix[sources[order][in_bounds], slots[in_bounds]] = targets[order][in_bounds]
    return matrix


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its candidates, nearest first.

    A candidate is pruned if an already selected neighbour is at least ``alpha`` times as close to it as the node is.
    """
    distances = 1 - _similarities(points, candidates, points[nodes])
    distances[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(distances, axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    vectors = points[candidates]
    # Cosine distance is half the squared Euclidean distance for unit vectors, so alpha is squared.
    not_occluded = (
        alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1).copy())
        > distances[:, None, :]
    )
    selected = np.isfinite(distances)
    for rank in range(candidates.shape[1]):
        selected[:, rank + 1 :] &= (
            not_occluded[:, rank, rank + 1 :] | ~selected[:, rank, None]
        )
    return build_adjacency(
        np.nonzero(selected)[0], candidates[selected], len(nodes), degree
    )


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``beam_width`` points and similarities, starting from its row of ``entry_points``."""
    beam = np.full((len(queries), beam_width), -1)
    scores = np.full(beam.shape, -np.inf, np.float32)
    unexpanded = scores.copy()
    # The extra column handles the -1 padding index, which is always marked as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, -1] = True
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        new_scores = np.where(
            is_new, _similarities(points, candidates, queries[active]), -np.inf
        )
        all_scores = np.hstack([scores[active], new_scores])
        top_k = (
            np.argpartition(all_scores, -beam_width, axis=1)[:, -beam_width:]
            + all_scores.shape[1] * np.arange(len(active))[:, None]
        )
        scores[active] = all_scores.take(top_k)
        beam[active] = np.hstack([beam[active], np.where(is_new, candidates, -1)]).take(
            top_k
        )
        unexpanded[active] = np.hstack([unexpanded[active], new_scores]).take(top_k)

        next_slot = unexpanded[active].argmax(axis=1)
        has_unexpanded = np.isfinite(unexpanded[active, next_slot])
        active = active[has_unexpanded]
        next_slot = next_slot[has_unexpanded]
        unexpanded[active, next_slot] = -np.inf
        candidates = graph[beam[active, next_slot]]
    return beam, scores


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
    min_similarity: float,
) -> Iterator[np.ndarray]:
    """For each query, yield all points found with a similarity of at least ``min_similarity``.

    Greedy search finds the initial points in range. Breadth-first search then follows edges in both directions
    until it finds no more points in range.
    """
    adjacency = np.zeros((len(points), len(points) + 1), bool)
    adjacency[np.arange(len(points))[:, None], graph] = True
    neighbour_bitsets = np.packbits(adjacency[:, :-1] | adjacency[:, :-1].T, axis=1)
    for start in range(0, len(queries), _BLOCK):
        block = slice(start, start + _BLOCK)
        beams, similarities = greedy_search(
            points, graph, queries[block], entry_points[block], beam_width
        )
        for query, beam, scores in zip(queries[block], beams, similarities):
            frontiers = [beam[scores >= min_similarity]]
            unvisited = np.ones(len(points), np.uint8)
            unvisited[frontiers[0]] = 0
            while len(frontiers[-1]):
                neighbours = np.unpackbits(
                    np.bitwise_or.reduce(neighbour_bitsets[frontiers[-1]]),
                    count=len(points),
                )
                candidates = np.flatnonzero((neighbours & unvisited).view(bool))
                unvisited[candidates] = 0
                frontiers.append(
                    candidates[points[candidates] @ query >= min_similarity]
                )
            yield np.concatenate(frontiers)


def _similarities(
    points: np.ndarray, indices: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (points.take(indices, axis=0) @ queries[:, :, None])[:, :, 0]
