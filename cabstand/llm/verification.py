"""Per-task verification of candidate pairs: prune with a k-mer bound on edit distance, then align the rest."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabstand.llm.alignment import is_within_edit_distance
from cabstand.llm.arrays import (
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
)
from cabstand.llm.batches import (
    CHUNK_BYTES,
    Columns,
    build_list_array,
    columns_to_numpy,
    rechunk,
)
from cabstand.llm.order_minhash import (
    NearDuplicateSettings,
    label_occurrences,
    hash_word_kmers,
)

# A k-mer found in more nodes than this is assumed to span multiple clusters, which caps the entries stored for it.
MAX_NODES_PER_LABEL = 8
_MULTIPLE_CLUSTERS = -1


def link_tiles(
    settings: NearDuplicateSettings, tiles: pa.RecordBatch, texts: pa.RecordBatch
) -> Columns:
    """Return edges that connect each node in a tile's ``lefts`` to all similar nodes in its ``rights``.

    Alignment is skipped for pairs that are already connected or share too few k-mers to match.
    """
    kmers, labels, offsets = _build_kmer_sequences(texts, settings)
    nodes, components = (
        column.copy() for column in columns_to_numpy(texts, "node", "component")
    )
    lengths = np.diff(offsets)
    in_left = np.zeros(len(labels), bool)
    edges = []
    checked_pairs = set()

    def get_kmers(row_idx: int) -> list[int]:
        return kmers[offsets[row_idx] : offsets[row_idx + 1]].tolist()

    for left_rows, right_rows in zip(
        *(
            _member_row_indices(tiles[side], texts["node"])
            for side in ("lefts", "rights")
        )
    ):
        right_labels = labels[concat_ranges(offsets[right_rows], lengths[right_rows])]
        starts = counts_to_offsets(lengths[right_rows])[:-1]
        for left in left_rows.tolist():
            left_labels = labels[offsets[left] : offsets[left + 1]]
            in_left[left_labels] = True
            max_lengths = np.maximum(lengths[left], lengths[right_rows])
            slack = settings.edit_share * max_lengths - (
                max_lengths
                - np.add.reduceat(in_left.take(right_labels), starts, dtype=np.int32)
            )
            in_left[left_labels] = False
            for right in right_rows[
                (slack >= 0) & (components[right_rows] != components[left])
            ].tolist():
                if (
                    components[left] != components[right]
                    and (pair := frozenset((left, right))) not in checked_pairs
                ):
                    checked_pairs.add(pair)
                    max_edits = math.floor(
                        settings.edit_share * max(lengths[left], lengths[right])
                    )
                    if is_within_edit_distance(
                        get_kmers(left), get_kmers(right), max_edits
                    ):
                        components[components == components[right]] = components[left]
                        edges.append((left, right))
    return dict(
        zip(("node", "other"), nodes[np.array(edges, np.int64).reshape(-1, 2).T])
    )


def kmer_holders(
    settings: NearDuplicateSettings, parts: int, texts: pa.RecordBatch
) -> Columns:
    """Return each node's labelled k-mers, hash-partitioned into ``parts`` partitions."""
    kmers, offsets = hash_word_kmers(texts["text"], settings.shingle_words)
    node_components = np.stack(columns_to_numpy(texts, "node", "component"))[
        :, counts_to_group_ids(np.diff(offsets))
    ]
    labels, nodes, components = _collapse_shared_labels(
        np.vstack([label_occurrences(kmers, offsets).view(np.int64), node_components])
    )
    order = np.lexsort((labels % parts, nodes))
    starts, sizes = find_runs(nodes[order], labels[order] % parts)
    return {
        "part": labels[order[starts]] % parts,
        "node": nodes[order[starts]],
        "component": components[order[starts]],
        "labels": build_list_array(counts_to_offsets(sizes), labels[order]),
    }


def count_private(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count each node's k-mers that occur in no other cluster. Requires complete ``kmer_holders`` partitions."""
    entries = np.empty((3, 0), np.int64)
    for chunk in chunks:
        node_components = np.stack(columns_to_numpy(chunk, "node", "component"))[
            :, pc.list_parent_indices(chunk["labels"]).to_numpy()
        ]
        entries = _collapse_shared_labels(
            np.hstack(
                [
                    entries,
                    np.vstack([chunk["labels"].flatten().to_numpy(), node_components]),
                ]
            )
        )
    nodes, counts = np.unique(
        entries[1][entries[1] != _MULTIPLE_CLUSTERS], return_counts=True
    )
    yield {"node": nodes, "private": counts}


def _collapse_shared_labels(entries: np.ndarray) -> np.ndarray:
    """Given rows of labels, nodes and clusters, collapse each label shared across clusters to one sentinel entry."""
    entries = entries.take(np.argsort(entries[0]), axis=1)
    starts, sizes = find_runs(entries[0])
    spans_clusters = np.minimum.reduceat(entries[2], starts) != np.maximum.reduceat(
        entries[2], starts
    )
    is_shared = spans_clusters | (sizes > MAX_NODES_PER_LABEL)
    entries[1:, starts[is_shared]] = _MULTIPLE_CLUSTERS
    return entries.take(concat_ranges(starts, np.where(is_shared, 1, sizes)), axis=1)


def _build_kmer_sequences(
    texts: pa.RecordBatch, settings: NearDuplicateSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated k-mers, their dictionary-encoded occurrence labels, and the per-text offsets."""
    chunks = [
        hash_word_kmers(chunk["text"], settings.shingle_words)
        for chunk in rechunk([texts], CHUNK_BYTES)
    ]
    labels = pc.dictionary_encode(
        np.concatenate([label_occurrences(*chunk) for chunk in chunks])
    )
    text_offsets = counts_to_offsets(
        np.concatenate([np.diff(offsets) for _, offsets in chunks])
    )
    return (
        np.concatenate([kmers for kmers, _ in chunks]),
        labels.indices.to_numpy().astype(np.intp),
        text_offsets,
    )


def _member_row_indices(members: pa.Array, nodes: pa.Array) -> list[np.ndarray]:
    row_idx = pc.index_in(members.flatten(), nodes).to_numpy()
    return np.split(row_idx, np.cumsum(pc.list_value_length(members).to_numpy())[:-1])
