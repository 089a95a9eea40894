"""Apply byte-pair encoding (BPE) merges in rank order, vectorized over a batch of words."""

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from cabstand.llm.arrays import distinct, counts_to_offsets, concat_ranges, find_runs

_BORDER, _MERGED_AWAY = -1, -2


class Merges(NamedTuple):
    """Array-backed BPE vocabulary. Token ``i`` is ``spellings[bounds[i]:bounds[i + 1]]``, merged from ``parts[i]``."""

    spellings: np.ndarray
    bounds: np.ndarray
    byte_tokens: np.ndarray
    parts: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray


def merges_from_ranks(ranks: Mapping[bytes, int]) -> Merges:
    """Recover each token's merge pair. Raise ``ValueError`` if a token cannot be built by merging in rank order."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    token_bytes = [b""] * (max(ranks.values()) + 1)
    merge_pairs = np.full((len(token_bytes), 2), _MERGED_AWAY, np.int32)
    for token, rank in ranks.items():
        token_bytes[rank] = token
        if len(token) > 1:
            merge_pairs[rank] = _find_last_merge(token, ranks)
    keys = _pair_keys(merge_pairs[:, 0], merge_pairs[:, 1])
    return Merges(
        spellings=np.frombuffer(b"".join(token_bytes), np.uint8),
        bounds=counts_to_offsets(np.array([len(token) for token in token_bytes])),
        byte_tokens=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        parts=merge_pairs,
        pair_keys=np.sort(keys),
        pair_ranks=np.argsort(keys).astype(np.int32),
    )


def apply_merges(
    merges: Merges, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the bytes in ``data``, split into words at ``offsets``. Return token ids and their per-word offsets.

    All words share one doubly linked list of tokens. Each merge is applied at every indexed position of its pair,
    and only the pairs immediately to the left and right of those positions are reindexed.
    """
    tokens = np.insert(merges.byte_tokens[data], offsets, _BORDER)
    positions = np.arange(len(tokens), dtype=np.int32)
    next_pos, prev_pos = positions + 1, positions - 1
    index = _PairIndex(merges)
    index.add(positions[:-1], tokens[:-1], tokens[1:])
    while index:
        rank, left = index.pop()
        left_token, right_token = merges.parts[rank]
        left = left[
            (tokens[left] == left_token) & (tokens[next_pos[left]] == right_token)
        ]
        if not len(left):
            continue
        if left_token == right_token:
            left = _drop_overlapping_pairs(distinct(left), next_pos)
        right = next_pos[left]
        successors = next_pos[right]
        tokens[left], tokens[right] = rank, _MERGED_AWAY
        next_pos[left], prev_pos[successors] = successors, left
        to_reindex = np.concatenate([prev_pos[left], left])
        index.add(to_reindex, tokens[to_reindex], tokens[next_pos[to_reindex]])
    tokens = tokens[tokens != _MERGED_AWAY]
    return tokens[tokens != _BORDER], np.flatnonzero(tokens == _BORDER) - np.arange(
        len(offsets)
    )


class _PairIndex:
    """Inverted index from the rank of each mergeable pair to the positions where it was seen."""

    def __init__(self, merges: Merges):
        self._keys = merges.pair_keys
        self._ranks = merges.pair_ranks
        self._postings: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._queue)

    def add(
        self, positions: np.ndarray, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> None:
        keys = _pair_keys(left_tokens, right_tokens)
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]
        starts, counts = find_runs(keys)
        key_indices = np.searchsorted(self._keys, keys[starts], "right") - 1
        is_mergeable = self._keys[key_indices] == keys[starts]
        ranks = self._ranks[key_indices[is_mergeable]]
        for rank, start, count in zip(
            ranks.tolist(), starts[is_mergeable].tolist(), counts[is_mergeable].tolist()
        ):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._queue, rank)
            self._postings[rank].append(positions[start : start + count])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, some of which may be stale after earlier merges."""
        rank = heapq.heappop(self._queue)
        return rank, np.concatenate(self._postings.pop(rank))


def _pair_keys(left_tokens: np.ndarray, right_tokens: np.ndarray) -> np.ndarray:
    return (left_tokens.astype(np.int64) << 32) + right_tokens


def _drop_overlapping_pairs(left: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Select non-overlapping pairs from left to right within each run of identical tokens."""
    _, run_lengths = find_runs(
        np.cumsum(np.append(True, next_pos[left[:-1]] != left[1:]))
    )
    return left[concat_ranges(0, run_lengths) % 2 == 0]


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    pieces = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(pieces) > 2:
        rank, pos = min(
            (ranks.get(pieces[pos] + pieces[pos + 1], token_rank), pos)
            for pos in range(len(pieces) - 1)
        )
        if rank >= token_rank:
            raise ValueError(f"Token {token!r} is not the merge of two earlier tokens")
        pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
    return ranks[pieces[0]], ranks[pieces[1]]
