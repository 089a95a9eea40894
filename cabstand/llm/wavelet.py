"""Succinct data structures with vectorized queries."""

import numpy as np

from cabstand.llm.arrays import counts_to_offsets, find_runs

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector:
    """A packed bit vector supporting rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._ones_before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A wavelet tree that compresses a sequence to roughly its zero-order entropy.

    The tree is shaped by a Shannon code, so frequent symbols have leaves near the root. Nodes on the same level
    share a bit vector. ``counts`` holds the frequency of each symbol in the alphabet.
    """

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        code_lengths = np.ceil(
            np.log2(max(len(symbols), 1) / np.maximum(counts, 1))
        ).clip(1)
        self._lengths = np.where(counts > 0, code_lengths, 0).astype(np.int8)
        self._height = int(self._lengths.max(initial=0))
        order = np.argsort(self._lengths, kind="stable")[
            np.count_nonzero(counts == 0) :
        ]
        self._codes = np.zeros(len(counts), np.int32)
        self._codes[order] = counts_to_offsets(
            1 << (self._height - self._lengths[order].astype(np.int64))
        )[:-1]

        self._levels = []
        codes = self._codes[symbols]
        for level in range(self._height):
            shift = self._height - level
            # Shorter codes are numerically smaller, so one comparison drops all codes that have reached a leaf.
            min_code = self._codes[self._lengths > level].min()
            codes = codes.compress(codes >= min_code)
            branch_bits = (codes >> (shift - 1) & 1).astype(bool)
            bit_vector = RankBitVector(branch_bits)
            nodes = (codes >> shift) - (min_code >> shift)
            run_starts, _ = find_runs(nodes)
            node_starts = np.zeros(nodes.max() + 1, np.int32)
            node_starts[nodes[run_starts]] = run_starts
            self._levels.append(
                (
                    bit_vector,
                    min_code >> shift,
                    node_starts,
                    bit_vector.rank(node_starts),
                )
            )
            codes = np.concatenate(
                [codes.compress(~branch_bits), codes.compress(branch_bits)]
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each of ``positions[:, i]``."""
        code_lengths = self._lengths[symbols]
        order = np.argsort(-code_lengths, kind="stable")
        codes = self._codes[symbols[order]]
        ranks = (positions * (code_lengths > 0)).take(order, axis=1)
        active_counts = len(symbols) - np.cumsum(np.bincount(code_lengths))[:-1]
        for level, (
            n_active,
            (bit_vector, first_node, node_starts, ones_before),
        ) in enumerate(zip(active_counts, self._levels)):
            prefixes = codes[:n_active] >> (self._height - level - 1)
            active_ranks = ranks[:, :n_active]
            nodes = (prefixes >> 1) - first_node
            ones = bit_vector.rank(
                node_starts.take(nodes) + active_ranks
            ) - ones_before.take(nodes)
            active_ranks[:] = np.where(prefixes & 1, ones, active_ranks - ones)
        result = np.empty_like(ranks)
        result[:, order] = ranks
        return result


class RangeMinTree:
    """A tree of block minima for next-smaller-value queries over non-negative integers."""

    _BLOCK = 16

    def __init__(self, values: np.ndarray):
        values = values.astype(np.min_scalar_type(-int(values.max(initial=0)) - 2))
        padding = np.full(self._BLOCK - len(values) % self._BLOCK, -1, values.dtype)
        self._blocks = np.concatenate([values, padding]).reshape(-1, self._BLOCK)
        self._above = (
            RangeMinTree(self._blocks[:-1].min(axis=1))
            if len(self._blocks) > 1
            else None
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._blocks.take(positions)

    def next_below(self, positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the first index at or after each position with a value below its bound, or the length if none."""
        result = positions.copy()
        unresolved = np.flatnonzero(self[positions] >= bounds)
        if len(unresolved):
            block_idx, offset = np.divmod(positions[unresolved], self._BLOCK)
            bounds = bounds[unresolved, None].astype(self._blocks.dtype)
            is_below = (self._blocks[block_idx] < bounds) & (
                np.arange(self._BLOCK) > offset[:, None]
            )
            not_in_block = ~is_below.any(axis=1)
            if not_in_block.any():
                block_idx[not_in_block] = self._above.next_below(
                    block_idx[not_in_block] + 1, bounds[not_in_block, 0]
                )
                is_below[not_in_block] = (
                    self._blocks[block_idx[not_in_block]] < bounds[not_in_block]
                )
            result[unresolved] = block_idx * self._BLOCK + is_below.argmax(axis=1)
        return result
