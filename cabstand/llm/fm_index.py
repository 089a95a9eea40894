"""An FM-index over passages, with matching statistics computed by backward search (Ohlebusch et al., 2010)."""

import numpy as np

from cabstand.llm.arrays import changes, counts_to_offsets
from cabstand.llm.wavelet import RangeMinTree, WaveletTree


class FmIndex:
    """Index of the passages in ``symbols``, delimited by ``offsets`` and each tagged with an integer from ``owners``.

    Symbols must be less than ``alphabet``. The text and suffix array are not stored. The index holds only the
    Burrows-Wheeler transform in a wavelet tree, the owner of each sorted suffix and the longest common prefix
    (LCP) array.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        alphabet: int,
    ):
        # Append a unique terminator to each passage so that matches cannot cross passage boundaries.
        text = np.insert(
            symbols.astype(np.int64), offsets[1:], alphabet + np.arange(len(owners))
        )
        suffix_array, lcp = _build_suffix_array(text)
        bwt = np.minimum(text[suffix_array - 1], alphabet)
        counts = np.bincount(bwt, minlength=alphabet + 1)
        self._size = len(text)
        self._first_rows = counts_to_offsets(counts)
        self._transform = WaveletTree(bwt, counts)
        self._shared = RangeMinTree(lcp)
        self._shared_reversed = RangeMinTree(lcp[::-1])
        self._owner_ids, owner_ranks = np.unique(owners, return_inverse=True)
        self._owners = RangeMinTree(
            np.repeat(owner_ranks, np.diff(offsets) + 1)[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, max_owners: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position.

        Query ``i`` only matches passages whose owner is at most ``max_owners[i]``. All queries are scanned backwards
        in lockstep. If a match cannot be extended with the preceding symbol, it is shortened and the symbol is retried.
        """
        statistics = np.zeros(len(symbols), np.int32)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        owner_bounds = np.searchsorted(self._owner_ids, max_owners, "right")
        intervals = np.repeat([[0], [self._size]], len(positions), axis=1)
        lengths = np.zeros(len(positions), np.int64)
        while len(active := np.flatnonzero(positions >= starts)):
            positions, starts, owner_bounds, lengths, intervals = (
                state.take(active, -1)
                for state in (positions, starts, owner_bounds, lengths, intervals)
            )
            next_intervals = self._first_rows[
                symbols[positions]
            ] + self._transform.rank(symbols[positions], intervals)
            can_extend = next_intervals[0] < next_intervals[1]
            can_extend[can_extend] = (
                self._owners.next_below(
                    next_intervals[0][can_extend], owner_bounds[can_extend]
                )
                < next_intervals[1][can_extend]
            )
            intervals, lengths = (
                np.where(can_extend, next_intervals, intervals),
                lengths + can_extend,
            )
            needs_retry = ~can_extend & (lengths > 0)
            intervals[:, needs_retry], lengths[needs_retry] = self._parent(
                intervals[:, needs_retry]
            )
            statistics[positions] = lengths
            positions -= ~needs_retry
        return statistics

    def _parent(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and length, for its longest prefix shared by more suffixes."""
        lengths = self._shared[intervals].max(axis=0)
        lcp_bounds = np.maximum(lengths, 1)
        low = self._size - self._shared_reversed.next_below(
            self._size - intervals[0], lcp_bounds
        )
        high = self._shared.next_below(intervals[1], lcp_bounds)
        return np.where(lengths > 0, [low, high], [[0], [self._size]]), lengths


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP array padded with a zero at each end.

    ``text`` must end with a unique symbol.
    """
    suffix_array = np.arange(len(text))
    ranks = np.zeros(len(text), np.int32)
    tied = np.arange(len(text))
    keys = text
    rank_history = []
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[order]]
        is_group_start = changes(keys[order])
        ranks = ranks.copy()
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = (
            ranks[suffix_array[tied]].astype(np.int64) << 32
            | ranks[suffix_array[tied] + (1 << len(rank_history))]
        )
        rank_history.append(ranks)

    lcp = np.zeros(len(text) + 1, np.int64)
    lcp_view = lcp[1:-1]
    for level, ranks in reversed(list(enumerate(rank_history[:-1]))):
        lcp_view += (
            ranks[suffix_array[:-1] + lcp_view] == ranks[suffix_array[1:] + lcp_view]
        ) * (1 << level)
    return suffix_array, lcp
