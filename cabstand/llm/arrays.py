"""NumPy utilities for ragged arrays and 64-bit hashes."""

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer, so every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total item count."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand group sizes into one group id per item."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sum_by_group(
    group_ids: np.ndarray, num_groups: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Sum the integer ``weights`` for each of ``num_groups`` groups, or count items if no weights are given."""
    return np.bincount(group_ids, weights, num_groups).astype(np.int64)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of keys that occur more than once, and the number of earlier occurrences of each."""
    order = np.argsort(keys)
    _, counts = find_runs(keys[order])
    indices = np.sort(order[np.repeat(counts > 1, counts)])
    occurrence_ranks = np.empty(len(indices), np.int64)
    occurrence_ranks[np.argsort(keys[indices], kind="stable")] = concat_ranges(
        0, counts[counts > 1]
    )
    return indices, occurrence_ranks


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals, and return the result in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes, with constant-time hashing of any window."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes) + 1, np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64)))
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]
