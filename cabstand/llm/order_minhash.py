"""Order MinHash (Marçais et al., 2019): sketches that collide when two texts share k-mers in the same order."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cabstand.llm.arrays import (
    RollingHash,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_duplicate_keys,
)
from cabstand.llm.words import Words

_POSITION_MASK = np.uint64(0xFFFF_FFFF)


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Two texts match if the edit similarity of their ``shingle_words``-gram sequences is at least ``similarity``.
    Edit similarity is ``1 - edit_distance / max_length``. A pair at 0.8 shares at least two thirds of its k-mers,
    so 32 ``sketches`` of 3 ``sampled`` k-mers give a false negative rate of about 1 in 100,000.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 32
    sampled: int = 3

    @property
    def edit_share(self) -> float:
        """Maximum edits per k-mer, with a tolerance for floating-point error in ``similarity``."""
        return 1 - self.similarity + 1e-12


def hash_word_kmers(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``k``-word shingles and their per-text offsets. A shorter text yields one k-mer."""
    words = Words(texts)
    kmer_counts = np.maximum(words.counts - k + 1, 1)
    kmer_lengths = np.repeat(np.minimum(words.counts, k), kmer_counts)
    return mix64(
        RollingHash(words.hashes()).of(
            concat_ranges(words.offsets[:-1], kmer_counts), kmer_lengths
        )
    ), counts_to_offsets(kmer_counts)


def label_occurrences(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Make k-mers unique within each text by hashing each one with its occurrence number."""
    duplicate_indices, prior_counts = find_duplicate_keys(
        kmers + counts_to_group_ids(np.diff(offsets)).view(np.uint64)
    )
    labels = kmers.copy()
    labels[duplicate_indices] += prior_counts.view(np.uint64)
    return mix64(labels)


def compute_order_sketches(
    labels: np.ndarray, offsets: np.ndarray, num_sketches: int, sample_size: int
) -> np.ndarray:
    """Compute ``num_sketches`` Order MinHash sketches per text.

    Each sketch selects the ``sample_size`` smallest k-mers under one permutation and hashes them in text order.
    """
    # Pack each k-mer's rank into the high 32 bits and its position into the low 32, so the min also gives the argmin.
    high_bits = labels & ~_POSITION_MASK
    positions = np.arange(len(labels), dtype=np.uint64)
    multipliers = mix64(np.arange(num_sketches)) | 1
    keys = np.empty_like(labels)
    sampled_positions = np.empty(
        (len(offsets) - 1, num_sketches, sample_size), np.int64
    )
    for permutation, multiplier in enumerate(multipliers):
        np.multiply(high_bits, multiplier, out=keys)
        keys |= positions
        for sample_index in range(sample_size):
            sampled_positions[:, permutation, sample_index] = min_positions = (
                np.minimum.reduceat(keys, offsets[:-1]) & _POSITION_MASK
            )
            keys[min_positions] |= ~_POSITION_MASK
    sampled_positions.sort(axis=2)
    sketches = multipliers
    for sample_index in range(sample_size):
        sketches = mix64(sketches + labels[sampled_positions[:, :, sample_index]])
    return sketches
