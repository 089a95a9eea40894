"""Repetition quality filters based on the fraction of a document covered by duplicate n-grams and lines."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import (
    RollingHash,
    mix64,
    counts_to_offsets,
    find_duplicate_keys,
    sum_by_group,
)
from cabstand.llm.batches import Columns, unique_column_name, with_computed_columns
from cabstand.llm.words import Words

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 3

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter, based on Rae et al. (2021).

    A duplicate line also duplicates its n-grams, so the default n-gram thresholds are at least the line threshold.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_share: float = 0.2
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
    )

    def limits(self) -> dict[str, float]:
        """Return the maximum allowed value for each share column."""
        ngram_limits = {
            _ngram_column(length): limit
            for length, limit in sorted(self.max_ngram_shares.items())
        }
        return {"dup_line_share": self.max_line_share, **ngram_limits}


def measure_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics for ``text`` and quality filter flags to each row, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in trigrams that occur at least twice, including the first occurrence.
    - ``dup_line_share`` and ``dup_<n>gram_share``: the fraction of ``word_chars`` in a line or n-gram that
      occurred earlier in the text. Overlaps count once.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: ``base_failed`` is false and no share exceeds its threshold.

    Null or empty text has all-zero metrics and is not kept. Each row is evaluated independently on its full text,
    so duplicate rows and nulls in other columns have no effect. Existing columns with these names are overwritten.
    """
    fields = [f"{name} long" for name in _COUNT_COLUMNS] + [
        "base_failed boolean",
        "kept boolean",
    ]
    fields += [f"{name} double" for name in rules.limits()]
    return with_computed_columns(
        documents,
        [F.col("text")],
        partial(_compute_repetition_metrics, rules),
        ", ".join(fields),
    )


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that ``measure_repetition`` marks as ``kept``, with their columns unchanged."""
    kept_col = unique_column_name(documents, "kept")
    flagged = with_computed_columns(
        documents,
        [F.col("text")],
        lambda texts: {kept_col: _compute_repetition_metrics(rules, texts)["kept"]},
        f"{kept_col} boolean",
    )
    return flagged.filter(kept_col).drop(kept_col)


def _compute_repetition_metrics(rules: RepetitionRules, texts: pa.Array) -> Columns:
    words = Words(texts)
    char_offsets = _word_char_offsets(words)
    word_chars = np.diff(char_offsets[words.offsets])
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    n_dup_lines, line_chars = _measure_duplicate_lines(words, char_offsets)
    n_repeat_words, ngram_chars = _measure_duplicate_ngrams(
        words, char_offsets, set(rules.max_ngram_shares)
    )

    shares = {
        name: char_counts / np.maximum(word_chars, 1)
        for name, char_counts in (line_chars | ngram_chars).items()
    }
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_word_percent * words.counts
    base_failed = (words.counts < rules.min_words) | too_repetitive
    return shares | {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_symbol[words.data]), words.text_starts)
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & np.all(
            [shares[name] <= limit for name, limit in rules.limits().items()], axis=0
        ),
    }


def _word_char_offsets(words: Words) -> np.ndarray:
    """Return prefix sums of word lengths in code points, counted by excluding UTF-8 continuation bytes."""
    continuation_positions = np.flatnonzero(words.data >> 6 == 0b10)
    continuation_counts = sum_by_group(
        np.searchsorted(words.ends, continuation_positions, "right"), len(words.ends)
    )
    return counts_to_offsets(words.ends - words.starts - continuation_counts)


def _measure_duplicate_lines(
    words: Words, char_offsets: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    char_counts = np.diff(char_offsets[np.searchsorted(words.starts, line_offsets)])
    nonblank_lines = np.flatnonzero(char_counts)
    text_ids = (
        np.searchsorted(words.text_starts, line_offsets[nonblank_lines], "right") - 1
    )
    duplicate_indices, prior_counts = find_duplicate_keys(
        words.hash_spans(line_offsets[nonblank_lines], line_offsets[nonblank_lines + 1])
        + mix64(text_ids)
    )
    repeat_indices = duplicate_indices[prior_counts > 0]
    num_texts = len(words.counts)
    return sum_by_group(text_ids[repeat_indices], num_texts), {
        "dup_line_share": sum_by_group(
            text_ids[repeat_indices],
            num_texts,
            char_counts[nonblank_lines[repeat_indices]],
        )
    }


def _measure_duplicate_ngrams(
    words: Words, char_offsets: np.ndarray, lengths: set[int]
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Count the words in duplicate trigrams and the characters in repeated n-grams for each text.

    An n-gram can only repeat if its prefix does, so each length checks only the duplicates from the previous length.
    """
    rolling_hash = RollingHash(words.hashes())
    num_texts = len(words.counts)
    text_salts = mix64(np.arange(num_texts))
    lengths = sorted(lengths | {BASE_WINDOW})
    starts, text_ids = words.windows(lengths[0])
    covered_words, covered_chars = {}, {}
    for length in lengths:
        in_bounds = starts + length <= words.offsets[text_ids + 1]
        starts = starts[in_bounds]
        text_ids = text_ids[in_bounds]
        duplicate_indices, prior_counts = find_duplicate_keys(
            rolling_hash.of(starts, length) + text_salts[text_ids]
        )
        starts = starts[duplicate_indices]
        text_ids = text_ids[duplicate_indices]
        covered_words[length] = sum_by_group(
            text_ids, num_texts, _ends_without_overlap(starts, length) - starts
        )
        repeat_starts = starts[prior_counts > 0]
        char_counts = (
            char_offsets[_ends_without_overlap(repeat_starts, length)]
            - char_offsets[repeat_starts]
        )
        covered_chars[_ngram_column(length)] = sum_by_group(
            text_ids[prior_counts > 0], num_texts, char_counts
        )
    return covered_words[BASE_WINDOW], covered_chars


def _ends_without_overlap(starts: np.ndarray, length: int) -> np.ndarray:
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _ngram_column(length: int) -> str:
    return f"dup_{length}gram_share"
