import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import substrings
from cabstand.llm.fm_index import FmIndex
from cabstand.llm.substrings import remove_repeated_passages
from cabstand.llm.wavelet import RangeMinTree, WaveletTree
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    random_words,
    table,
    text,
    with_conflicting_columns,
    split_words,
)

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
passages = st.lists(
    st.tuples(st.integers(-2, 2), st.text("abc", max_size=40)), max_size=8
)


def flatten_passages(
    owner_passages: list[tuple[int, str]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    symbols = np.array(
        ["abc".index(char) for _, passage in owner_passages for char in passage],
        np.int64,
    )
    offsets = np.cumsum([0, *(len(passage) for _, passage in owner_passages)])
    return symbols, offsets, np.array([owner for owner, _ in owner_passages], np.int64)


def brute_force_dedup(rows: list[tuple], window: int) -> dict[tuple, list[str]]:
    ngrams_by_doc = {}
    for doc_id, content, *_ in rows:
        words = split_words(content if doc_id is not None else None)
        ngrams_by_doc[doc_id, content] = [
            text(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
    min_doc_ids = {}
    for (doc_id, _), ngrams in ngrams_by_doc.items():
        min_doc_ids |= {
            ngram: min(doc_id, min_doc_ids.get(ngram, doc_id)) for ngram in ngrams
        }
    retained_words = {}
    for (doc_id, content), ngrams in ngrams_by_doc.items():
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id
            for offset in range(window)
        }
        retained_words[doc_id, content] = [
            word
            for i, word in enumerate(split_words(content))
            if i not in removed_positions
        ]
    return retained_words


def assert_equals_brute_force(
    spark, rows: list[tuple], window: int, **options: int
) -> None:
    documents_df = table(spark, rows).selectExpr("*", "text AS original")
    result = remove_repeated_passages(documents_df, window, **options).collect()
    expected = brute_force_dedup(rows, window)
    assert len(result) == len(rows) and any(row.n_removed for row in result)
    for row in result:
        assert split_words(row.text) == expected[row.doc_id, row.original]
        assert (
            row.n_words
            == len(split_words(row.original))
            == row.n_removed + len(split_words(row.text))
        )
        assert row.n_removed == sum(span.end - span.start for span in row.removed)
        assert row.n_removed or row.text == row.original


@deterministic_settings
@given(st.lists(st.one_of(st.just(0), st.integers(0, 20)), max_size=200))
def test_wavelet_ranks_match_prefix_counts(symbols):
    symbols = np.array(symbols, np.int64)
    tree = WaveletTree(symbols, np.bincount(symbols, minlength=22))
    alphabet = np.arange(22)
    positions = np.repeat(np.arange(len(symbols) + 1)[:, None], 22, axis=1)
    expected = np.cumsum(np.append(-1, symbols)[:, None] == alphabet, axis=0)
    np.testing.assert_array_equal(tree.rank(alphabet, positions), expected)


@pytest.mark.parametrize("size", [1, 15, 16, 17, 255, 256, 257, 5000])
def test_next_below_matches_linear_scan(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 128, size)
    bounds = rng.choice([0, 1, 2, 60], size)
    expected = [
        start + np.argmax(np.append(values[start:], -1) < bound)
        for start, bound in enumerate(bounds)
    ]
    np.testing.assert_array_equal(
        RangeMinTree(values).next_below(np.arange(size), bounds), expected
    )


@deterministic_settings
@given(passages, passages)
def test_matching_statistics_return_longest_match_among_allowed_owners(
    indexed_passages, queries
):
    expected = [
        sum(
            any(
                query[start:end] in passage
                for owner, passage in indexed_passages
                if owner <= max_owner
            )
            for end in range(start + 1, len(query) + 1)
        )
        for max_owner, query in queries
        for start in range(len(query))
    ]
    assert (
        FmIndex(*flatten_passages(indexed_passages), alphabet=3)
        .matching_statistics(*flatten_passages(queries))
        .tolist()
        == expected
    )


def test_dedup_matches_brute_force_on_duplicates_and_edge_cases(spark):
    passage = random_words("passage", 120)
    long_doc_words = split_words(EDGE_CASE_DOCUMENTS[-1][1])
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (10, text(passage, random_words(10, 5), passage)),
        (11, text(random_words(11, 30), passage[:49], ["|"], passage[60:110])),
        (12, "\n\t".join(passage)),
        (
            13,
            text(
                random_words(11, 30),
                passage[:49],
                ["|"],
                passage[60:110],
                long_doc_words[-50:],
            ),
        ),
        (14, text(random_words("no id", 60), random_words("repeated row", 80))),
        (15, "ha " * 400),
        (16, "ha " * 50 + "ho"),
        (16, "ha " * 50 + "ho"),
        (None, text(passage)),
    ]
    assert_equals_brute_force(spark, rows, 50)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (12, 2)])
def test_dedup_matches_brute_force_with_hot_anchors_across_shards(
    spark, window, vocabulary
):
    doc_ids = random.Random(1).sample(range(-500, 500), 100)
    rows = [
        (doc_id, text(random_words(doc_id, doc_id % 70, vocabulary)))
        for doc_id in doc_ids
    ]
    assert_equals_brute_force(spark, rows, window, shard_words=2000)


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    rows = [
        (
            doc_id,
            text(
                random_words(doc_id, 20),
                random_words("common", 60),
                random_words(-doc_id, 20),
            ),
        )
        for doc_id in range(400)
    ]
    max_shard_sizes = []
    original_map_groups = substrings.map_groups

    def spy_map_groups(segments_df, *args):
        max_shard_sizes.append(
            segments_df.groupBy("shard")
            .sum("length")
            .groupBy()
            .max("sum(length)")
            .first()[0]
        )
        return original_map_groups(segments_df, *args)

    monkeypatch.setattr(substrings, "map_groups", spy_map_groups)
    assert_equals_brute_force(spark, [*rows, (500, rows[7][1])], 50, shard_words=2000)
    assert max_shard_sizes[0] <= 2 * 2000


def test_preserves_whitespace_and_extra_columns(spark):
    documents_df = with_conflicting_columns(
        table(spark, [(1, "b c d"), (2, " a\tb c\nd  e\n\nf b c d\n")]), "n_words"
    )
    deduplicated_df = remove_repeated_passages(documents_df, 3, report=False)
    assert deduplicated_df.columns == documents_df.columns
    rows = sorted(deduplicated_df.collect())
    assert_conflicting_columns_preserved(rows)
    assert [row.text for row in rows] == ["b c d", " a\te\n\nf "]


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short")]])
def test_removes_nothing_when_input_is_shorter_than_window(spark, rows):
    assert [
        row.n_removed for row in remove_repeated_passages(table(spark, rows)).collect()
    ] == [0] * len(rows)
