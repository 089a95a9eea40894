import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm import alignment, buckets
from cabstand.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from cabstand.llm.order_minhash import (
    label_occurrences,
    compute_order_sketches,
    hash_word_kmers,
)
from cabstand.session import temporary_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    reference_connected_components,
    random_words,
    table,
    text,
    with_conflicting_columns,
    split_words,
)


def edit_distance(left: list, right: list) -> int:
    costs = insertion_costs = np.arange(len(right) + 1)
    right = np.array(right)
    for item in left:
        delete_or_substitute = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (right != item))
        )
        costs = (
            np.minimum.accumulate(delete_or_substitute - insertion_costs)
            + insertion_costs
        )
    return int(costs[-1])


def apply_random_edits(words: list, num_edits: int, seed: object) -> list:
    rng, words = random.Random(str(seed)), list(words)
    for new_word in random_words(seed, num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(3)] = [new_word] * rng.randrange(3)
    return words


def is_similar(left: list[str], right: list[str]) -> bool:
    left, right = (
        [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]
        for words in (left, right)
    )
    return bool(set(left) & set(right)) and 5 * edit_distance(left, right) <= max(
        len(left), len(right)
    )


def signature_similarity(*texts: str) -> float:
    kmers, offsets = hash_word_kmers(pa.array(texts), 5)
    left, right = compute_order_sketches(
        label_occurrences(kmers, offsets), offsets, 2000, 3
    )
    return (left == right).mean()


def test_banded_alignment_is_exact_at_edit_distance_threshold(monkeypatch):
    monkeypatch.setattr(alignment, "_STRIP", 7)
    monkeypatch.setattr(alignment, "_FIRST_REACH", 1)
    for seed in range(400):
        left = random_words(seed, seed % 90, vocabulary=2 + seed % 9)
        right = apply_random_edits(left[seed % 7 :] + left[: seed % 5], seed % 12, seed)
        distance = edit_distance(*(list(map(hash, words)) for words in (left, right)))
        assert alignment.is_within_edit_distance(left, right, distance)
        assert not alignment.is_within_edit_distance(left, right, distance - 1)


def test_sketches_are_sensitive_to_kmer_order_and_repetition():
    blocks = [random_words(seed, 300) for seed in range(6)]
    assert signature_similarity(text(*blocks), text(*blocks).replace(" ", "\n")) == 1
    assert signature_similarity(text(*blocks), text(*blocks[:5])) == pytest.approx(
        (5 / 6) ** 3, abs=0.05
    )
    assert signature_similarity(text(*blocks), text(*reversed(blocks))) < 0.06
    assert signature_similarity(text(blocks[0] * 2), text(blocks[0] * 8)) < 0.04


@pytest.mark.parametrize("tile_kmers", [300, buckets.TILE_KMERS])
def test_clusters_match_brute_force_pairwise_alignment(spark, monkeypatch, tile_kmers):
    monkeypatch.setattr(buckets, "TILE_KMERS", tile_kmers)
    texts = [
        apply_random_edits(random_words(seed, 150), num_edits, (seed, num_edits))
        for seed in range(4)
        for num_edits in range(14)
    ]
    texts += [
        random_words("shared passage", 150) + random_words(("own", i), 6 * i)
        for i in range(25)
    ]
    chain = random_words("chain", 600)
    texts += [chain[start : start + 200] for start in range(0, 400, 15)]
    texts += [
        texts[0][75:] + texts[0][:75],
        texts[20],
        random_words("edge", 104),
        random_words("edge", 84),
        random_words("edge", 66),
    ]
    random.Random(0).shuffle(texts)
    edges = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if is_similar(texts[i], texts[j])
    ]
    labels = reference_connected_components(len(texts), edges)
    expected = [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert 10 < len(set(labels)) < len(texts) - 50
    assert_same_rows(
        find_near_duplicate_clusters(table(spark, enumerate(map(text, texts)))),
        expected,
    )


def test_large_clusters_and_shared_passages_require_few_comparisons(spark, monkeypatch):
    monkeypatch.setattr(buckets, "TILE_KMERS", 2000)
    base = random_words("base", 200)
    comparison_counts = []
    original_verify = buckets._verified
    near_duplicates = [
        text(base[: i % 200], [f"new{i}"], base[i % 200 :]) for i in range(500)
    ]
    shared_prefix_texts = [text(base, random_words(seed, 90)) for seed in range(500)]

    def count_and_verify(tiles, *args):
        comparison_counts.extend(
            len(tile.lefts) * len(tile.rights) for tile in tiles.collect()
        )
        return original_verify(tiles, *args)

    monkeypatch.setattr(buckets, "_verified", count_and_verify)
    clusters = find_near_duplicate_clusters(
        table(spark, enumerate(shared_prefix_texts + near_duplicates))
    ).select("doc_id", "class_id")
    assert_same_rows(clusters, [(doc_id, min(doc_id, 500)) for doc_id in range(1000)])
    assert sum(comparison_counts) < 3000


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    long_near_duplicate = text(
        apply_random_edits(split_words(EDGE_CASE_DOCUMENTS[-1][1]), 300, "long")
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, long_near_duplicate),
        (8, text(random_words("no id", 60), ["more"])),
        (9, "a b"),
        (10, "a  b"),
        (11, "b a"),
    ]
    documents = with_conflicting_columns(table(spark, rows), "kept", "class_id")
    min_id = EDGE_CASE_DOCUMENTS[-1][0]
    assignments = [
        (1, 1),
        (2, 1),
        (3, 1),
        (None, 1),
        (4, 4),
        (5, 5),
        (5, 5),
        (6, 6),
        (6, 6),
        (None, 8),
        (8, 8),
        (9, 9),
    ]
    expected = [*assignments, (10, 9), (11, 11), (min_id, min_id), (7, min_id)]
    assert_same_rows(
        find_near_duplicate_clusters(documents).select("doc_id", "class_id"), expected
    )

    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_conflicting_columns_preserved(deduplicated := deduplicated.collect())
    assert sorted(row.doc_id for row in deduplicated) == [
        min_id,
        1,
        4,
        5,
        6,
        6,
        8,
        9,
        11,
    ]


def test_duplicate_rows_are_pruned_before_single_text_shuffle(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated = drop_near_duplicates(
            table(spark, [(1, "one row", str(i)) for i in range(100)])
        )
        plan = deduplicated._jdf.queryExecution().executedPlan().toString()
        assert (
            plan.count("Exchange hashpartitioning") == 2
            and plan.count("WindowGroupLimit") == 2
        )
        assert deduplicated.count() == 1


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(table(spark, [])).collect() == []
