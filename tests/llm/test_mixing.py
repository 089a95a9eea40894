from collections import Counter, defaultdict

import pytest

from cabstand.llm.mixing import Mixture, mix_sources, plan_mix, compute_source_targets
from cabstand.session import temporary_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    random_words,
    table,
    text,
    with_conflicting_columns,
    split_words,
)

CYCLE = Mixture((1, 2, 3))
SOURCES = ["Z"] * 12 + ["a"] * 5 + ["é"] + [None] * 2
DOCUMENTS = [
    (doc_id, text(random_words(doc_id, doc_id * 7 % 41)), SOURCES[doc_id % 20])
    for doc_id in range(2000)
]


@pytest.mark.parametrize(
    ("mixture", "targets"),
    [
        # In code point order the sources get weights 1, 2, 3 and 1. The third hits its cap first, then the second.
        (CYCLE, {"Z": 320, "a": 330, "é": 30, None: 320}),
        (Mixture({"Z": 1, None: 3}, budget=0.4), {"Z": 100, "a": 0, "é": 0, None: 300}),
        (Mixture({"a": 1, "é": 1}), {"Z": 0, "a": 330, "é": 30, None: 0}),
        (Mixture({None: 1}, max_epochs=2), {"Z": 0, "a": 0, "é": 0, None: 400}),
    ],
)
def test_excess_budget_of_capped_sources_is_redistributed_by_weight(
    spark, mixture, targets
):
    sizes = table(
        spark,
        [(None, 200), ("é", 10), ("a", 110), ("Z", 680)],
        "source string, source_size long",
    )
    assert {
        row.source: row.target
        for row in compute_source_targets(sizes, mixture).collect()
    } == pytest.approx(targets)


def test_plan_meets_targets_within_one_document_regardless_of_partitioning(spark):
    plan = plan_mix(table(spark, DOCUMENTS), CYCLE).collect()
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
        assert row.size == row.doc_id * 7 % 41 and row.taken == row.copies * row.size
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 40

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            plan_mix(table(spark, DOCUMENTS[::-1]).repartition(5), CYCLE), plan
        )
    assert sorted(
        plan_mix(table(spark, DOCUMENTS), Mixture((1, 2, 3), seed=1)).collect()
    ) != sorted(plan)


def test_mix_matches_plan_for_edge_case_and_duplicate_rows(spark, capsys):
    rows = [*EDGE_CASE_DOCUMENTS, *[(7, text(random_words(7, 1000)), "c")] * 25]
    documents = with_conflicting_columns(table(spark, rows), "taken")
    plan = plan_mix(documents, CYCLE).collect()
    mixed = mix_sources(documents, CYCLE)
    mixed.explain()
    assert (
        "Python" not in capsys.readouterr().out and mixed.columns == documents.columns
    )

    mixed_rows = mixed.collect()
    assert_conflicting_columns_preserved(mixed_rows)
    assert (
        len(plan) == len(rows)
        and len({row.copies for row in plan if row.doc_id == 7}) <= 2
    )
    planned_counts = Counter(
        (row.doc_id, row.source, row.size) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter(
            (row.doc_id, row.source, len(split_words(row.text))) for row in mixed_rows
        )
        == planned_counts
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert [
        (row.target, row.taken) for row in plan_mix(table(spark, rows), CYCLE).collect()
    ] == [(0, 0)] * len(rows)
    assert mix_sources(table(spark, rows), CYCLE).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        Mixture({"a": -1})
