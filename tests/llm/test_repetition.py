from collections import Counter

import pytest

from cabstand.llm.repetition import RepetitionRules, drop_repetitive, measure_repetition
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    random_words,
    table,
    text,
    with_conflicting_columns,
    split_words,
)


def reference_repetition_metrics(content: str | None) -> dict:
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    char_count = sum(map(len, words))
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    metrics = {
        "n_words": len(words),
        "word_chars": char_count,
        "n_symbols": sum(character in "#*$%&|<>" for character in content or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
        "dup_line_share": len("".join(split_words(" ".join(duplicate_lines))))
        / max(char_count, 1),
    }
    for length in range(5, 11):
        first_positions, covered_positions = {}, set()
        for start in range(len(words) - length + 1):
            if (
                first_positions.setdefault(tuple(words[start : start + length]), start)
                < start
            ):
                covered_positions.update(range(start, start + length))
        metrics[f"dup_{length}gram_share"] = sum(
            len(words[i]) for i in covered_positions
        ) / max(char_count, 1)
    return metrics


def test_metrics_match_reference_implementation(spark):
    replacements = {
        "0": "\n",
        "wörd1": "a<b>",
        "wördwörd2": "\r\n",
        "wördwördwörd3": "éléphantesque#",
    }
    random_documents = [
        (seed, " ".join(map(replacements.get, random_words(seed, seed, vocabulary=4))))
        for seed in range(150)
    ]
    rows = measure_repetition(
        table(spark, [*EDGE_CASE_DOCUMENTS, *random_documents])
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 150
    for row in rows:
        expected = reference_repetition_metrics(row.text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_each_rule_rejects_documents_independently(spark):
    body = random_words(1, 100)
    passage = random_words(2, 45)
    documents = [
        (0, text(body)),
        (1, text(body[:49])),
        (2, text(passage, passage)),
        (3, text(passage, body, passage)),
        (
            4,
            text(body[:60])
            + "".join(f"\n{'menu' * 9}\n{word}" for word in body[60:70]),
        ),
        (5, text(body, body[:12])),
    ]
    rows = measure_repetition(table(spark, documents)).collect()
    assert [row.doc_id for row in rows if row.base_failed] == [1, 2]
    assert [row.doc_id for row in rows if row.kept] == [0, 5]
    strict_df = drop_repetitive(
        table(spark, documents), RepetitionRules(max_ngram_shares={2: 0.05})
    )
    assert [row.doc_id for row in strict_df.collect()] == [0]


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    documents_df = with_conflicting_columns(
        table(spark, EDGE_CASE_DOCUMENTS), "kept", "n_words"
    )
    filtered_df = drop_repetitive(documents_df)
    assert (
        filtered_df.columns == documents_df.columns
        and filtered_df.filter("kept = 'theirs'").count() == 6
    )
    rows = measure_repetition(documents_df).collect()
    assert_conflicting_columns_preserved(rows)
    assert sum(row.kept for row in rows) == 6


def test_empty_input_returns_no_rows(spark):
    assert measure_repetition(table(spark, [])).collect() == []
