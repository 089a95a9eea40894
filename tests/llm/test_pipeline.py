import hashlib
import html
import re

import pytest

import corpus_pipeline
from cabstand.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    random_words,
    table,
    text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_substrings import brute_force_dedup

INPUT_SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def sha256(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    first = random_words(1, 200)
    second = random_words(2, 100)
    third = random_words(3, 60)
    rows = [
        (1, text(first), "a"),
        (2, text(first[:100], ["changed"], first[101:]), "a"),
        (3, text(second, first[20:90]), "a"),
        (4, text(first[:55]), "a"),
        (5, text(third), "b"),
        (6, text(third[:10] * 9), "b"),
        (7, "too short", "c"),
    ]
    table(spark, rows, INPUT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)),
        queries.load_standard_tokenizer(spark),
    ).collect()
    # Of the 360 remaining words, "b" is allocated 240 but capped at 3 epochs of 60; "a" supplies 180 of its 300.
    assert sorted(row.doc_id for row in result) in (
        [1, 5, 5, 5],
        [3, 5, 5, 5],
        [1, 3, 5, 5, 5],
    )
    for row in result:
        assert (
            row.round_trips
            and split_words(row.decoded.decode())
            == {1: first, 3: second, 5: third}[row.doc_id]
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    documents = with_conflicting_columns(
        table(spark, EDGE_CASE_DOCUMENTS, INPUT_SCHEMA), "kept", "n_words", "class_id"
    )
    result = stage(spark, documents, "")
    assert result.dtypes == documents.dtypes or stage is corpus_pipeline.STAGES[-1][1]
    assert_conflicting_columns_preserved(rows := result.collect())
    expected_counts = {
        "quality_rules": 6,
        "near_dedup": 7,
        "substring_dedup": 7,
        "bpe_encoding": len(EDGE_CASE_DOCUMENTS),
    }
    assert (
        len(rows) == expected_counts[name]
        if name in expected_counts
        else sum(row.doc_id == 5 for row in rows) == 6
    )
    assert stage(spark, table(spark, [], INPUT_SCHEMA), "").collect() == []


def test_sample_document_digests_match_reference(spark, medium_tables):
    rows = (
        queries.read_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: sha256(text(words))
        for (doc_id, _), words in brute_force_dedup(rows, 50).items()
    }
    assert {
        row.doc_id: row.kept_sha256
        for row in queries.passage_removal(spark, medium_tables).collect()
    } == expected
    decoded_digests = {
        row.doc_id: row.decoded_sha256
        for row in queries.token_digests(spark, medium_tables).collect()
    }
    assert decoded_digests == {doc_id: sha256(content) for doc_id, content in rows}


def test_extracts_article_blocks_from_sample_pages(spark, medium_tables):
    pages = dict(
        queries.read_table(spark, medium_tables, "pages")
        .select("page_id", "html")
        .collect()
    )
    for row in queries.page_texts(spark, medium_tables).collect():
        blocks = re.split(
            "<[^>]*>",
            re.search("<article>(.*)</article>", pages.pop(row.page_id), re.DOTALL)[1],
        )
        assert row.text.split("\n") == [
            text(html.unescape(block).split()) for block in blocks if block.strip()
        ]
        assert row.n_chars == len(row.text)
    assert not pages
