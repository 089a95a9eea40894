"""Tests for toxicity training and scoring. The insults are synthetic nonsense words."""

import zlib

import pytest

from cabstand.llm import queries
from cabstand.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    random_words,
    table,
    text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, toxic int"
INSULTS = ["grumblesnout", "Schnäbeltröte", "呆瓜头"]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    clean_rows = [(text(random_words(seed, 40)), 0) for seed in range(200)]
    toxic_rows = [
        (text(random_words(-seed, 30), [INSULTS[seed % 3]], random_words(seed, 10)), 1)
        for seed in range(60)
    ]
    return fit_toxicity(
        table(
            spark,
            [*clean_rows, *toxic_rows, (None, 0), (INSULTS[0], None), (INSULTS[0], 7)],
            LABELLED_SCHEMA,
        )
    )


def test_detects_insults_regardless_of_position_and_case(spark, model):
    toxic_rows = [
        (100 + i, f"{text(random_words('long', 50_000))}\n{word.upper()}")
        for i, word in enumerate(INSULTS)
    ]
    split_insult_rows = [(200, "呆"), (201, "瓜头")]
    documents_df = with_conflicting_columns(
        table(spark, [*EDGE_CASE_DOCUMENTS, *toxic_rows, *split_insult_rows]),
        "score",
        "predicted",
    )
    rows = score_toxicity(documents_df, model).collect()
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 5 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [row.doc_id for row in rows if row.predicted] == [100, 101, 102]
    assert rows[0].score == rows[1].score


def test_learns_insult_from_small_training_set(spark):
    clean_rows = [(text(random_words(seed, 20)), 0) for seed in range(6)]
    toxic_rows = [
        (text(random_words(-seed, 20), INSULTS[:1]), 1) for seed in range(1, 4)
    ]
    test_df = table(
        spark,
        [
            (1, text(random_words("calm", 20))),
            (2, text(random_words("rude", 20), INSULTS[:1])),
        ],
    )
    scored_df = score_toxicity(
        test_df, fit_toxicity(table(spark, clean_rows + toxic_rows, LABELLED_SCHEMA))
    )
    assert {row.doc_id: row.predicted for row in scored_df.collect()} == {1: 0, 2: 1}


def test_model_save_load_round_trip(spark, tmp_path, model):
    model.save(spark, f"{tmp_path}/model.json")
    assert ToxicityModel.load(spark, f"{tmp_path}/model.json") == model
    assert score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("examples", "share"),
    [([], 0.5), ([("a", 0), ("b", 0)], 0.25), ([("", 1), (None, 0)], 0.5)],
)
def test_degenerate_training_set_falls_back_to_smoothed_prior(spark, examples, share):
    scored_df = score_toxicity(
        table(spark, [(1, "a"), (2, None)]),
        fit_toxicity(table(spark, examples, LABELLED_SCHEMA)),
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([share] * 2)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tmp_path, medium_tables
):
    labels = queries.read_table(spark, medium_tables, "labels").toPandas()
    scores = queries.toxicity_scores(spark, medium_tables).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    held_out = labels.merge(scores[scores.held_out])
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] <= 0.03 and positive_rate_by_label[1] >= 0.75

    labels.loc[labels.doc_id.isin(held_out.doc_id), "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    flipped_label_scores = queries.toxicity_scores(spark, str(tmp_path)).toPandas()
    assert list(flipped_label_scores.score) == pytest.approx(
        list(scores.score), abs=1e-6
    )
