"""Tests for vocabulary building, sequence encoding and the spam classifier, using synthetic messages."""

import json

import pytest

from cabstand.jobs.messages import train_spam_classifier
from cabstand.models.spam import SpamClassifier
from cabstand.operators.vocabulary import (
    build_vocabulary,
    encode_token_sequences,
    collect_vocabulary_tokens,
    encode_word_sequences,
)
from cabstand.schemas import SMS_MESSAGES
from cabstand.session import create_small_dataframe
from cabstand.sources.tables import get_table_path
from tests.comparison import assert_same_rows


@pytest.fixture
def inbox(spark):
    def build_messages_df(*texts, spam=()):
        rows = (
            {"message_id": key, "sms": text, "spam": int(key in spam)}
            for key, text in enumerate(texts)
        )
        return create_small_dataframe(spark, rows, SMS_MESSAGES)

    return build_messages_df


def test_vocabulary_is_selected_by_frequency_and_indexed_alphabetically(inbox):
    assert collect_vocabulary_tokens(
        build_vocabulary(inbox("zz ZZ éé bb aa x x x"), size=3)
    ) == ["aa", "bb", "zz"]


def test_word_lookup_is_case_sensitive_and_token_lookup_is_lowercased(inbox):
    messages_df = inbox("bb BB aa zz")
    assert encode_word_sequences(
        messages_df, ["aa", "bb"], length=5
    ).first().token_ids == [1, 0, 0, 0, 0]
    assert encode_token_sequences(
        messages_df, ["aa", "bb"], length=5
    ).first().token_ids == [2, 2, 1, 0, 0]
    assert tuple(encode_token_sequences(messages_df, ["aa", "bb"], length=2).first())[
        1:
    ] == ([2, 2], 4)


def test_full_message_probabilities_follow_bayes_rule_before_and_after_reload(
    spark, tmp_path, inbox
):
    classifier = SpamClassifier.fit(inbox("win win", "hi", "hi win", spam=[0]))
    classifier.save(str(tmp_path))
    messages_df = inbox("Win!", "unknown " * 500 + "win", "")
    prior_odds = 2 / 3
    likelihood_ratio = (3 / 4) / (2 / 5)
    posterior_odds = [
        prior_odds * likelihood_ratio,
        prior_odds * likelihood_ratio,
        prior_odds,
    ]
    expected = [
        (key, 0, odds / (1 + odds), int(odds > 1))
        for key, odds in enumerate(posterior_odds)
    ]
    assert_same_rows(classifier.transform(messages_df), expected)
    assert_same_rows(
        SpamClassifier.load(spark, str(tmp_path)).transform(messages_df), expected
    )


def test_classifier_beats_majority_class_baseline_on_test_set(
    spark, tmp_path, medium_tables
):
    predictions = train_spam_classifier(
        spark, get_table_path(medium_tables, "sms_messages"), str(tmp_path)
    ).toPandas()
    accuracy = (predictions.predicted == predictions.spam).mean()
    assert accuracy >= max(0.8, (predictions.spam == 0).mean() + 0.05)
    report = json.loads((tmp_path / "evaluation.json").read_text())
    assert report["classification_metrics"]["accuracy"]["value"] == pytest.approx(
        accuracy
    )
