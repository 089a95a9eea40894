"""Vocabulary and spam classification jobs for SMS messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.models.spam import SpamClassifier
from cabstand.operators.requests import parse_text_requests
from cabstand.operators.splits import hash_split, filter_test_rows, train_rows
from cabstand.operators.vocabulary import VOCABULARY_SIZE, build_vocabulary
from cabstand.schemas import SCORING_REQUESTS, SMS_MESSAGES
from cabstand.sinks.reports import write_report
from cabstand.sinks.results import write_result
from cabstand.sources.tables import read_parquet


def save_vocabulary(
    spark: SparkSession, messages: str, output: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build the vocabulary of all messages, save it as ``vocabulary`` in ``output``, and return it."""
    vocabulary_df = build_vocabulary(
        read_parquet(spark, messages, SMS_MESSAGES), size=size
    )
    return write_result(vocabulary_df, output, "vocabulary")


def train_spam_classifier(spark: SparkSession, messages: str, output: str) -> DataFrame:
    """Train the classifier on 70% of the labelled messages, save it, and return its test set predictions.

    Writes ``model``, ``predictions`` and an accuracy report under ``output``.
    """
    labelled_df = (
        read_parquet(spark, messages, SMS_MESSAGES)
        .filter(F.isnotnull("sms") & F.col("spam").isin(0, 1))
        .withColumn("split", hash_split(F.col("message_id")))
    )
    SpamClassifier.fit(train_rows(labelled_df)).save(f"{output}/model")
    classifier = SpamClassifier.load(spark, f"{output}/model")
    scored_df = classifier.transform(
        filter_test_rows(labelled_df).select(SMS_MESSAGES.names)
    )
    predictions_df = write_result(scored_df, output, "predictions")
    accuracy = predictions_df.agg(
        F.avg((F.col("predicted") == F.col("spam")).cast("double"))
    ).first()[0]
    write_report(spark, output, "accuracy", accuracy)
    return predictions_df


def classify_requests(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Classify the texts in logged requests with a saved model, and return one prediction per text.

    Predictions are saved as ``verdicts`` in ``output``, each with the text's ``position`` in its request.
    """
    requests_df = parse_text_requests(read_parquet(spark, requests, SCORING_REQUESTS))
    texts_df = requests_df.select(
        "request_id", F.posexplode("texts").alias("position", "sms")
    )
    return write_result(
        SpamClassifier.load(spark, model).transform(texts_df), output, "verdicts"
    )
