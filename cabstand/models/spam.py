"""A naive Bayes spam classifier over the most frequent tokens.

It is fitted by the same aggregation that builds its vocabulary, so training is one pass over the messages.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.text import tokenize
from cabstand.operators.lookups import lookup_join
from cabstand.operators.vocabulary import VOCABULARY_SIZE, build_vocabulary
from cabstand.schemas import DOUBLE, VOCABULARY, build_schema
from cabstand.sources.tables import read_parquet
from cabstand.storage import Storage

WEIGHTED_VOCABULARY_SCHEMA = build_schema(VOCABULARY, weight=DOUBLE)

# Weights are quantised to multiples of a power of two so that sums are exact in any order and identical
# texts get identical probabilities.
WEIGHT_STEP = 2.0**-32


@dataclass(frozen=True)
class SpamClassifier:
    """Models spam log odds as ``prior`` plus the ``weight`` of every in-vocabulary token in the full message."""

    vocabulary: DataFrame
    prior: float

    @classmethod
    def fit(
        cls, messages: DataFrame, vocab_size: int = VOCABULARY_SIZE
    ) -> "SpamClassifier":
        """Fit on messages with a 0/1 ``spam`` label, applying Laplace (add-one) smoothing to all counts."""
        counts_df = build_vocabulary(messages, ["spam"], vocab_size)
        spam_count = F.col("spam") + 1
        ham_count = F.col("occurrences") - F.col("spam") + 1
        global_window = Window.partitionBy()
        spam_prob, ham_prob = (
            count / F.sum(count).over(global_window)
            for count in (spam_count, ham_count)
        )
        weight = F.rint(F.log(spam_prob / ham_prob) / WEIGHT_STEP) * WEIGHT_STEP
        vocabulary_df = counts_df.select(*VOCABULARY.names, weight.alias("weight"))
        spam_total, ham_total = messages.agg(
            F.count_if(F.col("spam") == 1), F.count_if(F.col("spam") == 0)
        ).first()
        return cls(vocabulary_df, math.log((spam_total + 1) / (ham_total + 1)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SpamClassifier":
        prior = Storage(spark).read_json(f"{model_dir}/classifier.json")["prior"]
        return cls(
            read_parquet(spark, f"{model_dir}/vocabulary", WEIGHTED_VOCABULARY_SCHEMA),
            prior,
        )

    def save(self, model_dir: str) -> None:
        self.vocabulary.write.mode("overwrite").parquet(f"{model_dir}/vocabulary")
        Storage(self.vocabulary.sparkSession).write_json(
            f"{model_dir}/classifier.json", {"prior": self.prior}
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        """Replace the ``sms`` column with the spam ``probability`` and ``predicted`` label."""
        group_cols = [name for name in messages.columns if name != "sms"]
        tokens_df = messages.select(
            *group_cols, F.explode_outer(tokenize(F.col("sms"))).alias("token")
        )
        log_odds = F.coalesce(F.sum("weight"), F.lit(0.0)) + self.prior
        return (
            lookup_join(
                tokens_df, self.vocabulary.select("token", "weight"), ["token"], "left"
            )
            .groupBy(*group_cols)
            .agg((1 / (1 + F.exp(-log_odds))).alias("probability"))
            .withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
        )
