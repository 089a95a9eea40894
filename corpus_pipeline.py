"""Convert raw documents to training tokens: quality filtering, near and substring deduplication, mixing and BPE."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm import bpe
from cabstand.llm.mixing import mix_sources
from cabstand.llm.near_duplicates import drop_near_duplicates
from cabstand.llm.queries import STANDARD_MIXTURE, read_table, load_standard_tokenizer
from cabstand.llm.repetition import drop_repetitive
from cabstand.llm.scratch import keep, scratch
from cabstand.llm.substrings import remove_repeated_passages
from cabstand.llm.words import WORD_PATTERN
from cabstand.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too repetitive or too short, including null and empty texts. Columns are unchanged."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also appear in a document with a lower id, and recompute ``n_chars``.

    Documents left with no words are dropped, including null and empty texts. Other columns are unchanged.
    """
    deduped_df = remove_repeated_passages(docs, report=False)
    return deduped_df.filter(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows so each source, including null, meets its target share. Copies keep their id."""
    return mix_sources(docs, STANDARD_MIXTURE)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens.

    ``round_trips`` flags whether the ids decode to the original text. Existing columns with these names are
    overwritten, and any ``decoded`` column is dropped.
    """
    encoded_df = bpe.encode(docs, load_standard_tokenizer(spark), round_trip=True)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark) as materialise:
        for _, stage in STAGES[:-1]:
            docs = materialise(stage(spark, docs, sf_dir))
        return keep(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
