"""Predefined queries over a directory of corpus tables. Each query takes ``(spark, tables_dir)``."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm import bpe
from cabstand.llm.embedding_dedup import find_embedding_duplicates
from cabstand.llm.main_text import extract_main_text
from cabstand.llm.mixing import Mixture, plan_mix
from cabstand.llm.near_duplicates import find_near_duplicate_clusters
from cabstand.llm.repetition import measure_repetition
from cabstand.llm.sharding import assign_shards, generate_shard_names
from cabstand.llm.substrings import remove_repeated_passages
from cabstand.llm.toxicity import fit_toxicity, score_toxicity
from cabstand.operators.lookups import lookup_join
from cabstand.sources.tables import get_table_path

SHARD_COUNT = 256
STANDARD_MIXTURE = Mixture(weights=(1, 2, 3), budget=1.0, max_epochs=3)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(tables_dir, name))


def load_standard_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to the local path in ``$TOKENIZER_DIR``."""
    tokenizer_dir = (
        tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    )
    return bpe.read_tokenizer(spark, f"{tokenizer_dir}/{RANK_FILE}")


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate passages and report each document's removed word count, removed spans and remaining-text digest."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(_read_document_texts(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
        "removed",
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of each document."""
    return find_near_duplicate_clusters(_read_document_texts(spark, tables_dir))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the similarity links and near-duplicate cluster of each embedding."""
    return find_embedding_duplicates(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, tables_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign a slot and shard to each document."""
    return assign_shards(
        read_table(spark, tables_dir, "documents"), generate_shard_names(SHARD_COUNT)
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the ``held_out`` third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = _read_document_texts(spark, tables_dir)
    train_labels = (
        read_table(spark, tables_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    model = fit_toxicity(
        lookup_join(documents.filter(~held_out), train_labels, ["doc_id"])
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return repetition metrics and quality filter flags for each document."""
    return measure_repetition(_read_document_texts(spark, tables_dir)).drop("text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the standard mixture."""
    return plan_mix(read_table(spark, tables_dir, "documents"), STANDARD_MIXTURE)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return bpe.encode(
        _read_document_texts(spark, tables_dir),
        load_standard_tokenizer(spark),
        packed=True,
        round_trip=True,
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_document_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")
