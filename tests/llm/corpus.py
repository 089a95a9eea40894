"""Synthetic documents and shared test helpers."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    *"key version digest node size salts copies rows stratum host wrapper lines serial vector label".split(),
    *"_fields _key _facts _salt _draw _place _copies _slot _shard _host _wrapper".split(),
    "a.b",
]


def random_words(seed: object, length: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [
        f"{'wörd' * (word_id % 4)}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=length)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def split_words(content: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", content or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions. Missing trailing values in a row become null."""
    schema = StructType.fromDDL(schema_ddl)
    return create_small_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("theirs").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS
    )


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\v\f", "a"),
    (4, "one word still\x1cone\x00 two 🙂", "b"),
    (5, text(random_words("repeated row", 80)), "b"),
    (5, text(random_words("repeated row", 80)), "b"),
    (6, text(random_words("shared id", 70)), "a"),
    (6, text(random_words("same id, other text", 70)), None),
    (None, text(random_words("no id", 60)), "b"),
    (None, None, None),
    (-(2**62), text(random_words("very long", 120_000)), "a"),
]
