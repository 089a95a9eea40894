"""Extract the main text of web pages using one inferred wrapper (page template) per host."""

import json
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.article import Evidence, extract_article_blocks, build_page_sample
from cabstand.llm.batches import (
    Columns,
    repartition_for_compute,
    map_partition_chunks,
    unique_column_name,
    with_computed_columns,
)
from cabstand.llm.html_blocks import parse_blocks
from cabstand.llm.skew import NUM_SALTS
from cabstand.llm.words import to_python_strings
from cabstand.llm.wrappers import Term, iter_terms, generalise, render_expression
from cabstand.operators.lookups import Lookup, lookup_join
from cabstand.session import checkpoint

# Larger wrappers are co-partitioned with their pages instead of copied to each row. The output is the same.
MAX_TERMS = 2_000
# Number of partially aggregated layouts a task buffers before flushing.
PENDING_LAYOUTS = 1_000

_SAMPLES = "host string, salt int, layout long, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one row of ``host``, ``wrapper`` and readable ``pattern`` per host from ``pages`` (``url``, ``html``).

    Pages with the same layout are pre-aggregated before the shuffle. Layouts are then merged in two stages, first
    by host and salt and then by host. The merge order is fixed, so the result does not depend on input partitioning.
    A wrapper covers every layout of its host, so its size is unbounded.
    """
    samples = map_partition_chunks(
        pages.select(_host().alias("host"), "html"), _sample_pages, _SAMPLES
    )
    partial_wrappers = _merge_samples(samples).select(
        "host", F.lit(0).alias("salt"), F.col("salt").alias("layout"), "wrapper"
    )
    return _merge_samples(partial_wrappers).select("host", "wrapper", "pattern")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add each page's article as ``text``, one block per line, with HTML entities decoded and whitespace collapsed.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. ``wrappers`` are
    inferred from ``pages`` if not provided. As long as they can be broadcast, only pages from hosts with a very
    large wrapper are shuffled.

    Null or empty HTML produces empty text, and malformed or very long HTML is parsed in full. Pages without a host
    are grouped as one host. Duplicate rows are preserved, and duplicated articles are not mistaken for boilerplate.
    An existing ``text`` column is overwritten.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    with_sizes = checkpoint(
        with_computed_columns(
            wrappers.select("host", "wrapper"),
            [F.col("wrapper")],
            _wrapper_sizes,
            "size long",
        )
    )
    small_wrappers = with_sizes.filter(F.col("size") <= MAX_TERMS)
    large_wrappers = with_sizes.filter(F.col("size") > MAX_TERMS)
    if large_wrappers.isEmpty():
        return _extract_with_join(pages, small_wrappers)
    host_col = unique_column_name(pages, "_host")
    large_hosts = Lookup(large_wrappers.select(F.col("host").alias(host_col)))
    keyed_pages = pages.withColumn(host_col, _host())
    pages_to_join, pages_to_repartition = (
        large_hosts.join(keyed_pages, [host_col], how).drop(host_col)
        for how in ("left_anti", "left_semi")
    )
    return _extract_with_join(pages_to_join, small_wrappers).union(
        _extract_with_repartition(pages_to_repartition, large_wrappers)
    )


def _extract_with_join(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by joining each page to its host's wrapper."""
    host_col = unique_column_name(pages, "_host")
    wrapper_col = unique_column_name(pages, "_wrapper")
    lookup = wrappers.select(
        F.col("host").alias(host_col), F.col("wrapper").alias(wrapper_col)
    )
    joined = lookup_join(
        pages.withColumn(host_col, _host()), lookup, [host_col], "left"
    )
    return with_computed_columns(
        joined, [F.col("html"), F.col(wrapper_col)], _extract_batch, "text string"
    ).drop(host_col, wrapper_col)


def _extract_with_repartition(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by repartitioning on host and salt, with one wrapper row sorted before each group's pages."""

    def extract_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        wrapper: list[Term] = []
        for chunk in chunks:
            texts = []
            for page, wrapper_json in zip(
                to_python_strings(chunk["html"]), chunk["wrapper"].to_pylist()
            ):
                if wrapper_json is None:
                    texts.append(_extract_page_text(page, wrapper))
                else:
                    wrapper = _deserialize_expression(wrapper_json)
            yield {
                "page": chunk["page"].filter(chunk["wrapper"].is_null()),
                "text": texts,
            }

    salt = F.pmod(F.xxhash64("url", "html"), F.lit(NUM_SALTS))
    salted_pages = pages.select(
        _host().alias("host"), salt.alias("salt"), F.struct("*").alias("page")
    )
    wrapper_rows = (
        salted_pages.select("host", "salt")
        .distinct()
        .join(wrappers.select("host", "wrapper"), "host")
    )
    sorted_rows = (
        repartition_for_compute(
            salted_pages.unionByName(wrapper_rows, allowMissingColumns=True),
            "host",
            "salt",
        )
        .sortWithinPartitions("host", "salt", F.isnull("wrapper"))
        .select("page", F.col("page.html").alias("html"), "wrapper")
    )
    extracted = map_partition_chunks(
        sorted_rows,
        extract_partition,
        f"page struct<{pages.schema.toDDL()}>, text string",
    )
    return extracted.select(
        F.col("page").withField("text", F.col("text")).alias("page")
    ).select("page.*")


def _host() -> Column:
    hostname = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.coalesce(hostname, F.lit(""))


def _sample_pages(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pending: dict[tuple[str, int], list[Term]] = {}

    def flush() -> Columns:
        rows = [
            (host, layout % NUM_SALTS, layout, _serialize_expression(sample))
            for (host, layout), sample in pending.items()
        ]
        pending.clear()
        return _rows_to_columns(("host", "salt", "layout", "wrapper"), rows)

    for chunk in chunks:
        for host, page in zip(
            to_python_strings(chunk["host"]), to_python_strings(chunk["html"])
        ):
            sample = build_page_sample(parse_blocks(page))
            key = host, zlib.crc32(render_expression(sample).encode())
            pending[key] = (
                generalise(pending[key], sample) if key in pending else sample
            )
        if len(pending) >= PENDING_LAYOUTS:
            yield flush()
    yield flush()


def _merge_samples(samples: DataFrame) -> DataFrame:
    """Merge samples sequentially into one wrapper per host and salt. Each task builds one wrapper at a time."""

    def iter_wrappers(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for (host, salt), group_rows in groupby(rows, itemgetter("host", "salt")):
            layouts = (
                reduce(
                    generalise,
                    (_deserialize_expression(row["wrapper"]) for row in layout_rows),
                )
                for _, layout_rows in groupby(group_rows, itemgetter("layout"))
            )
            wrapper = reduce(generalise, layouts)
            yield host, salt, _serialize_expression(wrapper), render_expression(wrapper)

    def merge_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _rows_to_columns(("host", "salt", "wrapper", "pattern"), rows)
            for rows in batched(iter_wrappers(chunks), 100)
        )

    sorted_samples = repartition_for_compute(
        samples, "host", "salt"
    ).sortWithinPartitions("host", "salt", "layout")
    return map_partition_chunks(
        sorted_samples,
        merge_partition,
        "host string, salt int, wrapper string, pattern string",
    )


def _wrapper_sizes(wrappers: pa.Array) -> Columns:
    """Compute each wrapper's size as its number of terms plus the text constants stored in its slots."""

    def compute_size(wrapper: list[Term]) -> int:
        return sum(
            1 + (len(term.filling.constants) if term.filling else 0)
            for term in iter_terms(wrapper)
        )

    return {
        "size": [
            compute_size(_deserialize_expression(text))
            for text in wrappers.fill_null("[]").to_pylist()
        ]
    }


def _extract_batch(pages: pa.Array, wrappers: pa.Array) -> Columns:
    encoded_wrappers = wrappers.fill_null("[]").dictionary_encode()
    parsed_wrappers = [
        _deserialize_expression(text)
        for text in encoded_wrappers.dictionary.to_pylist()
    ]
    pairs = zip(to_python_strings(pages), encoded_wrappers.indices.to_pylist())
    return {
        "text": [
            _extract_page_text(page, parsed_wrappers[wrapper_index])
            for page, wrapper_index in pairs
        ]
    }


def _extract_page_text(page: str, wrapper: list[Term]) -> str:
    return "\n".join(extract_article_blocks(parse_blocks(page), wrapper))


def _rows_to_columns(names: tuple[str, ...], rows: Iterable[tuple]) -> Columns:
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def _serialize_expression(expression: list[Term]) -> str:
    def to_serializable(value: Term | Evidence | frozenset[int]) -> list:
        return (
            sorted(value)
            if isinstance(value, frozenset)
            else list(vars(value).values())
        )

    return json.dumps(expression, default=to_serializable, separators=(",", ":"))


def _deserialize_expression(text: str) -> list[Term]:
    def build_evidence(
        pages: int, chars: int, link_chars: int, constants: list[int], *bounds: int
    ) -> Evidence:
        return Evidence(pages, chars, link_chars, frozenset(constants), *bounds)

    def build_term(
        label: str, body: list, filling: list | None, optional: bool, repeated: bool
    ) -> Term:
        return Term(
            label,
            [build_term(*child) for child in body],
            filling and build_evidence(*filling),
            optional,
            repeated,
        )

    return [build_term(*fields) for fields in json.loads(text)]
