"""Substring deduplication: remove passages that occur in an earlier document, using one FM-index per shard.

Sharding is content-based, so no text has to be queried against every shard:

1. The *anchor* (minimizer) of a window is the minimum hash of its short n-grams, so equal windows have equal
   anchors. Consecutive windows with the same anchor form a *segment*.
2. Segments whose anchor occurs in only one document cannot be duplicates. The rest are deduplicated, extracted
   from the first document that contains them, and sharded by anchor. A skewed anchor, whose distinct segments
   exceed the shard size, is split first: each of its windows becomes its own anchor.
3. Each shard indexes the segments that later documents might repeat, and queries the index with those that might
   repeat earlier ones. Matching statistics of at least the window length give the intervals to remove.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import (
    RollingHash,
    merge_intervals,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    sum_by_group,
)
from cabstand.llm.batches import (
    Columns,
    explode_list_column,
    build_list_array,
    map_chunks,
    map_groups,
    columns_to_numpy,
    with_computed_columns,
)
from cabstand.llm.fm_index import FmIndex
from cabstand.llm.scratch import Materializer, keep, scratch
from cabstand.llm.skew import (
    join_lookup,
    salted_join,
    collect_salts,
    with_group_aggregates,
)
from cabstand.llm.words import Words, pack_strings

# Average number of words per shard. Indexing uses about 150 bytes of memory per word.
SHARD_WORDS = 600_000

_SEGMENTS = "doc_id long, version int, start int, length int, anchor long, digest long"
_SPANS = "array<struct<start: int, end: int>>"


def find_repeated_spans(
    documents: DataFrame, window: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Find the word ranges covered by windows that also occur in a document with a smaller ``doc_id``.

    Returns ``key``, a struct of ``doc_id`` and a hash of the text, and its ``spans``, which may overlap.
    Documents with no repeated spans are omitted.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = (
        documents.filter(F.isnotnull("doc_id"))
        .select(_row_key().alias("key"), "text")
        .select("key.*", "text")
    )
    with scratch(documents.sparkSession) as store:
        candidates_df = store(
            _filter_shared_anchors(
                store(map_chunks(texts, partial(_segment_documents, window), _SEGMENTS))
            )
        )
        distinct_df = store(_deduplicate_segments(candidates_df))
        total_words, max_anchor_words = _count_segment_words(distinct_df)
        if max_anchor_words > shard_words:
            candidates_df = store(
                _split_skewed_anchors(
                    candidates_df, distinct_df, texts, window, shard_words, store
                )
            )
            distinct_df = store(_deduplicate_segments(candidates_df))
            total_words, _ = _count_segment_words(distinct_df)
        matches_df = map_groups(
            _with_segment_text(distinct_df, texts).withColumn(
                "shard", F.pmod(F.xxhash64("anchor"), total_words // shard_words + 1)
            ),
            ["shard"],
            partial(_match_shard, window),
            "anchor long, digest long, salts long, owner long, in_copies boolean, first int, last int",
        )
        joined_df = salted_join(
            candidates_df, matches_df, ["anchor", "digest"], F.col("doc_id")
        )
        span = F.struct(
            (F.col("start") + F.col("first")).alias("start"),
            (F.col("start") + F.col("last")).alias("end"),
        )
        return keep(
            joined_df.filter(F.col("in_copies") == (F.col("doc_id") > F.col("owner")))
            .groupBy("doc_id", "version")
            .agg(F.collect_set(span).alias("spans"))
            .select(F.struct("doc_id", "version").alias("key"), "spans")
        )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    shard_words: int = SHARD_WORDS,
    report: bool = True,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Matching uses the original input, and whitespace between the remaining words is preserved. If ``report`` is set,
    ``n_words``, ``n_removed`` and ``removed`` (half-open word ranges) are added, overwriting any existing columns.

    All rows and other columns are preserved. Null texts stay null, and texts shorter than a window are unchanged.
    Rows with the same ID are not deduplicated against each other. Rows with a null ID are excluded from matching.
    """
    joined_df, key_col, lookup_col = join_lookup(
        documents, _row_key(), find_repeated_spans(documents, window, shard_words)
    )
    schema = "text string" + (
        f", n_words long, n_removed long, removed {_SPANS}" if report else ""
    )
    return with_computed_columns(
        joined_df, [F.col("text"), F.col(lookup_col)["spans"]], _remove_spans, schema
    ).drop(key_col, lookup_col)


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version")
    )


def _filter_shared_anchors(segments_df: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs in multiple documents, adding the ``earliest`` and ``latest`` document IDs."""
    doc_id_bounds = {"earliest": F.min("doc_id"), "latest": F.max("doc_id")}
    return with_group_aggregates(
        segments_df, ["anchor"], F.col("doc_id"), doc_id_bounds, "earliest < latest"
    )


def _deduplicate_segments(candidates_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each segment, with flags for whether its shard should index or query it."""
    first_doc_id = F.col("first.doc_id")
    return (
        candidates_df.groupBy("anchor", "digest", "length", "earliest", "latest")
        .agg(
            F.min(F.struct("doc_id", "version", "start")).alias("first"),
            F.max("doc_id").alias("last"),
            collect_salts(F.col("doc_id")),
        )
        .select(
            "anchor",
            "digest",
            "length",
            "first.*",
            F.col("salts").alias("copy_salts"),
            (first_doc_id < F.col("latest")).alias("indexed"),
            (first_doc_id > F.col("earliest")).alias("has_earlier"),
            (first_doc_id < F.col("last")).alias("has_copies"),
        )
    )


def _count_segment_words(distinct_df: DataFrame) -> tuple[int, int]:
    """Return the total word count of the distinct segments and the maximum word count per anchor."""
    anchor_sizes_df = distinct_df.groupBy("anchor").agg(F.sum("length").alias("words"))
    return tuple(
        anchor_sizes_df.agg(
            F.zeroifnull(F.sum("words")), F.zeroifnull(F.max("words"))
        ).first()
    )


def _with_segment_text(distinct_df: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_segments(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        row_idx, segments = explode_list_column(chunk["segments"])
        starts, lengths = columns_to_numpy(segments, "start", "length")
        excerpts = words.excerpts(words.offsets[row_idx] + starts, lengths)
        return dict(zip(segments.schema.names, segments.columns), text=excerpts)

    doc_segments_df = distinct_df.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct(*distinct_df.columns)).alias("segments")
    )
    return map_chunks(
        texts.join(doc_segments_df, ["doc_id", "version"]),
        extract_segments,
        f"{distinct_df.schema.toDDL()}, text binary",
    )


def _split_skewed_anchors(
    candidates_df: DataFrame,
    distinct_df: DataFrame,
    texts: DataFrame,
    window: int,
    shard_words: int,
    store: Materializer,
) -> DataFrame:
    """Replace the segments of skewed anchors in ``candidates_df`` with their individual windows.

    Skewed anchors occur near the boundary of a common passage. After splitting, windows inside the passage
    deduplicate to one segment each, and most windows that cross the boundary occur in only one document.
    """

    def explode_windows(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        starts, row_idx = words.windows(window)
        return {
            "anchor": chunk["anchor"].take(row_idx),
            "digest": chunk["digest"].take(row_idx),
            "salts": chunk["copy_salts"].take(row_idx),
            "skipped": starts - words.offsets[row_idx],
            "content": RollingHash(words.hashes()).of(starts, window).view(np.int64),
        }

    skewed_df = with_group_aggregates(
        distinct_df,
        ["anchor"],
        F.col("digest"),
        {"words": F.sum("length")},
        f"words > {shard_words}",
    )
    schema = "anchor long, digest long, salts long, skipped int, content long"
    windows_df = map_chunks(
        store(_with_segment_text(skewed_df, texts)), explode_windows, schema
    )
    joined_df = store(
        salted_join(
            candidates_df, windows_df, ["anchor", "digest"], F.col("doc_id"), "left"
        )
    )
    split_df = joined_df.filter(F.isnotnull("content")).select(
        "doc_id",
        "version",
        (F.col("start") + F.col("skipped")).alias("start"),
        F.lit(window).alias("length"),
        F.xxhash64("anchor", "content").alias("anchor"),
        F.col("content").alias("digest"),
    )
    return (
        joined_df.filter(F.isnull("content"))
        .select(candidates_df.columns)
        .unionByName(_filter_shared_anchors(split_df))
    )


def _segment_documents(window: int, chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    ngram_size = math.ceil(window / 3)
    rolling_hash = RollingHash(words.hashes())
    ngrams_per_window = window - ngram_size + 1
    starts, row_idx = words.windows(window)
    anchors = _sliding_minimum(
        mix64(
            rolling_hash.of(np.arange(len(words.starts) - ngram_size + 1), ngram_size)
        ),
        ngrams_per_window,
    )[starts]
    # Periodic text keeps the same anchor indefinitely, so cap runs at the maximum length for non-periodic text.
    first_windows = np.flatnonzero(
        concat_ranges(0, find_runs(anchors, row_idx)[1]) % ngrams_per_window == 0
    )
    lengths = np.diff(first_windows, append=len(starts)) + window - 1
    row_idx = row_idx[first_windows]
    return {
        "doc_id": chunk["doc_id"].take(row_idx),
        "version": chunk["version"].take(row_idx),
        "start": starts[first_windows] - words.offsets[row_idx],
        "length": lengths,
        "anchor": anchors[first_windows].view(np.int64),
        "digest": rolling_hash.of(starts[first_windows], lengths).view(np.int64),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _match_shard(window: int, shard: pa.RecordBatch) -> Columns:
    """Query the FM-index with each segment: once for its first document and once for all later duplicates."""
    words = Words(shard["text"])
    symbols = words.symbols()
    doc_ids = shard["doc_id"].to_numpy()
    indexed_rows, original_rows, duplicate_rows = map(
        np.flatnonzero, columns_to_numpy(shard, "indexed", "has_earlier", "has_copies")
    )

    def gather_symbols(row_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return symbols[
            concat_ranges(words.offsets[row_idx], words.counts[row_idx])
        ], counts_to_offsets(words.counts[row_idx])

    index = FmIndex(
        *gather_symbols(indexed_rows), doc_ids[indexed_rows], int(symbols.max()) + 1
    )
    query_rows = np.concatenate([original_rows, duplicate_rows])
    queries, offsets = gather_symbols(query_rows)
    match_lengths = index.matching_statistics(
        queries,
        offsets,
        np.concatenate([doc_ids[original_rows] - 1, doc_ids[duplicate_rows]]),
    )

    positions = np.flatnonzero(match_lengths >= window)
    # Pad each query by one position so that intervals from adjacent queries are not merged.
    padded_positions = positions + np.searchsorted(offsets, positions, "right") - 1
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_intervals(
        padded_positions, padded_positions + match_lengths[positions]
    )
    query_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    segment_idx = query_rows[query_idx]
    return {
        "anchor": shard["anchor"].take(segment_idx),
        "digest": shard["digest"].take(segment_idx),
        "salts": shard["copy_salts"].take(segment_idx),
        "owner": doc_ids[segment_idx],
        "in_copies": query_idx >= len(original_rows),
        "first": starts - padded_offsets[query_idx],
        "last": ends - padded_offsets[query_idx],
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = Words(texts)
    row_idx, flat_spans = explode_list_column(spans)
    padded_offsets = words.offsets + np.arange(len(words.offsets))
    starts, ends = merge_intervals(
        *(
            padded_offsets[row_idx] + positions
            for positions in columns_to_numpy(flat_spans, "start", "end")
        )
    )
    row_idx = np.searchsorted(padded_offsets, starts, "right") - 1

    # Also remove each span's trailing whitespace and the newline that ``Words`` appends to each text.
    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[starts - row_idx]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends - row_idx], text_ends[row_idx]
        )
        - byte_starts
    )
    data = np.delete(
        words.data,
        np.concatenate([concat_ranges(byte_starts, byte_lengths), text_ends]),
    )
    deduped_texts = pack_strings(
        data,
        counts_to_offsets(
            np.diff(words.text_starts)
            - 1
            - sum_by_group(row_idx, len(texts), byte_lengths)
        ),
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[row_idx], ends - padded_offsets[row_idx]],
        ["start", "end"],
    )
    return {
        "text": pc.if_else(
            texts.is_valid(), deduped_texts.view(pa.large_string()), None
        ),
        "n_words": words.counts,
        "n_removed": sum_by_group(row_idx, len(texts), ends - starts),
        "removed": build_list_array(
            counts_to_offsets(sum_by_group(row_idx, len(texts))), removed_spans
        ),
    }
