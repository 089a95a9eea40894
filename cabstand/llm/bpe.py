"""Byte-level BPE encoding and decoding of a corpus with a given vocabulary."""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.arrays import counts_to_offsets
from cabstand.llm.batches import Columns, build_list_array, with_computed_columns
from cabstand.llm.merge_replay import Merges, merges_from_ranks, apply_merges
from cabstand.llm.splitting import PreTokenizer, recent_characters
from cabstand.llm.words import pack_strings, unpack_strings
from cabstand.storage import Storage

# Standard pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per block; merges run once over its distinct words. A task needs about 20 times this much memory.
BLOCK_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class Tokenizer:
    """BPE merge rules and the pre-tokenization pattern whose matches are encoded separately."""

    merges: Merges
    pattern: str = SPLIT_PATTERN


def read_tokenizer(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a tokenizer from a rank file with one base64-encoded token and its rank per line."""
    lines = [
        line.split() for line in Storage(spark).read_bytes(path).splitlines() if line
    ]
    return Tokenizer(
        merges_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        ),
        pattern,
    )


def encode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and add the ``token_ids`` and ``n_tokens`` columns. No special tokens are used.

    Token ids are an array or, with ``packed``, a binary string of little-endian 32-bit integers. ``round_trip`` also
    adds ``decoded``, as ``decode`` would, in the same pass. Each task processes its partition in blocks, deduplicating
    the words in each block and applying the merges to them once, so no shuffle is needed.

    Null or empty text produces no tokens, and long text is not truncated. Duplicate rows are preserved. Existing
    columns with the output names are replaced; all others pass through.
    """
    broadcast_merges = documents.sparkSession.sparkContext.broadcast(
        tuple(tokenizer.merges)
    )
    pre_tokenizer = PreTokenizer(tokenizer.pattern, recent_characters())

    def encode_batch(texts: pa.Array) -> Columns:
        merges = Merges(*broadcast_merges.value)
        ids, offsets = _encode(merges, pre_tokenizer, texts)
        return {
            "token_ids": (
                pack_strings(ids.astype("<u4"), 4 * offsets)
                if packed
                else build_list_array(offsets, ids)
            ),
            "n_tokens": np.diff(offsets),
            "decoded": _decode(merges, ids, offsets) if round_trip else None,
        }

    output_ddl = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    output_ddl += ", decoded binary" if round_trip else ""
    return with_computed_columns(
        documents, [F.col("text")], encode_batch, output_ddl, BLOCK_BYTES
    )


def decode(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, in array or packed form, and add the bytes as the ``decoded`` column.

    Null or empty ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    broadcast_merges = rows.sparkSession.sparkContext.broadcast(tuple(tokenizer.merges))

    def decode_batch(column: pa.Array) -> Columns:
        if pa.types.is_list(column.type):
            ids = column.flatten()
            non_null_offsets = counts_to_offsets(
                ids.is_valid().to_numpy(zero_copy_only=False)
            )
            offsets = non_null_offsets[
                counts_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())
            ]
            ids = ids.drop_null().to_numpy()
        else:
            data, byte_offsets = unpack_strings(column)
            ids, offsets = data.view("<u4"), byte_offsets // 4
        return {"decoded": _decode(Merges(*broadcast_merges.value), ids, offsets)}

    return with_computed_columns(
        rows, [F.col("token_ids")], decode_batch, "decoded binary"
    )


def _encode(
    merges: Merges, pre_tokenizer: PreTokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words, word_counts = pre_tokenizer.split(texts)
    tokens, token_offsets = apply_merges(merges, *unpack_strings(words.dictionary))
    word_tokens = build_list_array(token_offsets, tokens).take(words.indices)
    return word_tokens.values.to_numpy(), word_tokens.offsets.to_numpy()[
        counts_to_offsets(word_counts)
    ].astype(np.int64)


def _decode(merges: Merges, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data, byte_offsets = unpack_strings(
        pack_strings(merges.spellings, merges.bounds).take(ids)
    )
    return pack_strings(data, byte_offsets[offsets])
