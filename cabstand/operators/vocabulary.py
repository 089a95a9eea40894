"""Build a vocabulary from messages and encode them as fixed-length sequences of token ids."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.text import tokenize, words
from cabstand.operators.requests import parse_text_requests

# Default number of tokens in the vocabulary and of ids per sequence.
VOCABULARY_SIZE = 2000
SEQUENCE_LENGTH = 60


def build_vocabulary(
    messages: DataFrame, sum_columns: Sequence[str] = (), size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent tokens, with ``token_id`` assigned in code point order.

    ``sum_columns`` are message columns summed once per token occurrence. Tokens never contain spaces, so
    space-delimited words are aggregated first and the expensive regex runs only once per distinct word.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("occurrences", *sum_columns)]
    words_df = messages.select(
        F.explode(F.split("sms", " ")).alias("piece"),
        F.lit(1).alias("occurrences"),
        *sum_columns
    )
    top_tokens = (
        words_df.groupBy("piece")
        .agg(*sum_exprs)
        .withColumn("token", F.explode(tokenize(F.col("piece"))))
        .groupBy("token")
        .agg(*sum_exprs)
        .orderBy(F.desc("occurrences"), "token")
        .limit(size)
    )
    # The unpartitioned window is safe because it holds at most ``size`` rows.
    token_id = F.row_number().over(Window.orderBy("token")) - 1
    return top_tokens.select(
        "token", token_id.alias("token_id"), *top_tokens.columns[1:]
    )


def collect_vocabulary_tokens(vocabulary: DataFrame) -> list[str]:
    """Collect the vocabulary's tokens into a list indexed by token id."""
    return [
        token for _, token in sorted(vocabulary.select("token_id", "token").collect())
    ]


def encode_word_sequences(
    messages: DataFrame, vocabulary: Sequence[str], length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode each message's words as ids, truncated or zero-padded to ``length``.

    Words are not normalized, so any with capitals or punctuation are out of vocabulary. Id 0 is shared by
    padding, unknown words and the first token. Models trained on this encoding depend on both quirks;
    :func:`encode_token_sequences` has neither.
    """
    ids = _encode_sequence(words(F.col("sms")), vocabulary, length, first_id=0)
    return messages.select("message_id", ids.alias("token_ids"))


def encode_token_sequences(
    messages: DataFrame, vocabulary: Sequence[str], length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode each message's tokens as ids starting at 1, reserving 0 for padding and unknown tokens."""
    tokens = F.col("tokens")
    return messages.withColumn("tokens", tokenize(F.col("sms"))).select(
        "message_id",
        _encode_sequence(tokens, vocabulary, length, first_id=1).alias("token_ids"),
        F.size(tokens).alias("token_count"),
    )


def build_sequence_responses(
    requests: DataFrame, vocabulary: Sequence[str], length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build the response to each JSON text request: a JSON array of word id sequences."""
    sequences = _encode_sequences(
        F.transform("texts", words), vocabulary, length, first_id=0
    )
    return parse_text_requests(requests).select(
        "request_id",
        F.size("texts").alias("sample_count"),
        F.replace(F.to_json(sequences), F.lit(","), F.lit(", ")).alias("response"),
    )


def _encode_sequence(
    tokens: Column, vocabulary: Sequence[str], length: int, first_id: int
) -> Column:
    return _encode_sequences(F.array(tokens), vocabulary, length, first_id)[0]


def _encode_sequences(
    tokenized_texts: Column, vocabulary: Sequence[str], length: int, first_id: int
) -> Column:
    """Encode an array of tokenized texts as fixed-length id sequences.

    Spark scans a map literal linearly, and a join would need a shuffle to regroup tokens by
    message. A hash lookup over each Arrow batch avoids both.
    """

    @F.arrow_udf("array<array<int>>")
    def encode(batch: pa.Array) -> pa.Array:
        token_lists = batch.flatten()
        token_indices = pc.index_in(
            token_lists.flatten(), value_set=pa.array(vocabulary, pa.string())
        )
        ids = np.zeros((len(token_lists), length), np.int32)
        token_mask = np.arange(length) < token_lists.value_lengths().to_numpy()[:, None]
        ids[token_mask] = pc.add(token_indices, first_id).fill_null(0).to_numpy()
        padded = pa.ListArray.from_arrays(
            np.arange(len(token_lists) + 1) * length, ids.ravel()
        )
        return pa.ListArray.from_arrays(
            pc.subtract(batch.offsets, batch.offsets[0]), padded
        )

    return encode(
        F.transform(tokenized_texts, lambda tokens: F.slice(tokens, 1, length))
    )
