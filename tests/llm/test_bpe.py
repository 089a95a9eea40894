import base64
import os
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken

from cabstand.llm import bpe
from cabstand.llm.merge_replay import merges_from_ranks, apply_merges
from cabstand.llm.queries import RANK_FILE
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    random_words,
    table,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    *"aaab  \n\n\t\r.-='s01é語🙂\x1c\x85\xa0́",
    " the",
    "'ll",
    "<|endoftext|>",
    "ing",
    " ",
    "Привет",
]


def load_tiktoken_encoding(path: Path) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        path.name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_apply_in_rank_order_left_to_right():
    merges = merges_from_ranks(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259}
    )
    words = [b"abc", b"aaaaaaa", b"", b"ab", b"c"]
    tokens, offsets = apply_merges(
        merges,
        np.frombuffer(b"".join(words), np.uint8),
        np.cumsum([0, *map(len, words)]),
    )
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == [
        [97, 256],
        [259, 258, 97],
        [],
        [257],
        [99],
    ]


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, BYTE_RANKS | {b"abc": 256}, BYTE_RANKS | {b"abc": 256, b"ab": 257}],
)
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        merges_from_ranks(ranks)


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    reference = load_tiktoken_encoding(path)
    rng = np.random.default_rng(3)
    random_docs = [
        (doc_id, "".join(rng.choice(TEXT_FRAGMENTS, doc_id % 60)))
        for doc_id in range(1500)
    ]
    long_words = [(0, "a" * 5001), (0, " " * 777), (0, "".join(random_words(0, 500)))]
    documents = with_conflicting_columns(
        table(spark, [*EDGE_CASE_DOCUMENTS, *random_docs, *long_words]),
        "token_ids",
        "decoded",
    )

    tokenizer = bpe.read_tokenizer(spark, str(path))
    rows = bpe.decode(bpe.encode(documents, tokenizer), tokenizer).collect()
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1503
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(
            row.text or ""
        ) and row.n_tokens == len(row.token_ids)
        assert row.decoded == (row.text or "").encode()


def test_pretokenization_matches_tiktoken_for_recent_unicode_letters_and_digits(spark):
    path = Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_chars = [
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    # A contraction is a single token after a letter or digit, but is split after any other symbol.
    texts = [
        "".join(f"{char}'s a{char}1 " for char in recent_chars[start::50])
        for start in range(50)
    ]
    rows = bpe.encode(
        table(spark, enumerate(texts)), bpe.read_tokenizer(spark, str(path))
    ).collect()
    reference = load_tiktoken_encoding(path)
    assert len(rows) == 50 and not [
        row.doc_id
        for row in rows
        if row.token_ids != reference.encode_ordinary(row.text)
    ]


def test_packed_ids_are_little_endian_and_round_trip(spark, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 20)
    tokenizer = bpe.Tokenizer(merges_from_ranks(BYTE_RANKS | {b"ab": 256}))
    encoded = bpe.encode(
        table(spark, [(1, "abc"), (2, None)] * 5),
        tokenizer,
        packed=True,
        round_trip=True,
    )
    expected = [(b"\0\1\0\0c\0\0\0", b"abc"), (b"", b"")] * 5
    for df in (encoded, bpe.decode(encoded, tokenizer)):
        assert [(row.token_ids, row.decoded) for row in df.collect()] == expected


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark):
    tokenizer = bpe.Tokenizer(merges_from_ranks(BYTE_RANKS))
    schema = "token_ids array<int>"
    decoded = bpe.decode(
        table(spark, [(None,), ([],), ([104, None, 105],)], schema), tokenizer
    )
    assert [row.decoded for row in decoded.collect()] == [b"", b"", b"hi"]
    assert (
        bpe.decode(bpe.encode(table(spark, []), tokenizer), tokenizer).collect() == []
    )
    with pytest.raises(Exception, match="out of bounds"):
        bpe.decode(table(spark, [([256],)], schema), tokenizer).collect()
