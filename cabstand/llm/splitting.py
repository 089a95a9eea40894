"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes independently."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from cabstand.llm.arrays import find_runs
from cabstand.llm.batches import CHUNK_BYTES, rechunk
from cabstand.llm.words import to_python_strings

# No version of Unicode will ever assign this code point.
_NONCHARACTER = "\uffff"


@cache
def recent_characters() -> str:
    """Return a character class of the letters and digits recognized by ``regex`` but not by Arrow.

    ``regex`` adopts new Unicode versions immediately, whereas Arrow's Unicode tables match tiktoken's.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    regex_alnum = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    regex_only = regex_alnum.filter(
        pc.invert(pc.utf8_is_alnum(regex_alnum))
    ).to_pylist()
    code_points = np.sort(
        [ord(character) for character in [*regex_only, _NONCHARACTER]]
    )
    starts, lengths = find_runs(code_points - np.arange(len(code_points)))
    char_ranges = (
        f"{chr(first)}-{chr(first + length - 1)}"
        for first, length in zip(code_points[starts], lengths)
    )
    return f"[{''.join(char_ranges)}]"


@dataclass(frozen=True)
class PreTokenizer:
    """Finds matches of ``pattern``, treating characters in the ``unassigned`` class as non-alphanumeric."""

    pattern: str
    unassigned: str

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all matches and the match count per text. Chunking limits the Python strings held in memory."""
        pattern = regex.compile(self.pattern)
        word_arrays = []
        counts = []
        for chunk in rechunk([pa.record_batch({"text": texts})], CHUNK_BYTES):
            words: list[str] = []
            has_unassigned = pc.match_substring_regex(
                chunk["text"], self.unassigned
            ).to_pylist()
            for text, needs_mask in zip(
                to_python_strings(chunk["text"]), has_unassigned
            ):
                matches = (
                    self._masked_matches(text)
                    if needs_mask
                    else pattern.findall(text, concurrent=False)
                )
                counts.append(len(matches))
                words += matches
            word_arrays.append(pa.array(words, pa.string()))
        return pc.dictionary_encode(pa.concat_arrays(word_arrays)), np.array(counts)

    def _masked_matches(self, text: str) -> list[str]:
        masked = regex.sub(self.unassigned, _NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in regex.finditer(self.pattern, masked)
        ]
