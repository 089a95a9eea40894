"""Vectorized word tokenization. Words are delimited by ASCII whitespace; a null text has no words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabstand.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of ``strings``, treating nulls as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the byte buffer ``data`` and its ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode ``texts`` to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` holds the newline-terminated texts at byte offsets ``text_starts``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        data, byte_offsets = unpack_strings(texts)
        self.data = np.insert(data, byte_offsets[1:], ord("\n"))
        self.text_starts = byte_offsets + np.arange(len(byte_offsets))
        is_word_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range of ``data``, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        block_hashes = mix64(
            uint64_view[starts[span_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - block_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(block_hashes + block_offsets.view(np.uint64)),
            counts_to_offsets(n_extra_blocks)[:-1],
        )
        return mix64(hashes + lengths.view(np.uint64))

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words, giving each distinct word its own integer ID."""
        words_and_gaps = pack_strings(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return pc.dictionary_encode(
            words_and_gaps.take(2 * np.arange(len(self.starts)))
        ).indices.to_numpy()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of each sliding window of ``length`` words within a text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), counts_to_group_ids(
            window_counts
        )

    def excerpts(self, first_word_idx: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the original bytes of each span of ``counts`` words starting at ``first_word_idx``."""
        starts = self.starts[first_word_idx]
        lengths = self.ends[first_word_idx + counts - 1] - starts
        return pack_strings(
            self.data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
        )
