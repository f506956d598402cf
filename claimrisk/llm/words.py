"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimrisk.llm.arrays import mix64, lengths_to_offsets, concat_ranges

# This byte never occurs in valid UTF-8, so it is a safe delimiter between texts.
SEPARATOR = 0xFF
_SINGLE_BYTES = bytes([*range(0x80), SEPARATOR])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer:
    """The UTF-8 bytes of several texts in one buffer, with separators around each."""

    def __init__(self, texts: pa.Array) -> None:
        separator = bytes([SEPARATOR])
        # Pad the end so that an 8-byte read is in bounds at any position in a text.
        self.raw = separator.join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), separator * 8]
        )
        self.data = np.frombuffer(self.raw, np.uint8)
        self.offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains, or ends at, each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets within their text."""
        if not len(positions):
            return positions
        text_starts = self.offsets[self.row_at(positions)]
        num_continuations = np.searchsorted(
            self._continuations, positions
        ) - np.searchsorted(self._continuations, text_starts)
        return positions - text_starts - num_continuations

    def replaced(
        self, starts: np.ndarray, ends: np.ndarray, replacement: str = ""
    ) -> pa.Array:
        """Substitute ``replacement`` for each byte range. Ranges must be sorted by start; overlapping ones are merged."""
        segments, cursor = [], 0
        for start, end in zip(starts.tolist(), ends.tolist()):
            if start >= cursor:
                segments.append(self.raw[cursor:start])
            cursor = max(cursor, end)
        parts = (
            replacement.encode()
            .join([*segments, self.raw[cursor:]])
            .split(bytes([SEPARATOR]))
        )
        return pa.array(parts[1 : len(self) + 1], pa.binary()).cast(pa.string())

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges as a string column. Ranges must be sorted, disjoint and aligned to character boundaries."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel()]
        ).astype(np.int32)
        with_gaps = pa.Array.from_buffers(
            pa.binary(),
            2 * len(starts),
            [None, *map(pa.py_buffer, (boundaries, self.raw))],
        )
        return with_gaps.take(np.arange(1, len(boundaries), 2)).view(pa.string())

    def hashes(
        self, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        return _hash_byte_ranges(self.raw, starts, lengths, seed)

    def split(self, is_word_char: Callable[[str], bool]) -> WordSpans:
        """Split the texts into maximal runs of characters that satisfy ``is_word_char``."""
        lookup_table = bytes(
            is_word_char(chr(byte)) if byte < 0x80 else byte != SEPARATOR
            for byte in range(256)
        )
        word_mask = np.frombuffer(bytearray(self.raw.translate(lookup_table)), bool)
        non_ascii = np.frombuffer(
            self.raw.translate(None, _SINGLE_BYTES).decode().encode("utf-32-le"), "<u4"
        )
        if delimiters := [
            code
            for code in np.flatnonzero(np.bincount(non_ascii)).tolist()
            if not is_word_char(chr(code))
        ]:
            lead_idx = np.flatnonzero((self.data >= 0xC0) & (self.data != SEPARATOR))[
                np.isin(non_ascii, delimiters)
            ]
            word_mask[
                concat_ranges(
                    lead_idx,
                    2 + (self.data[lead_idx] >= 0xE0) + (self.data[lead_idx] >= 0xF0),
                )
            ] = False
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.offsets))

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


@dataclass(frozen=True)
class WordSpans:
    """The words of several texts as byte ranges; text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def row_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends - self.starts, seed)

    def to_arrow(self) -> pa.Array:
        """Return the words of all texts as one string column."""
        return self.texts.slices(self.starts, self.ends)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on whitespace, without normalization."""
    return TextBuffer(texts).split(lambda char: not char.isspace())


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split them into runs of letters, marks and digits, dropping punctuation."""
    return TextBuffer(pc.utf8_lower(texts)).split(
        lambda char: unicodedata.category(char)[0] in "LMN"
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a string or binary column, which must not contain nulls."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return _hash_byte_ranges(
        bytes(data or b"") + bytes(8), offsets[:-1], np.diff(offsets), 0
    )


def _hash_byte_ranges(
    padded: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    multiplier = mix64(np.array([seed])) | 1

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * multiplier
        )

    hashes = hash_chunks(starts, lengths)
    multi_chunk_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[multi_chunk_idx] - 1) // 8
    range_idx = np.repeat(multi_chunk_idx, extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        range_idx,
        hash_chunks(
            starts[range_idx] + chunk_offsets, lengths[range_idx] - chunk_offsets
        ),
    )
    return hashes
