"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimrisk.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from claimrisk.llm.batches import Columns, map_texts, sanitized_text
from claimrisk.llm.words import TextBuffer, WordSpans
from claimrisk.runtime.workers import release_memory

ID_TYPE = np.dtype("<u4")
_WHITESPACE = " \t\r\n"
_PROBE_TEXT = "It's  one\tsmall,\r\n\nprobe 42 ."
_MAX_CACHED_WORDS = 1 << 22
_MAX_CACHED_IDS = 1 << 24
# The cache stores each word's token count in one byte. Words with more tokens are not cached.
_MAX_IDS_PER_WORD = 255
_TEXTS_PER_CALL = 128


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split the result into pieces of at most ``max_length`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned 32-bit integers.
    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to exist on the driver. A null or empty text
    yields just ``eos_id``. Rows with a null or duplicate ``doc_id`` are tokenized like any other, and extra columns
    are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        _BroadcastTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        encoded = tokenizer_bc.value.encoder.encode(batch["text"])
        token_counts = encoded.lengths + 1
        piece_counts = -(-token_counts // max_length)
        row = np.repeat(np.arange(len(batch)), piece_counts)
        piece = concat_ranges(0, piece_counts)
        length = np.minimum(token_counts[row] - piece * max_length, max_length)
        return {
            "doc_id": batch["doc_id"].take(row),
            "piece": piece.astype(np.int32),
            "start": piece * max_length,
            "length": length,
            "ids": RaggedArray(
                np.insert(encoded.values, encoded.offsets[1:], eos_id),
                lengths_to_offsets(length),
            ).to_binary(),
        }

    texts = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), sanitized_text(docs).alias("text")
    )
    return map_texts(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """A tokenizer with a fixed-size cache of encoded words.

    Most words in a corpus recur, and a cache lookup is far cheaper than encoding. Per-word caching is only correct
    if the tokenizer drops whitespace and never merges across it, so other tokenizers fall back to encoding full texts.
    """

    def __init__(
        self,
        tokenizer_json: str,
        slots: int = _MAX_CACHED_WORDS,
        capacity: int = _MAX_CACHED_IDS,
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._encode_each([_PROBE_TEXT]).values,
            self._encode_each(_PROBE_TEXT.split()).values,
        )
        self._keys = np.zeros(slots, np.uint64)
        self._starts = np.zeros(slots, np.int32)
        self._lengths = np.zeros(slots, np.uint8)
        self._ids = np.zeros(
            capacity,
            np.min_scalar_type(max(self._tokenizer.get_vocab().values(), default=0)),
        )
        self._capacity = capacity
        self._used = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words = TextBuffer(texts).split(lambda char: char not in _WHITESPACE)
        starts, lengths = self._locate(words)
        return RaggedArray(
            self._ids[concat_ranges(starts, lengths)].astype(ID_TYPE),
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _locate(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each word's token ids in the id buffer, encoding any cache misses."""
        if self._used >= self._capacity:
            self._keys[:], self._used = 0, 0
        # One hash selects the cache slot, and an independent hash serves as the word's fingerprint.
        slots = (words.hashes(seed=1) % len(self._keys)).view(np.int64)
        keys = words.hashes(seed=2)
        starts = self._starts[slots]
        lengths = self._lengths[slots].astype(np.int32)
        misses = np.flatnonzero(self._keys[slots] != keys)
        _, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            words.starts[misses[first_idx]].tolist(),
            words.ends[misses[first_idx]].tolist(),
        )
        encoded = self._encode_each(
            [words.texts.raw[start:end].decode() for start, end in spans]
        )
        starts[misses], lengths[misses] = (
            self._append(encoded.values) + encoded.offsets[inverse],
            encoded.lengths[inverse],
        )
        cacheable = misses[lengths[misses] <= _MAX_IDS_PER_WORD]
        target_slots, first_per_slot = np.unique(slots[cacheable], return_index=True)
        for cache_array, values in (
            (self._keys, keys),
            (self._starts, starts),
            (self._lengths, lengths),
        ):
            cache_array[target_slots] = values[cacheable[first_per_slot]]
        return starts, lengths

    def _append(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:start], ids], dtype=self._ids.dtype)
        self._ids[start : self._used] = ids
        return start

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        # Encoding objects are large, so use small batches that fit in the CPU cache.
        ids = [
            encoding.ids
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64)),
        )


@dataclass(frozen=True)
class _BroadcastTokenizer:
    """A tokenizer's JSON definition, wrapped for broadcasting.

    A worker caches a broadcast value while its tasks use it. Those tasks share one encoder, which is released when
    the worker moves on to other work.
    """

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(self.definition)
        release_memory()
        return encoder
