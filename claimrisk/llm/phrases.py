"""Count phrases: word n-grams that do not cross punctuation or line breaks.

Counts are keyed by the phrase text and include every occurrence. Hashes only select which phrases a pass counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from claimrisk.functions.sql import named_columns
from claimrisk.llm.arrays import HashIndex, ngram_hashes
from claimrisk.llm.batches import Columns, map_texts, shared
from claimrisk.llm.tallies import Counts, Tally, count_values
from claimrisk.llm.words import SEPARATOR, TextBuffer, WordSpans
from claimrisk.runtime.scratch import TemporaryTables

# Characters that end a segment, and characters that separate words within a segment.
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
WORD_DELIMITERS = " \t"

_IS_SEGMENT_DELIMITER = bytes(
    chr(byte) in SEGMENT_DELIMITERS or byte == SEPARATOR for byte in range(256)
)


class Segments:
    """The ASCII-lowercased words of a batch of texts, with the segment index of each word."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = TextBuffer(pc.ascii_lower(texts)).split(
            lambda character: character not in SEGMENT_DELIMITERS + WORD_DELIMITERS
        )
        segment_ends = np.flatnonzero(
            np.frombuffer(self.words.texts.raw.translate(_IS_SEGMENT_DELIMITER), bool)
        )
        self._pieces = np.cumsum(
            np.bincount(np.searchsorted(self.words.starts, segment_ends))
        )[:-1]

    def starts(self, length: int) -> np.ndarray:
        """Return the word indices at which a phrase of ``length`` words starts."""
        last_word_segments = self._pieces[length - 1 :]
        return np.flatnonzero(
            self._pieces[: len(last_word_segments)] == last_word_segments
        )


@dataclass(frozen=True)
class PhraseCounter:
    """Computes ``(lang, phrase, f)`` for phrases that occur at least ``least`` times in the ``(lang, text)`` rows."""

    texts: DataFrame
    least: int
    tally: Tally
    tables: TemporaryTables

    def words_and_pairs(self) -> DataFrame:
        """Count phrases of up to two words. The empty phrase is counted once per word."""
        return self._counted(_count_short_phrases)

    def extensions(self, stems: DataFrame) -> DataFrame:
        """Count phrases that extend a ``phrase`` in ``stems`` by one word on either side.

        The result may include a few false positives. The stems are broadcast at 16 bytes each, so the caller must
        limit their number.
        """
        stem_hashes = map_texts(
            stems.selectExpr("phrase AS text"), _hash_prefixes, "hash long, length long"
        ).toArrow()
        lengths = pc.unique(stem_hashes["length"]).to_pylist()
        with shared(
            self.texts.sparkSession,
            HashIndex(stem_hashes["hash"].to_numpy().view(np.uint64)),
        ) as index:
            return self._counted(partial(_count_extensions, index, lengths))

    def _counted(self, count_batch: Callable[[pa.RecordBatch], Counts]) -> DataFrame:
        counts = self.tally.frequent(self.texts, count_batch, self.least)
        key_columns = named_columns(
            lang="substr(key, instr(key, '.') + 1)",
            phrase="rtrim(substring_index(key, '.', 1))",
        )
        return self.tables.store(counts.select(*key_columns, "f"))


def _hash_prefixes(batch: pa.RecordBatch) -> Columns:
    words = Segments(batch["text"]).words
    word_hashes = words.hashes()
    phrase_hashes = np.zeros(len(batch), np.uint64)
    for length in np.unique(words.counts).tolist():
        row_indices = np.flatnonzero(words.counts == length)
        phrase_hashes[row_indices] = ngram_hashes(word_hashes, length)[
            words.offsets[row_indices]
        ]
    return {"hash": phrase_hashes.view(np.int64), "length": words.counts}


def _language_suffixes(
    batch: pa.RecordBatch, words: WordSpans
) -> tuple[pa.Array, np.ndarray]:
    """Return each language's key suffix and each word's language id. Phrases never contain the "." separator."""
    encoded_langs = batch["lang"].dictionary_encode()
    return pc.binary_join_element_wise("", encoded_langs.dictionary, "."), np.repeat(
        encoded_langs.indices.to_numpy(), words.counts
    )


def _count_short_phrases(batch: pa.RecordBatch) -> Counts:
    """Count phrases of up to two words as dictionary-encoded integers, so each distinct phrase is decoded only once."""
    segments = Segments(batch["text"])
    words, (
        suffixes,
        lang_ids,
    ) = segments.words.to_arrow().dictionary_encode(), _language_suffixes(
        batch, segments.words
    )
    word_ids = words.indices.to_numpy()
    keys = []
    counts = []
    for length in range(3):
        starts, shape = segments.starts(max(length, 1)), (
            len(suffixes),
            *[len(words.dictionary) + 1] * length,
        )
        phrase_ids = np.ravel_multi_index(
            (
                lang_ids[starts],
                *(word_ids[starts + offset] for offset in range(length)),
            ),
            shape,
        )
        unique_ids, phrase_counts = np.unique(phrase_ids, return_counts=True)
        phrase_lang_ids, *phrase_word_ids = np.unravel_index(unique_ids, shape)
        keys.append(
            pc.binary_join_element_wise(
                *map(words.dictionary.take, phrase_word_ids),
                suffixes.take(phrase_lang_ids),
                " ",
            )
        )
        counts.append(phrase_counts)
    return pa.concat_arrays(keys), np.concatenate(counts)


def _count_extensions(
    stems: Broadcast[HashIndex], lengths: list[int], batch: pa.RecordBatch
) -> Counts:
    segments, keys = Segments(batch["text"]), []
    words, hashes, (suffixes, lang_ids) = (
        segments.words.to_arrow(),
        segments.words.hashes(),
        _language_suffixes(batch, segments.words),
    )
    for length in lengths:
        is_stem, starts = np.zeros(len(hashes), bool), segments.starts(length + 1)
        is_stem[stems.value.find(ngram_hashes(hashes, length))[0]] = True
        starts = starts[is_stem[starts] | is_stem[starts + 1]]
        phrase_words = (words.take(starts + offset) for offset in range(length + 1))
        keys.append(
            pc.binary_join_element_wise(
                *phrase_words, suffixes.take(lang_ids[starts]), " "
            )
        )
    return count_values(pa.concat_arrays(keys))
