"""Approximate text matching with spaced seeds (Ma, Tromp and Li, 2002), tolerating a few word substitutions.

At each position, a mask hashes some words and ignores the rest. The masks are chosen so that, for any placement of
the allowed substitutions, at least one mask avoids them all, so there are no false negatives.

Verifying a seed hit only requires its *context*, the few words around it. Each distinct context in a batch of texts
is compared only once with each distinct context of an item, so repetitive text costs no more than ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from claimrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    breaks_to_offsets,
    mix64,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)
from claimrisk.llm.words import WordSpans, split_normalized_words

_HITS_PER_BATCH = 20_000
# Padding value for context positions that fall outside the text.
_OUT_OF_BOUNDS = 0


@dataclass(frozen=True)
class SeedMask:
    """A mask for matching ``window`` words with up to ``substitutions`` mismatches. A 0 in ``pattern`` is a wildcard."""

    pattern: str
    window: int
    substitutions: int

    @property
    def margin(self) -> int:
        """Maximum number of words by which a window containing the pattern can extend past it on either side."""
        return self.window - len(self.pattern)

    def seeds(self, hashes: np.ndarray) -> np.ndarray:
        """Return the hash of the words selected by the pattern at each position."""
        seeds = np.full(
            max(len(hashes) - len(self.pattern) + 1, 0), self.window, np.uint64
        )
        for offset, bit in enumerate(self.pattern):
            if bit == "1":
                seeds ^= hashes[offset : offset + len(seeds)]
                seeds *= GOLDEN_RATIO_64
        return seeds

    def contexts(
        self, words: WordSpans, hashes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return one row per position, with the hashes of all words that a window containing the pattern can cover."""
        rows = words.row_at(positions)
        word_indices = positions[:, None] + np.arange(-self.margin, self.window)
        in_bounds = (word_indices >= words.offsets[rows, None]) & (
            word_indices < words.offsets[rows + 1, None]
        )
        return np.where(
            in_bounds, hashes.take(word_indices, mode="clip"), _OUT_OF_BOUNDS
        )

    def context_keys(
        self, words: WordSpans, hashes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return a single hash for each row of ``contexts``."""
        weights = mix64(np.arange(self.margin + self.window)) | 1
        chunks = np.array_split(positions, len(positions) // _HITS_PER_BATCH + 1)
        return np.concatenate(
            [self.contexts(words, hashes, chunk) @ weights for chunk in chunks]
        )

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching context pairs and their ``(start, end, substitutions)``, relative to the hit."""
        # Windows must stay within the text, so an out-of-bounds word costs more than the substitution limit.
        cost = np.where(
            (left == _OUT_OF_BOUNDS) | (right == _OUT_OF_BOUNDS),
            self.window,
            left != right,
        )
        prefix_sums = np.cumsum(np.pad(cost, ((0, 0), (1, 0))), axis=1)
        mismatches = prefix_sums[:, self.window :] - prefix_sums[:, : self.margin + 1]
        pairs = np.flatnonzero(mismatches.min(axis=1) <= self.substitutions)
        is_match = mismatches[pairs] <= self.substitutions
        start = is_match.argmax(axis=1) - self.margin
        end = self.window - is_match[:, ::-1].argmax(axis=1)
        return pairs, np.column_stack([start, end, mismatches[pairs].min(axis=1)])


@dataclass(frozen=True)
class SeedConfig:
    """Overlap criteria, and seed ``patterns`` that find every overlap meeting them.

    An item shorter than ``window`` must match over its full length, with the substitution limit scaled proportionally
    and rounded down.
    """

    window: int = 13
    substitutions: int = 2
    patterns: tuple[str, ...] = ("11111101", "11110111", "11001001111")

    def masks(self, lengths: Iterable[int]) -> list[SeedMask]:
        """Return the masks needed for items with the given word counts."""
        windows = sorted({min(length, self.window) for length in lengths if length})
        return [mask for window in windows for mask in self._masks(window)]

    def places(self, items: WordSpans) -> Iterator[tuple[SeedMask, np.ndarray]]:
        """Yield each required mask with its start positions in the items that use it."""
        for mask in self.masks(np.unique(items.counts).tolist()):
            uses_mask = np.minimum(items.counts, self.window) == mask.window
            yield mask, concat_ranges(
                items.offsets[:-1][uses_mask],
                items.counts[uses_mask] - len(mask.pattern) + 1,
            )

    def _masks(self, window: int) -> list[SeedMask]:
        max_substitutions, patterns = (
            window * self.substitutions // self.window,
            self.patterns,
        )
        if window < self.window:
            # Assign words to classes round-robin. By the pigeonhole principle, at least two classes have no substitution.
            class_pairs = combinations(range(max_substitutions + 2), 2)
            patterns = (
                "".join(
                    "01"[offset % (max_substitutions + 2) in pair]
                    for offset in range(window)
                )
                for pair in class_pairs
            )
        return [SeedMask(pattern, window, max_substitutions) for pattern in patterns]


class SeedIndex:
    """An inverted index of the seeds in ``(item, item_id, text)`` rows. Rows with the same ``item`` count as one."""

    def __init__(self, items: pa.RecordBatch, seeds: SeedConfig) -> None:
        self._words = split_normalized_words(items["text"])
        self._hashes = self._words.hashes()
        _, first_rows, row_to_item = np.unique(
            items["item"].to_numpy(), return_index=True, return_inverse=True
        )
        self._item_ids = items["item_id"].take(first_rows)
        self._entries = {}
        for mask, positions in seeds.places(self._words):
            item_indices = row_to_item[self._words.row_at(positions)]
            keys = mask.context_keys(self._words, self._hashes, positions) + mix64(
                item_indices
            )
            unique_indices = np.unique(keys, return_index=True)[1]
            index = HashIndex(mask.seeds(self._hashes)[positions[unique_indices]])
            self._entries[mask] = (
                index,
                positions[unique_indices].astype(np.int32),
                item_indices[unique_indices].astype(np.int32),
            )

    def overlaps(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
        """Return the text row indices, ascending, and the columns of the overlap spans, merged per text and item."""
        words = split_normalized_words(texts)
        hashes = words.hashes()
        matches = [
            _merge_overlapping_spans(spans)
            for mask in self._entries
            for spans in self._verified(mask, words, hashes)
        ]
        rows, items, start, end, substitutions = _merge_overlapping_spans(
            np.concatenate([np.zeros((0, 5), np.int64), *matches])
        ).T.copy()
        return rows, {
            "item_id": self._item_ids.take(items),
            "start": words.texts.characters_before(words.starts[start]),
            "end": words.texts.characters_before(words.ends[end - 1]),
            "words": end - start,
            "substitutions": substitutions,
        }

    def _verified(
        self, mask: SeedMask, words: WordSpans, hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of ``(text, item, start, end, substitutions)`` rows for the verified hits of one mask."""
        index, item_positions, item_indices = self._entries[mask]
        positions, entry_starts, entry_counts = index.find(mask.seeds(hashes))
        keys = mask.context_keys(words, hashes, positions)
        order = np.argsort(keys)
        hit_counts = np.diff(run_offsets(keys[order]))
        first_hits = lengths_to_offsets(hit_counts)[:-1]
        positions = positions[order]
        entry_starts = entry_starts[order[first_hits]]
        entry_counts = entry_counts[order[first_hits]]
        for chunk in slice_by_weight(entry_counts, _HITS_PER_BATCH):
            context_ids = np.repeat(
                np.arange(chunk.start, chunk.stop), entry_counts[chunk]
            )
            entries = index.order[
                concat_ranges(entry_starts[chunk], entry_counts[chunk])
            ]
            text_contexts = mask.contexts(
                words, hashes, positions[first_hits[context_ids]]
            )
            pairs, spans = mask.compare(
                text_contexts,
                mask.contexts(self._words, self._hashes, item_positions[entries]),
            )
            context_spans = _merge_overlapping_spans(
                np.column_stack(
                    [context_ids[pairs], item_indices[entries[pairs]], spans]
                )
            )
            for span_chunk in slice_by_weight(
                hit_counts[context_spans[:, 0]], _HITS_PER_BATCH
            ):
                matched_ids = context_spans[span_chunk, 0]
                hits = positions[
                    concat_ranges(first_hits[matched_ids], hit_counts[matched_ids])
                ]
                _, item, start, end, substitutions = np.repeat(
                    context_spans[span_chunk], hit_counts[matched_ids], axis=0
                ).T
                yield np.column_stack(
                    [words.row_at(hits), item, hits + start, hits + end, substitutions]
                )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Sort ``(text, item, start, end, substitutions)`` rows and merge overlapping spans of the same text and item."""
    spans = spans[np.lexsort(spans.T[2::-1])]
    group_sizes = np.diff(run_offsets(*spans.T[:2]))
    # Offset each (text, item) group above the previous one so that a single running maximum works for all groups.
    group_offsets = np.repeat(np.arange(len(group_sizes)), group_sizes) << 32
    max_ends = np.maximum.accumulate(spans[:, 3] + group_offsets)
    bounds = breaks_to_offsets(
        (spans[:, 2] + group_offsets)[1:] >= max_ends[:-1], len(spans)
    )
    min_substitutions = np.minimum.reduceat(spans[:, 4], bounds[:-1])
    return np.column_stack(
        [
            spans[bounds[:-1], :3],
            (max_ends - group_offsets)[bounds[1:] - 1],
            min_substitutions,
        ]
    )
