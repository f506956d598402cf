"""Word shingle sets: construction, fingerprints, MinHash signatures and pairwise intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimrisk.llm.arrays import (
    RaggedArray,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from claimrisk.llm.words import split_on_whitespace

_CELLS_PER_BATCH = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct 64-bit hashes of the lowercased ``width``-word shingles of each text.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = split_on_whitespace(pc.utf8_lower(texts))
    padded_offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(np.diff(padded_offsets) - width + 1, 0)
    return RaggedArray(
        ngram_hashes(hashes, width)[concat_ranges(padded_offsets[:-1], counts)],
        lengths_to_offsets(counts),
    ).distinct()


def compute_fingerprints(sets: RaggedArray) -> np.ndarray:
    """Return a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
    fingerprints = np.zeros((len(sets.lengths), 2), np.uint64)
    non_empty = np.flatnonzero(sets.lengths)
    for column, values in enumerate((sets.values, mix64(sets.values))):
        fingerprints[non_empty, column] = np.add.reduceat(
            values, sets.offsets[non_empty]
        )
    return fingerprints


def minhash_signatures(sets: RaggedArray, num_hashes: int, seed: int) -> np.ndarray:
    """Return 16 bits of each set's minimum token under each of ``num_hashes`` random permutations.

    Two sets have the same minimum token with probability equal to their Jaccard similarity.
    """
    signatures = np.zeros((len(sets.lengths), num_hashes), np.uint16)
    non_empty = np.flatnonzero(sets.lengths)
    tokens = sets.values.astype(np.uint32)
    starts = sets.offsets[non_empty]
    for column, multiplier in enumerate(
        mix64(seed * num_hashes + np.arange(num_hashes)).astype(np.uint32) | 1
    ):
        signatures[non_empty, column] = np.minimum.reduceat(tokens * multiplier, starts)
    return signatures


def intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set indexed by ``left`` with each set indexed by ``right``."""
    order = np.argsort(sets.values)
    bounds = run_offsets(sets.values[order])
    shared_tokens = np.flatnonzero(np.diff(bounds) > 1)
    set_indices = sets.owners[order]
    num_sets = len(sets.offsets) - 1
    intersections = np.zeros((len(left), len(right)))
    chunk_size = _CELLS_PER_BATCH // num_sets + 1
    for start in range(0, len(shared_tokens), chunk_size):
        tokens = shared_tokens[start : start + chunk_size]
        frequencies = bounds[tokens + 1] - bounds[tokens]
        incidence = np.zeros((num_sets, len(tokens)), np.float32)
        incidence[
            set_indices[concat_ranges(bounds[tokens], frequencies)],
            np.repeat(np.arange(len(tokens)), frequencies),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
