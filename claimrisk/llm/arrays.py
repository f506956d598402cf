"""NumPy building blocks for work on the batch of rows that a task has in hand."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of integers into unsigned 64-bit hashes."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def breaks_to_offsets(breaks: np.ndarray, count: int) -> np.ndarray:
    """The offsets of the runs among ``count`` rows, where ``breaks`` tells which neighbours lie in different runs."""
    return (
        np.concatenate([[0], np.flatnonzero(breaks) + 1, [count]])
        if count
        else np.zeros(1, np.int64)
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that agree in all columns."""
    return breaks_to_offsets(
        np.logical_or.reduce([column[1:] != column[:-1] for column in columns]),
        len(columns[0]),
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover all rows. Each weighs less than ``limit`` without its last row."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """One result for every ``width`` consecutive values, by combining ever wider windows, which may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes that depends on their order."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * GOLDEN_RATIO_64 + right)
    )


@dataclass(frozen=True)
class RaggedArray:
    """One list of numbers per row: row ``i`` owns ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        """The lists of an Arrow column without nulls."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self, start: int, stop: int) -> RaggedArray:
        """The lists of some consecutive rows."""
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The lists of the numbered rows, in that order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the marked values."""
        return RaggedArray(self.values[keep], lengths_to_offsets(keep)[self.offsets])

    def ascending(self) -> RaggedArray:
        """Each row's values in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        return RaggedArray(values, self.offsets)

    def distinct(self) -> RaggedArray:
        """Each row's values once, in ascending order."""
        values = self.ascending().values
        is_new = np.ones(len(values) + 1, bool)
        is_new[1:-1] = values[1:] != values[:-1]
        is_new[self.offsets] = True
        return RaggedArray(values, self.offsets).where(is_new[:-1])

    def to_arrow(self) -> pa.ListArray:
        """An Arrow list column."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """An Arrow column with the bytes of each row's values."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """An Arrow column with the bytes of each row of a matrix."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def to_struct_list_array(
    owners: np.ndarray, rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """An Arrow column of ``rows`` lists of records. ``owners`` names each record's row, in ascending order."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32), records
    )


class HashIndex:
    """Sorted 64-bit hashes, behind a table of their leading bits that turns most other hashes away in one step."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self.order]
        bits = min(24, len(hashes).bit_length() + 7)
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``hashes`` are in the index, where their entries begin in ``order``, and how many each has."""
        likely = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        first = np.searchsorted(self._sorted, hashes[likely])
        count = np.searchsorted(self._sorted, hashes[likely], "right") - first
        return likely[count > 0], first[count > 0], count[count > 0]
