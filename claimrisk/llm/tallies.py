"""Exact counts of short, mostly rare strings, such as the phrases of a corpus.

Rare strings do not benefit from map-side aggregation, and the per-row overhead far exceeds their size. They are
therefore shuffled as packed rows ("packs"): one row holds all strings of a batch that hash to the same bucket, along
with their counts. Each bucket is then aggregated by string value.

The bucket count scales with the input to keep buckets small, while the fanout caps the packs emitted per batch. If
there are more buckets than the fanout allows, packs are first shuffled to bucket ranges, where they are partially
aggregated and repartitioned. Each such stage reduces the shuffle volume of frequent strings.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from claimrisk.functions.sql import assign
from claimrisk.llm.arrays import RaggedArray, concat_ranges, run_offsets
from claimrisk.llm.batches import Columns, map_groups, map_texts
from claimrisk.llm.words import SEPARATOR, hash_strings
from claimrisk.runtime.sessions import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 4 << 20
FANOUT = 512
_SEPARATOR_BYTES = bytes([SEPARATOR])
# Strings with a count above 1 come first in a pack, and only those have an entry in ``repeats``.
_PACKED_COUNTS_SCHEMA = "bucket long, text binary, repeats binary"

# Distinct strings and their occurrence counts.
Counts = tuple[pa.Array, np.ndarray]


@dataclass(frozen=True)
class Tally:
    """Counts strings in ``buckets`` hash buckets, splitting each batch into at most ``fanout`` bucket ranges."""

    buckets: int
    fanout: int = FANOUT

    @classmethod
    def for_texts(cls, texts: DataFrame) -> Tally:
        """Create a counter sized for up to a few strings per word of the ``text`` column."""
        (total_bytes,) = texts.selectExpr("zeroifnull(sum(octet_length(text)))").first()
        return cls(max(FANOUT, total_bytes // TEXT_BYTES_PER_BUCKET))

    def frequent(
        self, texts: DataFrame, count_fn: Callable[[pa.RecordBatch], Counts], least: int
    ) -> DataFrame:
        """Return ``(key, f)`` for strings that ``count_fn`` finds at least ``least`` times across all batches of ``texts``."""
        range_size = 1
        while range_size * self.fanout < self.buckets:
            range_size *= self.fanout
        packs = map_texts(
            texts, partial(self._deal, count_fn, range_size), _PACKED_COUNTS_SCHEMA
        )
        while range_size > 1:
            # The salt (``lane``) depends only on the source partition, so a retried task routes its counts identically.
            num_salts = math.ceil(
                get_shuffle_partitions(texts.sparkSession) * range_size / self.buckets
            )
            salted = assign(
                packs, lane=f"spark_partition_id() % {num_salts}"
            ).repartition("bucket", "lane")
            range_size //= self.fanout
            packs = map_texts(
                salted.sortWithinPartitions("bucket"),
                partial(self._deal, _sum_counts, range_size),
                _PACKED_COUNTS_SCHEMA,
            )
        return map_groups(
            packs,
            ["bucket"],
            partial(_filter_by_min_count, least),
            "key string, f long",
        )

    def _deal(
        self,
        count_fn: Callable[[pa.RecordBatch], Counts],
        range_size: int,
        batch: pa.RecordBatch,
    ) -> Columns:
        keys, counts = count_fn(batch)
        buckets = (hash_strings(keys) % self.buckets // range_size).view(np.int64)
        order = np.argsort(2 * buckets + (counts == 1))
        offsets = run_offsets(buckets[order])
        key_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), keys.view(pa.binary()).take(order)
        )
        return {
            "bucket": buckets[order[offsets[:-1]]],
            # Use zstd: Spark's default shuffle codec relies on repeated sequences, which are rare among distinct strings.
            "text": _map_to_binary(
                zstandard.ZstdCompressor(level=1).compress,
                pc.binary_join(key_lists, _SEPARATOR_BYTES),
            ),
            "repeats": RaggedArray(counts[order] - 1, offsets)
            .where(counts[order] > 1)
            .to_binary(),
        }


def count_values(strings: pa.Array) -> Counts:
    """Return the distinct values of a string column and their counts."""
    keys, counts = strings.value_counts().flatten()
    return keys, counts.to_numpy()


def _map_to_binary(func: Callable[[bytes], bytes], values: pa.Array) -> pa.Array:
    return pa.array(list(map(func, values.to_pylist())), pa.binary())


def _sum_counts(packs: pa.RecordBatch) -> Counts:
    key_lists = pc.split_pattern(
        _map_to_binary(zstandard.ZstdDecompressor().decompress, packs["text"]),
        _SEPARATOR_BYTES,
    )
    keys = key_lists.flatten().dictionary_encode()
    repeats = b"".join(packs["repeats"].to_pylist())
    key_indices = keys.indices.to_numpy()
    totals = np.bincount(key_indices)
    repeated_idx = concat_ranges(
        key_lists.offsets.to_numpy()[:-1],
        pc.binary_length(packs["repeats"]).to_numpy() // 8,
    )
    np.add.at(totals, key_indices[repeated_idx], np.frombuffer(repeats, np.int64))
    return keys.dictionary, totals


def _filter_by_min_count(
    least: int, packs: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    keys, totals = _sum_counts(packs)
    return {
        "key": keys.filter(totals >= least).view(pa.string()),
        "f": totals[totals >= least],
    }
