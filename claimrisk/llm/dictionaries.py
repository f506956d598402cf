"""Train Zstandard dictionaries on arbitrarily large text with bounded memory per task.

Each dictionary's samples are hash-partitioned into groups that fit in a task. While there are multiple groups, the
trainer reduces each to an eighth of its size, keeping the segments that best cover its frequent substrings. These
summaries are the input to the next round. The final group produces the dictionary, so every block contributes to it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from claimrisk.functions.sql import assign, named_columns
from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.runtime.sessions import get_shuffle_partitions
from claimrisk.runtime.shipping import ship_library

BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 3
GROUP_BYTES = 16 << 20
_DIGEST_SHARE = 8


@dataclass(frozen=True)
class DictionarySamples:
    """Materialized ``(dictionary, block)`` training samples, with the total sample bytes per dictionary id."""

    blocks: DataFrame
    sizes: dict[int, int]
    tables: TemporaryTables

    @classmethod
    def of(cls, blocks: DataFrame, tables: TemporaryTables) -> DictionarySamples:
        """Deduplicate ``blocks`` and store the result in a temporary table."""
        distinct_df = tables.store(
            blocks.select(
                *named_columns(dictionary="int(dictionary)"), "block"
            ).distinct()
        )
        sizes_df = distinct_df.groupBy("dictionary").agg(
            *named_columns(size="sum(octet_length(block))")
        )
        return cls(distinct_df, dict(sizes_df.collect()), tables)

    def train(
        self, target_bytes: Mapping[int, int], group_bytes: int = GROUP_BYTES
    ) -> dict[int, bytes]:
        """Train each dictionary on all its blocks, up to its target size. A task holds about ``group_bytes``."""
        group_counts = {
            dict_id: math.ceil(size / group_bytes)
            for dict_id, size in self.sizes.items()
        }
        if max(group_counts.values()) == 1:
            trained_df = self._per_group(
                group_counts,
                lambda dict_id, blocks: [
                    _train_dictionary(blocks, target_bytes[dict_id])
                ],
            )
            return {
                dict_id: bytes(content) for dict_id, content in trained_df.collect()
            }

        def summarize_group(dict_id: int, blocks: list[bytes]) -> list[bytes]:
            size = sum(map(len, blocks)) // _DIGEST_SHARE
            return (
                split_into_blocks(_train_dictionary(blocks, size))
                if group_counts[dict_id] > 1
                else blocks
            )

        return DictionarySamples.of(
            self._per_group(group_counts, summarize_group), self.tables
        ).train(target_bytes, group_bytes)

    def _per_group(
        self,
        group_counts: Mapping[int, int],
        func: Callable[[int, list[bytes]], list[bytes]],
    ) -> DataFrame:
        def apply_to_group(group: pa.Table) -> pa.Table:
            dict_id = group["dictionary"][0]
            outputs = func(dict_id.as_py(), group.sort_by("lot")["block"].to_pylist())
            return pa.table(
                {
                    "dictionary": pa.repeat(dict_id, len(outputs)),
                    "block": pa.array(outputs, pa.binary()),
                }
            )

        spark = self.blocks.sparkSession
        ship_library(spark)
        counts_expr = f"map({', '.join(f'{dict_id}, {count}' for dict_id, count in group_counts.items())})"
        bucketed_df = assign(
            self.blocks,
            lot="xxhash64(block)",
            part=f"pmod(xxhash64(block), {counts_expr}[dictionary])",
        )
        # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
        partitioned_df = bucketed_df.repartition(
            get_shuffle_partitions(spark), "dictionary", "part"
        )
        return partitioned_df.groupBy("dictionary", "part").applyInArrow(
            apply_to_group, "dictionary int, block binary"
        )


def split_into_blocks(text: bytes) -> list[bytes]:
    """Split ``text`` into evenly sized blocks of at most ``BLOCK_BYTES``."""
    num_blocks = -(-len(text) // BLOCK_BYTES)
    return [
        text[len(text) * a // num_blocks : len(text) * b // num_blocks]
        for a, b in pairwise(range(num_blocks + 1))
    ]


def make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor for ``dictionary`` with minimal frame header overhead."""
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _train_dictionary(blocks: list[bytes], size: int) -> bytes:
    try:
        # Without split_point=1.0, the trainer holds out a quarter of the blocks.
        trained = zstandard.train_dictionary(
            size, blocks, k=200, d=6, split_point=1.0, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Training fails with too few blocks. Fall back to a raw-content dictionary.
        return b"".join(block[: size // len(blocks)] for block in blocks)
    return trained.as_bytes()
