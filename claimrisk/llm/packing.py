"""Pack text pieces into training sequences using hierarchical residual best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly
full bins are final. Each remaining bin moves up a merge tree as a single item whose length is the bin's load, and is
repacked at every node, where several groups are merged. The pieces themselves are not shuffled up the tree: the few
bins that were merged into other bins are joined back to their pieces at the end.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import assign, double, named_columns
from claimrisk.llm.batches import to_numpy_columns
from claimrisk.operators.joins import union_by_name
from claimrisk.operators.ordering import top_per_group
from claimrisk.runtime.scratch import TemporaryTables, materialize
from claimrisk.runtime.shipping import ship_library


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ``capacity`` tokens per sequence, about ``group_rows`` pieces per task, ``fan_in`` groups per node.

    A bin counts as nearly full if its free fraction is less than ``slack``.
    """

    capacity: int = 2048
    group_rows: int = 32_768
    fan_in: int = 8
    slack: float = 0.005

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("at least two groups must meet at each node")


def pack_pieces(
    pieces: DataFrame, settings: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, replacing any columns of those names.

    Every row is placed exactly once, including duplicates. Offsets within a sequence are contiguous from 0. Pieces of
    equal length are placed in read order. A null length is treated as 0, and a length that is negative or exceeds the
    capacity raises an error. Other columns are passed through, and empty input produces no sequences.
    """
    items = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        *named_columns(
            length="coalesce(bigint(length), 0)", item="monotonically_increasing_id()"
        ),
    )
    with TemporaryTables(pieces.sparkSession) as tables:
        # Materialize the generated ids so that they, and every later step, stay deterministic if a task is retried.
        items = tables.store(items)
        num_groups = max(1, math.ceil(items.count() / settings.group_rows))
        packed = materialize(
            _pack_nodes(
                assign(items, node=f"pmod(xxhash64(item), {num_groups})"), settings
            )
        )
    if num_groups > 1:
        packed = _apply_bin_moves(
            packed,
            merge_bins(_select_underfull_bins(packed, settings), num_groups, settings),
        )
    return packed.select("piece.*", *named_columns(sequence_id="host"), "offset")


def merge_bins(bins: DataFrame, num_nodes: int, settings: PackingConfig) -> DataFrame:
    """Merge underfull ``(node, item, length)`` bins and return ``(item, host, offset)`` for those moved into another bin.

    Nodes are numbered from 0 to ``num_nodes - 1``. Each node's bins must come from best-fit packing, so that at most
    one is half empty. When ``fan_in`` nodes are merged, at most that many bins can move, and target bins of equal load
    are interchangeable. A task therefore needs only ``fan_in`` bins per load to match best fit over all bins, and the
    rest skip the packing step.
    """
    with TemporaryTables(bins.sparkSession) as tables:
        bins, moves = tables.store(bins), bins.selectExpr(
            "item", "item AS host", "0L AS offset"
        ).limit(0)
        while num_nodes > 1:
            num_nodes = math.ceil(num_nodes / settings.fan_in)
            regrouped = assign(bins, node=f"node div {settings.fan_in}")
            candidates = top_per_group(
                regrouped, ["node", "length"], settings.fan_in, ["item"]
            )
            packed = tables.store(_pack_nodes(candidates, settings))
            new_moves = packed.where("item <> host").select(*moves.columns)
            moves = union_by_name([_apply_bin_moves(moves, new_moves), new_moves])
            if num_nodes > 1:
                skipped = regrouped.join(packed, "item", "left_anti")
                bins = tables.replace(
                    bins,
                    union_by_name([skipped, _select_underfull_bins(packed, settings)]),
                )
        return materialize(moves)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build ``(sequence_id, ids, pieces)`` from packed ``tokenize_into_pieces`` rows: concatenated ids and piece positions."""
    grouped = packed.groupBy("sequence_id").agg(
        *named_columns(
            parts="array_sort(collect_list(struct(offset, length, doc_id, piece, ids)))"
        )
    )
    return grouped.select(
        "sequence_id",
        *named_columns(
            ids="aggregate(parts.ids, X'', (joined, part) -> concat(joined, part))",
            pieces="transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length))",
        ),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, largest first, into the fullest bin that fits it. Ties go to the most recently used bin.

    Returns each item's host (the index of the first item in its bin) and its offset within that bin.
    """
    hosts, offsets = np.zeros((2, len(sizes)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit n is set while some bin has exactly n free slots.
    free_space_mask = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        host, free_space = item, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            host = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        hosts[item], offsets[item] = host, capacity - free_space
        bins_by_free_space[free_space - size].append(host)
        free_space_mask |= 1 << free_space - size
    return hosts, offsets


def _pack_nodes(items: DataFrame, settings: PackingConfig) -> DataFrame:
    """Pack ``(node, item, length, ...)`` rows per node, adding each row's ``host``, ``offset`` and bin ``load``."""

    def pack_node(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        item_ids, lengths = to_numpy_columns(table, "item", "length")
        if lengths.min() < 0 or lengths.max() > settings.capacity:
            raise ValueError(
                f"every length must lie between 0 and the capacity of {settings.capacity}"
            )
        hosts, offsets = best_fit_decreasing(lengths, settings.capacity)
        new_columns = {
            "host": item_ids[hosts],
            "offset": offsets,
            "load": np.bincount(hosts, lengths).astype(np.int64)[hosts],
        }
        return pa.table(dict(zip(table.column_names, table.columns)) | new_columns)

    ship_library(items.sparkSession)
    schema = assign(items, host="0L", offset="0L", load="0L").schema.toNullable()
    return items.groupBy("node").applyInArrow(pack_node, schema)


def _select_underfull_bins(packed: DataFrame, settings: PackingConfig) -> DataFrame:
    bins = packed.where(
        f"item = host AND load < {double(settings.capacity * (1 - settings.slack))}"
    )
    return bins.selectExpr("node", "item", "load AS length")


def _apply_bin_moves(df: DataFrame, moves: DataFrame) -> DataFrame:
    """Update ``host`` and ``offset`` for rows whose bin was merged into another bin."""
    joined = df.join(
        moves.selectExpr("item AS host", "host AS new_host", "offset AS shift"),
        "host",
        "left",
    )
    return assign(
        joined, host="coalesce(new_host, host)", offset="offset + zeroifnull(shift)"
    ).select(*df.columns)
