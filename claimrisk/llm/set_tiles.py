"""All-pairs comparison of the sets in each bucket, in tiles of bounded size.

A bucket's sets are partitioned into blocks, and a tile ``(bucket, low, high)`` compares two blocks, or one block with
itself. Tiles emit link counts and spanning edges rather than individual similar pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimrisk.functions.sql import assign
from claimrisk.llm.arrays import RaggedArray
from claimrisk.llm.batches import Columns, map_groups, to_numpy_columns
from claimrisk.llm.shingles import intersection_sizes


@dataclass(frozen=True)
class TileSets:
    """The sets to compare in a batch of tiles, with their ``sizes``.

    The intersection size of two sets is the number of ``tokens`` they share plus the ``unlisted`` count of each.
    Pairs that share one of their ``earlier`` buckets have already been counted there.
    """

    tokens: RaggedArray
    sizes: np.ndarray
    unlisted: np.ndarray
    earlier: RaggedArray | None = None


def links_in_tiles(
    df: DataFrame,
    start_block: str,
    stop_block: str,
    read_sets: Callable[[pa.RecordBatch], TileSets],
    threshold: float,
) -> DataFrame:
    """Return ``(id, root, links)`` per tile and linked set: its smallest reachable id and its count of new neighbors.

    ``df`` must have ``(bucket, block, id, copies)`` and any columns that ``read_sets`` needs. Each row is compared with
    the blocks in ``[start_block, stop_block)``, both SQL expressions. Neighbors are weighted by their ``copies``.
    """
    block_pairs = assign(
        df.where(f"{start_block} < {stop_block}"),
        other=f"explode(sequence({start_block}, {stop_block} - 1))",
    )
    tiles = assign(
        block_pairs, low="least(block, other)", high="greatest(block, other)"
    ).drop("other")

    def compare_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        return _compare_tiles(batch, bounds, read_sets(batch), threshold)

    return map_groups(
        tiles,
        ["bucket", "low", "high"],
        compare_batch,
        "id long, root long, links long",
    )


def _compare_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, sets: TileSets, threshold: float
) -> Columns:
    ids, copies, block, low, high = to_numpy_columns(
        batch, "id", "copies", "block", "low", "high"
    )
    roots = ids.copy()
    links = np.zeros(len(ids), np.int64)
    is_linked = np.zeros(len(ids), bool)
    for start, stop in pairwise(bounds.tolist()):
        local_left, local_right = (
            np.flatnonzero(block[start:stop] == side[start]) for side in (low, high)
        )
        left = start + local_left
        right = start + local_right
        intersections = intersection_sizes(
            sets.tokens.rows(start, stop), local_left, local_right
        )
        intersections += sets.unlisted[left, None] + sets.unlisted[right]
        is_similar = (
            intersections / (sets.sizes[left, None] + sets.sizes[right] - intersections)
            >= threshold
        )
        is_similar = np.triu(is_similar, 1) if low[start] == high[start] else is_similar
        if not is_similar.any():
            continue
        is_linked[left[is_similar.any(axis=1)]] = is_linked[
            right[is_similar.any(axis=0)]
        ] = True
        roots[start:stop] = _min_reachable_ids(
            ids[start:stop], local_left, local_right, is_similar
        )
        if sets.earlier is not None:
            is_similar &= (
                intersection_sizes(
                    sets.earlier.rows(start, stop), local_left, local_right
                )
                == 0
            )
        links[left] += is_similar @ copies[right]
        links[right] += copies[left] @ is_similar
    return {"id": ids[is_linked], "root": roots[is_linked], "links": links[is_linked]}


def _min_reachable_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray, is_similar: np.ndarray
) -> np.ndarray:
    order = np.argsort(ids)
    labels = np.argsort(order).astype(np.int32)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        for nodes, neighbors, adjacency in (
            (left, right, is_similar),
            (right, left, is_similar.T),
        ):
            labels[nodes] = np.minimum(
                labels[nodes],
                np.where(adjacency, labels[neighbors], len(ids)).min(axis=1),
            )
        labels = labels[order[labels]]
    return ids[order[labels]]
