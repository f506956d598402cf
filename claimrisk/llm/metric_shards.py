"""The upper levels of an M-tree, stored as Spark tables: a hierarchy of bounding balls whose leaves hold the shards.

All vectors start in the root cell. A cell too large for one shard is split by fitting routers (k-means centroids) on
a sample and assigning each vector to the nearest one. This repeats level by level. Each cell stores its covering
radius ``r`` around its router ``c``, so ``q . c + |q| * r`` is an upper bound on its scores for a query ``q``.
Sampling only affects how tight the bounds are, because radii are computed over all vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimrisk.functions.sql import assign, named_columns
from claimrisk.llm.batches import (
    Columns,
    map_groups,
    map_with_side_input,
    to_numpy_columns,
)
from claimrisk.llm.vectors import (
    TOLERANCE,
    to_padded_matrices,
    row_norms,
    to_vector_column,
)
from claimrisk.operators.joins import join_groups, union_by_name
from claimrisk.runtime.scratch import TemporaryTables

SAMPLE_ROWS_PER_ROUTER = 32
# A cell above this fraction of its parent's size holds duplicates that routers cannot split, so it is hash-partitioned.
_MAX_SPLIT_RATIO = 0.9
_KMEANS_ITERATIONS = 4

# Takes a batch of queries and the children of their current cell, and returns the (query, child) index pairs to visit.
RoutingStrategy = Callable[
    [pa.RecordBatch, pa.RecordBatch], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class ShardLayout:
    """Approximate number of vectors per shard, queries per block and vectors per leaf page.

    A cell is split into at most ``fanout`` children.
    """

    shard_rows: int = 16_384
    block_rows: int = 8_192
    page_rows: int = 256
    fanout: int = 128


@dataclass(frozen=True)
class MetricShards:
    """One materialized ``(parent, cell, router, radius, longest, shards)`` table per level; inner cells have no shards.

    A cell's id is its path from the root. A shard's id is its cell id plus a shard number.
    """

    levels: list[DataFrame]
    layout: ShardLayout

    @classmethod
    def deal(
        cls, rows: DataFrame, layout: ShardLayout, tables: TemporaryTables
    ) -> tuple[MetricShards, DataFrame]:
        """Partition materialized ``(id, vec_id, vector)`` rows with unique ids into shards.

        Returns the cell hierarchy and the ``(shard, vec_id, vector)`` assignments.
        """
        num_rows = rows.count()
        if num_rows <= layout.shard_rows:
            return cls([], layout), rows.select(
                *named_columns(shard=_shard_id("''", "0")), "vec_id", "vector"
            )
        levels = []
        sharded_dfs = []
        pending_df = assign(rows, parent="''", size=f"{num_rows}L")
        while not levels or not levels[-1].where("shards = 0").isEmpty():
            assigned_df, cells = _split_cells(pending_df, layout, tables)
            levels.append(cells)
            sizes_df = cells.select("cell", "size", "shards")
            joined_df = join_groups(
                assigned_df, sizes_df, "cell", "inner", size="size", row_key="id"
            )
            shard_expr = _shard_id("cell", "pmod(xxhash64(id), shards)")
            sharded_dfs.append(
                joined_df.where("shards > 0").select(
                    *named_columns(shard=shard_expr), "vec_id", "vector"
                )
            )
            pending_df = joined_df.where("shards = 0").selectExpr(
                "id", "vec_id", "vector", "cell AS parent", "size"
            )
        return cls(levels, layout), union_by_name(sharded_dfs)

    def most_promising(self, queries: DataFrame, tables: TemporaryTables) -> DataFrame:
        """Assign each materialized ``(id, vector, ...)`` query the ``shard`` reached via its top-scoring routers."""
        return assign(
            self._descend(queries, _select_best_router, tables),
            shard=_shard_id("cell", "0"),
        ).drop("cell", "shards")

    def within_reach(self, queries: DataFrame, tables: TemporaryTables) -> DataFrame:
        """Replicate each materialized query to every ``shard`` whose score upper bound reaches its ``floor``."""
        exploded_df = assign(
            self._descend(queries, _select_cells_by_bound, tables),
            number="explode(sequence(0, shards - 1))",
        )
        return assign(exploded_df, shard=_shard_id("cell", "number")).drop(
            "cell", "shards", "number"
        )

    def _descend(
        self, queries: DataFrame, choose: RoutingStrategy, tables: TemporaryTables
    ) -> DataFrame:
        frontier_df = assign(queries, cell="''", shards=f"{int(not self.levels)}L")
        leaf_dfs = []
        for cells in self.levels:
            leaf_dfs.append(frontier_df.where("shards > 0"))
            pending_df = frontier_df.where("shards = 0").select(
                *queries.columns, *named_columns(parent="cell")
            )
            route = partial(_route_to_children, choose)
            schema = frontier_df.schema.toNullable()
            frontier_df = map_with_side_input(
                pending_df,
                cells,
                "parent",
                route,
                schema,
                limit=self.layout.block_rows,
                tables=tables,
            )
        return union_by_name([*leaf_dfs, frontier_df])


def _shard_id(cell_expr: str, number_expr: str) -> str:
    return f"concat({cell_expr}, '#', {number_expr})"


def _split_cells(
    rows: DataFrame, layout: ShardLayout, tables: TemporaryTables
) -> tuple[DataFrame, DataFrame]:
    """Split each ``parent`` cell of ``size`` rows; return the rows assigned to child cells, and the child cells."""
    sample = rows.where(
        f"pmod(xxhash64(parent, id), size) < {layout.fanout * SAMPLE_ROWS_PER_ROUTER}"
    )
    schema = "parent string, parent_size long, cell string, router array<double>"
    routers = tables.store(
        map_groups(sample, ["parent"], partial(_fit_routers, layout), schema)
    )
    schema = "id long, vec_id long, vector array<double>, cell string, distance double, length double"
    assigned_df = map_with_side_input(
        rows,
        routers,
        "parent",
        _assign_to_nearest_cell,
        schema,
        limit=layout.block_rows,
        tables=tables,
    )
    stats_df = assigned_df.groupBy("cell").agg(
        *named_columns(size="count(*)", radius="max(distance)", longest="max(length)")
    )
    should_split = (
        f"size > {layout.shard_rows} AND size <= {_MAX_SPLIT_RATIO} * parent_size"
    )
    num_shards_expr = f"if({should_split}, 0L, ceil(size / {layout.shard_rows}))"
    return assigned_df, tables.store(
        assign(stats_df.join(routers, "cell"), shards=num_shards_expr)
    )


def _fit_routers(
    layout: ShardLayout, sample: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    (vectors,), (ids, sizes) = to_padded_matrices(sample["vector"]), to_numpy_columns(
        sample, "id", "size"
    )
    parent_indices, cells, routers = [], [], []
    for start, stop in pairwise(bounds.tolist()):
        # Target half a shard per child, so that most children fit despite uneven cluster sizes.
        num_clusters = min(layout.fanout, -(-2 * sizes[start] // layout.shard_rows))
        routers.append(
            _fit_centroids(vectors[start + np.argsort(ids[start:stop])], num_clusters)
        )
        parent_indices += [start] * len(routers[-1])
        cells += [
            f"{sample['parent'][start]}/{index}" for index in range(len(routers[-1]))
        ]
    return {
        "parent": sample["parent"].take(parent_indices),
        "parent_size": sizes[parent_indices],
        "cell": pa.array(cells),
        "router": to_vector_column(np.concatenate(routers)),
    }


def _fit_centroids(vectors: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit at most ``max_clusters`` centroids with k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(0)
    centroids = [vectors[0]]
    min_distances = row_norms(vectors - vectors[0])
    while len(centroids) < max_clusters and min_distances.any():
        weights = (min_distances / min_distances.max()) ** 2
        centroids.append(rng.choice(vectors, p=weights / weights.sum()))
        min_distances = np.minimum(min_distances, row_norms(vectors - centroids[-1]))
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _nearest_router(vectors, np.array(centroids))
        centroids = [
            vectors[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)
        ]
    return np.array(centroids)


def _nearest_router(vectors: np.ndarray, routers: np.ndarray) -> np.ndarray:
    return (2 * vectors @ routers.T - row_norms(routers) ** 2).argmax(axis=1)


def _assign_to_nearest_cell(rows: pa.RecordBatch, children: pa.RecordBatch) -> Columns:
    vectors, routers = to_padded_matrices(rows["vector"], children["router"])
    nearest = _nearest_router(vectors, routers)
    return {
        **{name: rows[name] for name in ("id", "vec_id", "vector")},
        "cell": children["cell"].take(nearest),
        "distance": row_norms(vectors - routers[nearest]),
        "length": row_norms(vectors),
    }


def _route_to_children(
    choose: RoutingStrategy, queries: pa.RecordBatch, children: pa.RecordBatch
) -> Columns:
    query_indices, child_indices = choose(queries, children)
    query_columns = {
        name: queries[name].take(query_indices)
        for name in queries.column_names
        if name != "parent"
    }
    return query_columns | {
        name: children[name].take(child_indices) for name in ("cell", "shards")
    }


def _select_best_router(
    queries: pa.RecordBatch, children: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    vectors, routers = to_padded_matrices(queries["vector"], children["router"])
    return np.arange(len(vectors)), (vectors @ routers.T).argmax(axis=1)


def _select_cells_by_bound(
    queries: pa.RecordBatch, children: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    vectors, routers = to_padded_matrices(queries["vector"], children["router"])
    norms, (radii, max_norms) = row_norms(vectors)[:, None], to_numpy_columns(
        children, "radius", "longest"
    )
    upper_bounds = np.minimum(vectors @ routers.T + norms * radii, norms * max_norms)
    is_pruned = (
        upper_bounds + TOLERANCE * norms * (max_norms + radii)
        < queries["floor"].to_numpy()[:, None]
    )
    return np.nonzero(~is_pruned)
