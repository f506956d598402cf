"""Exact top-k inner product search using a distributed M-tree.

The upper levels (``metric_shards``) partition the candidates into shards of nearby vectors. Each shard's local tree
(``mtree``) is built once and materialized. A query first searches its most promising shard. The k-th best score there
is a lower bound, used to prune every shard whose covering radius rules out a score that high.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import assign, named_columns
from claimrisk.llm.batches import Columns, map_group_chunks, to_numpy_columns
from claimrisk.llm.metric_shards import ShardLayout, MetricShards
from claimrisk.llm.mtree import MTree
from claimrisk.llm.residues import SCORE_LIMIT
from claimrisk.llm.vectors import (
    checked_score,
    to_padded_matrices,
    select_valid_vectors,
    to_vector_column,
)
from claimrisk.operators.joins import union_by_name
from claimrisk.operators.ordering import top_per_group
from claimrisk.runtime.scratch import TemporaryTables, materialize
from claimrisk.runtime.sessions import get_shuffle_partitions
from claimrisk.runtime.shipping import ship_library

_ENTRY_SCHEMA = "shard string, vec_id long, vector array<double>, page long, child long, radius double, parent_distance double"


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    whole_numbers: bool = False,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top candidates per query, excluding the query's own id.

    Both inputs have ``(vec_id, embedding)``; extra columns are ignored. Ties go to the smaller ``vec_id``. Scores are
    doubles, or exact longs if ``whole_numbers`` is set for integer components (see ``vectors.quantize_embeddings``).
    Components may have any magnitude, but an error is raised if a returned score overflows a long.

    Rows are skipped if their id or vector is null, or if a component is null or non-finite. Shorter vectors, including
    empty ones, are zero-padded. Duplicate candidates are ranked separately, and duplicate queries share one ranking.
    If either input is empty, so is the result.
    """
    with TemporaryTables(candidates.sparkSession) as tables:
        return VectorIndex.build(candidates, tables, layout).search(
            queries, k, whole_numbers
        )


@dataclass(frozen=True)
class VectorIndex:
    """A reusable index consisting of the ``shards`` and the materialized ``entries`` of their M-trees.

    The ``visits`` accumulator counts shard visits by queries, and ``products`` counts inner products computed in shards.
    """

    shards: MetricShards
    entries: DataFrame
    visits: Accumulator[int]
    products: Accumulator[int]

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        tables: TemporaryTables,
        layout: ShardLayout = ShardLayout(),
    ) -> VectorIndex:
        """Index every valid ``(vec_id, embedding)`` row. The index is usable for the lifetime of ``tables``."""
        spark = candidates.sparkSession
        ship_library(spark)
        shards, sharded = MetricShards.deal(
            tables.store(_with_row_id(select_valid_vectors(candidates))), layout, tables
        )
        # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
        by_shard = sharded.repartition(get_shuffle_partitions(spark), "shard").groupBy(
            "shard"
        )
        trees = by_shard.applyInArrow(
            lambda shard: _build_tree(shard, layout.page_rows), _ENTRY_SCHEMA
        )
        return cls(
            shards,
            tables.store(trees),
            *(spark.sparkContext.accumulator(0) for _ in range(2)),
        )

    def search(
        self, queries: DataFrame, k: int, whole_numbers: bool = False
    ) -> DataFrame:
        """Return the top ``k`` indexed rows for each query; see ``top_inner_products``."""
        score_type, min_score = (
            ("long", f"-{SCORE_LIMIT}L")
            if whole_numbers
            else ("double", "double('-inf')")
        )
        with TemporaryTables(queries.sparkSession) as tables:

            def search_shards(visits: DataFrame) -> DataFrame:
                search_fn = partial(_search_shard, k, self.visits, self.products)
                schema = f"query_id long, vec_id long, score {score_type}"
                limit = self.shards.layout.block_rows
                return map_group_chunks(
                    visits,
                    self.entries,
                    "shard",
                    search_fn,
                    schema,
                    weight="1",
                    limit=limit,
                    tables=tables,
                )

            def merge_top_k(*results: DataFrame) -> DataFrame:
                return top_per_group(
                    union_by_name(results), ["query_id"], k, [F.desc("score"), "vec_id"]
                )

            valid_queries = tables.store(
                assign(
                    _with_row_id(select_valid_vectors(queries).distinct()),
                    floor=min_score,
                )
            )
            initial_visits = self.shards.most_promising(valid_queries, tables)
            top_k = merge_top_k(search_shards(initial_visits))
            if self.shards.levels:
                top_k = tables.store(top_k)
                kth_scores = top_k.where(f"item_no = {k}").selectExpr(
                    "query_id AS vec_id", "score"
                )
                bounded_queries = initial_visits.join(
                    kth_scores, "vec_id", "left"
                ).select(
                    "id",
                    "vec_id",
                    "vector",
                    *named_columns(floor="coalesce(score, floor)", searched="shard"),
                )
                remaining_visits = self.shards.within_reach(
                    tables.store(bounded_queries), tables
                ).where("shard <> searched")
                top_k = merge_top_k(top_k, search_shards(remaining_visits))
            score = checked_score("score") if whole_numbers else "score"
            return materialize(
                top_k.select(
                    "query_id",
                    *named_columns(rank="item_no"),
                    "vec_id",
                    *named_columns(score=score),
                )
            )


def _with_row_id(vectors: DataFrame) -> DataFrame:
    """Add a unique row id to partition by, so that duplicate vector ids cannot cause skew."""
    return vectors.select(
        *named_columns(vec_id="id", id="monotonically_increasing_id()"), "vector"
    )


def _build_tree(shard: pa.Table, page_rows: int) -> pa.Table:
    tree = MTree.build(
        *to_numpy_columns(shard, "vec_id"),
        *to_padded_matrices(shard["vector"]),
        page_rows,
    )
    columns = vars(tree) | {"vector": to_vector_column(tree.vector)}
    return pa.table({"shard": pa.repeat(shard["shard"][0], len(tree.page)), **columns})


def _search_shard(
    k: int,
    visits: Accumulator[int],
    products: Accumulator[int],
    block: pa.RecordBatch,
    entries: pa.RecordBatch,
) -> Columns:
    entries, (query_ids, lower_bounds) = entries.sort_by("vec_id"), to_numpy_columns(
        block, "vec_id", "floor"
    )
    queries, vectors = to_padded_matrices(block["vector"], entries["vector"])
    field_names = [field.name for field in fields(MTree) if field.name != "vector"]
    tree = MTree(
        vector=vectors,
        **dict(zip(field_names, to_numpy_columns(entries, *field_names))),
    )
    top_k = tree.search(query_ids, queries, lower_bounds, k)
    visits.add(len(block))
    products.add(top_k.computed)
    is_filled = top_k.entries != top_k.free
    return {
        "query_id": query_ids[np.nonzero(is_filled)[0]],
        "vec_id": tree.vec_id[top_k.entries[is_filled]],
        "score": top_k.scores[is_filled],
    }
