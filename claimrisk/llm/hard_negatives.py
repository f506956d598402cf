"""Mine hard negatives for contrastive training, using exact scores computed in a residue number system.

A hard negative has a different label from its anchor and scores nearly as high as one of the anchor's positives.
Candidates that score even higher are excluded, as they are likely to be mislabelled positives.

Anchors are partitioned into blocks and candidates into shards, both of bounded size. Each block is cogrouped first
with the shards of the same label to find positives, then with all shards to find negatives. Each task multiplies its
two matrices exactly (see ``residues``) and emits only the top candidates in each anchor's score windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from claimrisk.functions.sql import assign, named_columns
from claimrisk.llm.arrays import lengths_to_offsets, slice_by_weight
from claimrisk.llm.batches import to_numpy_columns
from claimrisk.llm.residues import SCORE_LIMIT, ResidueMatrix
from claimrisk.llm.vectors import (
    checked_score,
    to_padded_matrices,
    select_valid_vectors,
)
from claimrisk.operators.joins import join_groups, union_by_name
from claimrisk.operators.ordering import latest, top_per_group
from claimrisk.runtime.scratch import TemporaryTables, materialize
from claimrisk.runtime.sessions import get_shuffle_partitions
from claimrisk.runtime.shipping import ship_library

# Sized so that a batch of scores stays in the CPU cache during reconstruction and top-k selection.
_SCORES_PER_BATCH = 1 << 17
_SENTINEL_SCORE = -SCORE_LIMIT - 1
_MATCH_COLUMNS = ("anchor_id", "window", "id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives per anchor and negatives per positive, and approximate row counts per task.

    A negative must score between ``lowest_percent`` and ``highest_percent`` of its positive's score, inclusive.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    block_rows: int = 8_192
    shard_rows: int = 8_192


def mine_hard_negatives(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return training triplets as ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both inputs have ``(vec_id, embedding, label)``, with integer labels and components (see
    ``vectors.quantize_embeddings``). Candidates are ranked by descending inner product with the anchor, with ties
    broken by the smaller id. An anchor's positives are the top candidates with the same label and a different id. Each
    positive's negatives are the top candidates with a different label inside its score window, so a positive with a
    negative score has none.

    Rows are dropped if their id, label or vector is null, or if any component is null or non-finite. Shorter vectors,
    including empty ones, are zero-padded. Duplicate candidates are ranked separately; anchors are deduplicated by id,
    keeping the greatest label and vector. Extra columns are ignored, and empty input returns no rows. Components may
    have any magnitude, but an error is raised if a positive's score overflows a long.
    """
    ship_library(candidates.sparkSession)
    with TemporaryTables(candidates.sparkSession) as tables:
        candidates = tables.store(select_valid_vectors(candidates, "label"))
        anchors = tables.store(
            latest(select_valid_vectors(anchors, "label"), ["id"], "label", "vector")
        )
        unbounded_anchors = assign(
            anchors,
            windows=f"array(named_struct('low', -{SCORE_LIMIT}L, 'high', {SCORE_LIMIT}L))",
        )
        positives = _top_candidates_per_window(
            *_assign_label_pools(unbounded_anchors, candidates, tables), True, config
        ).select(
            "anchor_id",
            *named_columns(
                window="item_no - 1L",
                positive_id="id",
                positive_score=checked_score("score"),
            ),
        )
        positives = tables.store(positives)

        percent_expr = "cast(positive_score AS decimal(19)) * {} / 100".format
        low = f"bigint(ceil({percent_expr(config.lowest_percent)}))"
        high = f"bigint(floor({percent_expr(config.highest_percent)}))"
        sorted_windows_expr = (
            f"array_sort(collect_list(struct(window, {low} AS low, {high} AS high)))"
        )
        windows = positives.groupBy(*named_columns(id="anchor_id")).agg(
            *named_columns(windows=sorted_windows_expr)
        )
        negatives = _top_candidates_per_window(
            *_assign_single_pool(tables.store(anchors.join(windows, "id")), candidates),
            False,
            config,
        )
        triplets = positives.join(negatives, ["anchor_id", "window"]).select(
            *(
                "anchor_id",
                "positive_id",
                *named_columns(rank="item_no", negative_id="id"),
            ),
            *("positive_score", *named_columns(negative_score="score")),
        )
        return materialize(triplets)


def _assign_label_pools(
    anchors: DataFrame, candidates: DataFrame, tables: TemporaryTables
) -> list[DataFrame]:
    """Set ``pool`` to the label on both inputs and attach each pool's ``anchors`` and ``rows`` counts."""
    anchors, candidates = (
        assign(df, pool="bigint(label)") for df in (anchors, candidates)
    )
    members = union_by_name(
        [
            anchors.selectExpr("pool", "true AS asks"),
            candidates.selectExpr("pool", "false AS asks"),
        ]
    )
    counts = named_columns(
        size="count(*)", anchors="count_if(asks)", rows="count_if(NOT asks)"
    )
    pools = tables.store(
        members.groupBy("pool").agg(*counts).where("anchors > 0 AND rows > 0")
    )
    return [
        join_groups(df, pools, "pool", "inner", size="size", row_key="id")
        for df in (anchors, candidates)
    ]


def _assign_single_pool(anchors: DataFrame, candidates: DataFrame) -> list[DataFrame]:
    counts = {"anchors": f"{anchors.count()}L", "rows": f"{candidates.count()}L"}
    return [assign(df, pool="0L", **counts) for df in (anchors, candidates)]


def _top_candidates_per_window(
    anchors: DataFrame, candidates: DataFrame, same_label: bool, config: MiningConfig
) -> DataFrame:
    """Return the top candidates in each anchor's pool for each of its score ``windows``, numbered from 0.

    Candidates must have the anchor's label if ``same_label`` is true, and a different label otherwise.
    """

    def group_by_tile(
        df: DataFrame, *extra_columns: str, **tile_exprs: str
    ) -> GroupedData:
        assigned_df = assign(df, **tile_exprs)
        tiles = assigned_df.select(
            "id",
            "label",
            "vector",
            *extra_columns,
            *named_columns(tile="struct(pool, block, shard)"),
        )
        # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
        return tiles.repartition(
            get_shuffle_partitions(df.sparkSession), "tile"
        ).groupBy("tile")

    hash_expr = "pmod(xxhash64(id), {} + 1)".format
    replicate_expr = "explode(sequence(0L, {}))".format
    last_block = f"anchors div {config.block_rows}"
    last_shard = f"rows div {config.shard_rows}"
    anchor_tiles = group_by_tile(
        anchors,
        "windows",
        block=hash_expr(last_block),
        shard=replicate_expr(last_shard),
    )
    candidate_tiles = group_by_tile(
        candidates, block=replicate_expr(last_block), shard=hash_expr(last_shard)
    )
    k = config.positives if same_label else config.negatives
    matches = anchor_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda block, shard: _search_tile(block, shard, same_label, k),
        ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
    )
    return top_per_group(matches, ["anchor_id", "window"], k, [F.desc("score"), "id"])


def _search_tile(
    block: pa.Table, shard: pa.Table, same_label: bool, k: int
) -> pa.Table:
    matches = [np.zeros((len(_MATCH_COLUMNS), 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("id")
        (anchor_ids, anchor_labels), (ids, labels) = (
            to_numpy_columns(table, "id", "label") for table in (block, shard)
        )
        anchors, candidates = ResidueMatrix.of_pair(
            *to_padded_matrices(block["vector"], shard["vector"])
        )
        windows = block["windows"].combine_chunks()
        lows, highs = (
            windows.flatten().field(bound).to_numpy() for bound in ("low", "high")
        )
        window_counts = windows.value_lengths().to_numpy()
        window_offsets = lengths_to_offsets(window_counts)
        for chunk in slice_by_weight(
            np.full(len(block), len(shard)), _SCORES_PER_BATCH
        ):
            scores = anchors.rows(chunk).products(candidates)
            scores[
                ((anchor_labels[chunk, None] == labels) != same_label)
                | (anchor_ids[chunk, None] == ids)
            ] = _SENTINEL_SCORE
            for window in range(window_counts[chunk].max()):
                has_window = window_counts[chunk] > window
                active_ids = anchor_ids[chunk][has_window]
                window_indices = window_offsets[chunk][has_window] + window
                row, column, score = _top_k_in_range(
                    scores[has_window], lows[window_indices], highs[window_indices], k
                )
                matches.append(
                    np.array(
                        [active_ids[row], np.full(len(row), window), ids[column], score]
                    )
                )
    return pa.table(list(np.concatenate(matches, axis=1)), _MATCH_COLUMNS)


def _top_k_in_range(
    scores: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int
) -> np.ndarray:
    """Return the rows, columns and values of each row's top ``k`` scores in range; ties go to the lowest column."""
    remaining = np.where(scores <= highs[:, None], scores, _SENTINEL_SCORE)
    rows = np.arange(len(scores))
    matches = []
    for _ in range(k):
        columns = remaining.argmax(axis=1)
        best_scores = remaining[rows, columns]
        remaining[rows, columns] = _SENTINEL_SCORE
        matches.append(np.array([rows, columns, best_scores])[:, best_scores >= lows])
    return np.concatenate(matches, axis=1)
