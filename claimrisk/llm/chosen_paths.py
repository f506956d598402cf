"""Bucket similar sets with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each run assigns every set a path of tokens sampled from it. Sets with the same path go to the same bucket. A bucket
that is still large is split again along several longer paths, unless its sets are so similar that splitting would not
save work. The number of runs is derived from the target recall. Runs are independent, so they share their shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from claimrisk.functions.sql import assign, named_columns
from claimrisk.operators.joins import join_groups, apply_bloom_filter, union_by_name
from claimrisk.runtime.scratch import TemporaryTables

SAMPLED_TOKENS = 128
TOKENS_PER_SPLIT = 4
MAX_RUNS = 2_000


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold, target recall and size limits for the similarity join.

    A pair exactly at ``threshold`` is found with probability ``recall`` even if all its buckets are split ``resplits``
    more times; any other similar pair is found with higher probability. Buckets of up to ``small_bucket`` sets are not
    split. A task compares two blocks, each limited to about ``block_sets`` sets and ``block_tokens`` shingles.
    Near-duplicates are handled as a separate group if there are more than ``group_sets`` of them.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    small_bucket: int = 512
    group_sets: int = 24
    block_sets: int = 1_024
    block_tokens: int = 500_000
    resplits: int = 3
    seed: int = 42

    @property
    def branches(self) -> int:
        """The branching factor for large buckets, chosen so a similar pair collides in two branches on average."""
        return math.ceil(2 / self.threshold**TOKENS_PER_SPLIT)

    @property
    def runs(self) -> int:
        """The number of runs needed to reach the target recall."""
        matches = np.arange(SAMPLED_TOKENS + 1)
        combinations = np.array(
            [float(math.comb(SAMPLED_TOKENS, count)) for count in matches]
        )
        # For each number of matching sampled tokens: the probability that a pair has that many and is not yet found.
        miss_prob = (
            combinations
            * self.threshold**matches
            * (1 - self.threshold) ** (SAMPLED_TOKENS - matches)
        )
        collision_prob = hit_prob = (matches / SAMPLED_TOKENS) ** TOKENS_PER_SPLIT
        for _ in range(self.resplits):
            hit_prob = collision_prob * (1 - (1 - hit_prob) ** self.branches)
        for runs in range(1, MAX_RUNS + 1):
            miss_prob *= 1 - hit_prob
            if miss_prob.sum() <= 1 - self.recall:
                return runs
        raise ValueError(
            f"{MAX_RUNS} runs do not reach a recall of {self.recall} at a threshold of {self.threshold}"
        )


def assign_buckets(
    sets: DataFrame, config: ChosenPathConfig, tables: TemporaryTables
) -> DataFrame:
    """Return an ``(id, bucket, sets, tokens)`` row per leaf bucket of each materialized ``(id, size, sample)`` set."""
    return union_by_name(
        [
            level.select("id", "bucket", "sets", "tokens")
            for level in _iter_levels(sets, config, tables)
        ]
    )


def _split_buckets(
    members: DataFrame, branches: int, tables: TemporaryTables
) -> tuple[DataFrame, DataFrame]:
    """Extend each member's path along several branches. Return the members and the buckets with two or more sets.

    The current path determines which sampled token comes next, so all sets in a bucket use the same sample position.
    The bucket id is a hash of the member ids, so buckets that contain the same sets collapse into one.
    """
    children = members.select(
        "id",
        "size",
        "sample",
        *named_columns(
            parent="path",
            parent_sets="sets",
            branch=f"explode(sequence(1, {branches}))",
        ),
    )
    children = assign(children, path="xxhash64(parent, branch)")
    next_token = f"substr(sample, 2 * int(pmod(path, {SAMPLED_TOKENS})) + 1, 2)"
    for _ in range(TOKENS_PER_SPLIT):
        children = assign(children, path=f"xxhash64(path, {next_token})")
    agg_cols = named_columns(
        sets="count(*)", tokens="sum(size)", bucket="bit_xor(xxhash64(id))"
    )
    buckets = (
        children.groupBy("path", "parent", "parent_sets")
        .agg(*agg_cols)
        .where("sets > 1")
    )
    return children.select("id", "path"), tables.store(buckets)


def _iter_levels(
    sets: DataFrame, config: ChosenPathConfig, tables: TemporaryTables
) -> Iterator[DataFrame]:
    samples = sets.select("id", "size", "sample")
    members, buckets = _split_buckets(
        assign(samples, path=f"{config.seed}L", sets="0L"), config.runs, tables
    )
    for splits_left in range(config.resplits, -1, -1):
        candidates = apply_bloom_filter(members, buckets, "path")
        level = tables.store(
            join_groups(candidates, buckets, "path", "inner", size="sets", row_key="id")
        )
        oversized = level.where(f"sets > {config.small_bucket}")
        if not splits_left or oversized.isEmpty():
            yield level
            return
        yield level.where(f"sets <= {config.small_bucket}")
        members, buckets = _split_buckets(
            oversized.join(samples, "id"), config.branches, tables
        )
        pair_counts = buckets.groupBy("parent", "parent_sets").agg(
            *named_columns(pairs="sum(pow(sets, 2))")
        )
        dense = tables.store(
            pair_counts.where("pairs > pow(parent_sets, 2) / 2").selectExpr(
                "parent AS path", "parent_sets"
            )
        )
        yield join_groups(
            oversized, dense, "path", "left_semi", size="parent_sets", row_key="id"
        )
        buckets = tables.store(
            buckets.join(dense.selectExpr("path AS parent"), "parent", "left_anti")
        )
        if buckets.isEmpty():
            return
