"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimrisk.functions.sql import assign, identifier, named_columns
from claimrisk.runtime.scratch import materialize
from claimrisk.runtime.sessions import get_shuffle_partitions

# A key with more rows than this session setting is salted across all tasks.
HOT_KEY_ROWS_CONF = "spark.claimrisk.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = "100000"
# Only this many of the most frequent keys are salted; any other holds under 0.1% of the rows and joins as usual.
MAX_HOT_KEYS = 1_000

# Keys per 64-bit word of the Bloom filter. Reaching the size cap only raises the false positive rate.
BLOOM_KEYS_PER_WORD = 6
MAX_BLOOM_WORDS = 1_000_000

SALT_COLUMN = "_piece"


@dataclass(frozen=True)
class KeySalter:
    """Salts the hot keys on the skewed side of a join and replicates the other side once per salt value."""

    is_hot: Column
    pieces: int

    @classmethod
    def measure(
        cls, rows: DataFrame, key: str, at_most: float = math.inf
    ) -> KeySalter | None:
        """Build a salter for ``key``, or return None if no key is hot. ``at_most`` is an upper bound on the row count."""
        if at_most <= _get_hot_key_threshold(rows):
            return None
        return cls.of_counts(rows.groupBy(key).count(), key, "count")

    @classmethod
    def of_counts(cls, key_counts: DataFrame, key: str, size: str) -> KeySalter | None:
        """Like ``measure``, but use the precomputed row count per key in the ``size`` column of ``key_counts``."""
        hot_keys_df = (
            key_counts.where(f"{size} > {_get_hot_key_threshold(key_counts)}")
            .orderBy(F.desc(size))
            .select(key)
        )
        hot_keys = [_literal(row[key]) for row in hot_keys_df.take(MAX_HOT_KEYS)]
        if not hot_keys:
            return None
        return cls(
            F.col(key).isin(hot_keys) | F.isnull(key),
            get_shuffle_partitions(key_counts.sparkSession),
        )

    def scatter(self, rows: DataFrame, hash_exprs: str) -> DataFrame:
        """Add the salt column, derived from a hash of ``hash_exprs`` so that it is deterministic across task retries."""
        salt = F.expr(f"int(pmod(xxhash64({hash_exprs}), {self.pieces}))")
        return rows.withColumn(SALT_COLUMN, F.when(self.is_hot, salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys once per salt value."""
        max_salt = F.when(self.is_hot, self.pieces - 1).otherwise(0)
        return lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    row_key: str,
    keys_from: DataFrame | None = None,
    at_most: float = math.inf,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per ``key``, handling any skew in the join key.

    A lookup table under the broadcast threshold needs no shuffle. For a larger one, the keys are counted and hot keys
    are salted by ``row_key``: narrow columns that distinguish the rows. No other column is read to compute the salt.
    ``keys_from`` is an optional cheaper DataFrame with the same keys as ``rows`` to count them on. ``at_most`` is an
    upper bound on the row count; if it is low enough, counting is skipped.
    """
    keys_df = rows if keys_from is None else keys_from
    skip_salting = at_most <= _get_hot_key_threshold(rows) or fits_broadcast(lookup_df)
    return _salted_join(
        rows,
        lookup_df,
        key,
        how,
        row_key,
        None if skip_salting else KeySalter.measure(keys_df, key),
    )


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, how: str, *, size: str, row_key: str
) -> DataFrame:
    """Like ``lookup_join``, for materialized ``groups`` whose ``size`` column already holds the row count per key."""
    salter = None if fits_broadcast(groups) else KeySalter.of_counts(groups, key, size)
    return _salted_join(rows, groups, key, how, row_key, salter)


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``key`` in the materialized ``lookup_df``.

    ``rows`` is not shuffled. Only a Bloom filter of bounded size is broadcast, in which each key sets four bits of one
    word. Rows with equal keys end up in the same output. The key must have the same type on both sides.
    """
    num_words = min(lookup_df.count() // BLOOM_KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom_exprs = {"_word": f"pmod(shiftright(_hash, 24), {num_words})", "_mask": mask}
    probe_df, build_df = (
        assign(assign(side, _hash=f"xxhash64({key})"), **bloom_exprs)
        for side in (rows, lookup_df)
    )
    bloom_filter = build_df.groupBy("_word").agg(*named_columns(_bits="bit_or(_mask)"))
    joined = probe_df.join(F.broadcast(bloom_filter), "_word", "left")
    columns = list(map(identifier, rows.columns))
    might_match = F.expr("(zeroifnull(_bits) & _mask) = _mask")
    return joined.where(might_match).selectExpr(*columns), joined.where(
        ~might_match
    ).selectExpr(*columns)


def apply_bloom_filter(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` to reduce the shuffle in an inner join on ``key`` to the materialized ``lookup_df``."""
    return (
        rows
        if fits_broadcast(lookup_df)
        else split_by_bloom_filter(rows, lookup_df, key)[0]
    )


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    row_key: str,
    salter: KeySalter | None,
) -> DataFrame:
    if salter is None:
        joined = rows.join(lookup_df, key, how)
    else:
        # Include the partition ID in the salt so that exact duplicates are spread out too.
        salted = salter.scatter(rows, f"spark_partition_id(), {row_key}")
        joined = salted.join(salter.replicate(lookup_df), [key, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )
    ordered_columns = dict.fromkeys([*rows.columns, *joined.columns])
    return joined.selectExpr(*map(identifier, ordered_columns))


def with_group_aggregates(
    rows: DataFrame,
    group_col: str,
    member_col: str,
    at_most: float = math.inf,
    **agg_exprs: str,
) -> DataFrame:
    """Add the aggregates of each row's group as columns. ``at_most`` is an upper bound on the row count.

    A window function processes each group in a single task, so it is used only when there are too few rows for any
    group to be hot.
    """
    if at_most <= _get_hot_key_threshold(rows):
        return assign(
            rows,
            **{
                name: f"{sql} OVER (PARTITION BY {group_col})"
                for name, sql in agg_exprs.items()
            },
        )
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = assign(rows, **{SALT_COLUMN: f"pmod(xxhash64({member_col}), {num_salts})"})
    per_group = salted.groupBy(group_col).agg(
        *named_columns(**agg_exprs, _pieces=f"collect_set({SALT_COLUMN})")
    )
    per_salt = per_group.select(
        group_col, *agg_exprs, *named_columns(**{SALT_COLUMN: "explode(_pieces)"})
    )
    return salted.join(per_salt, [group_col, SALT_COLUMN]).drop(SALT_COLUMN)


def generate_member_pairs(
    members: DataFrame, group_col: str, member_col: str, tile_size: int = 256
) -> DataFrame:
    """Return ``(group_col, src, dst)`` with ``src < dst`` for each pair of members that share a group.

    The input must list each membership once. Use this only when the pairs themselves are the required output. A large
    group is split into blocks of about ``tile_size`` members and each pair of blocks gets its own join key, so the
    self-join is spread over all tasks and no task has to hold the whole group.
    """
    members = materialize(members.select(group_col, member_col))
    group_sizes = members.groupBy(group_col).count().where("count > 1")
    block_counts = group_sizes.select(
        group_col, *named_columns(blocks=f"int(ceil(count / {tile_size}))")
    )
    tiled = assign(
        lookup_join(members, block_counts, group_col, "inner", row_key=member_col),
        own=f"pmod(hash({member_col}), blocks)",
        other="explode(sequence(0, blocks - 1))",
    )
    join_keys = [group_col, "src_block", "dst_block"]
    # A fixed partition count stops Spark from coalescing partitions whose input is small but whose output is not.
    num_partitions = get_shuffle_partitions(members.sparkSession)
    left = tiled.select(
        group_col, *named_columns(src=member_col, src_block="own", dst_block="other")
    )
    right = tiled.select(
        group_col, *named_columns(dst=member_col, src_block="other", dst_block="own")
    )
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.where("src < dst").select(group_col, "src", "dst")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    rows = union_by_name(summaries)
    return rows.agg(
        *named_columns(
            **{column: f"any_value({column}, true)" for column in rows.columns}
        )
    )


def _literal(key: object) -> Column:
    if isinstance(key, Row):
        return F.struct(
            *(_literal(value).alias(name) for name, value in key.asDict().items())
        )
    return F.lit(key)


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, DEFAULT_HOT_KEY_ROWS))
