"""Exact ranks, cumulative sums and percentiles that avoid shuffling an entire group to a single task.

A window function sorts each group in a single task. These operators range-partition the rows instead, so a large
group spans many tasks, and offset each partition by the total of the preceding partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.functions.draws import RandomSampler
from claimrisk.functions.sql import assign, double, named_columns
from claimrisk.runtime.scratch import checkpoint

SortOrder = Sequence[str | Column]


def top(df: DataFrame, limit: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based ``item_no`` as second column. Each task emits only its top rows."""
    key_col, *other_cols = df.columns
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias("item_no")
    return df.orderBy(*order_by).limit(limit).select(key_col, row_number, *other_cols)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], limit: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``item_no``.

    Spark pushes limits of up to 1,000 below the shuffle, so a large group is not sent to a single task in full.
    """
    ranked_df = df.withColumn(
        "item_no",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.where(f"item_no <= {limit}")


def latest(df: DataFrame, key_cols: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the last row in ``order_by`` order. Each task shuffles only one row per key."""
    return top_per_group(df, key_cols, 1, [F.desc(column) for column in order_by]).drop(
        "item_no"
    )


def _range_partition(
    df: DataFrame, order_by: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows. Checkpointing fixes the sampled partition bounds for all downstream reads."""
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    return checkpoint(
        assign(
            sorted_df,
            _slice="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )


def _with_partition_offsets(
    partitioned_df: DataFrame, within: Sequence[str], value_expr: str
) -> DataFrame:
    """Add ``_start``, the group's ``value_expr`` sum in earlier partitions, and ``_first``, its first row ID in this one."""
    partitioned_df = assign(
        partitioned_df, _part=f"struct({', '.join(['_slice', *within])})"
    )
    subtotals_df = partitioned_df.groupBy("_part").agg(
        *named_columns(_amount=f"sum({value_expr})", _first="min(_serial)")
    )
    # This window processes only one row per partition and group, regardless of partition size.
    cumulative_window = Window.partitionBy(
        *(f"_part.{column}" for column in within)
    ).orderBy("_part._slice")
    offsets_df = subtotals_df.withColumn(
        "_end", F.sum("_amount").over(cumulative_window)
    )
    return partitioned_df.join(
        offsets_df.selectExpr("_part", "_first", "_end - _amount AS _start"), "_part"
    )


def with_position(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``: the zero-based row number in ``order_by`` order, for each group defined by ``within``."""
    offset_df = _with_partition_offsets(
        _range_partition(df, order_by, within), within, "1"
    )
    return offset_df.select(
        *df.columns, *named_columns(position="_start + _serial - _first")
    )


def with_shuffled_position(
    df: DataFrame, key_col: str, seed: int, salt: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` in a random order determined only by the seed, the salt and the unique ``key_col``."""
    randomized_df = assign(df, _lot=RandomSampler(seed, key_col).bits(salt))
    return with_position(randomized_df, ["_lot", key_col], within).drop("_lot")


def with_exclusive_cumsum(
    df: DataFrame, count_col: str, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``total_before``: the sum of ``count_col`` over the group's preceding rows in ``order_by`` order."""
    offset_df = _with_partition_offsets(
        _range_partition(df, order_by, within), within, count_col
    )
    partition_window = (
        Window.partitionBy("_part")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumsum_df = offset_df.withColumn("_so_far", F.sum(count_col).over(partition_window))
    return cumsum_df.select(
        *df.columns, *named_columns(total_before=f"_start + _so_far - {count_col}")
    )


def exact_percentile(
    df: DataFrame, column: str, quantile: float | Fraction
) -> float | None:
    """Return the exact ``quantile`` of the non-null values with linear interpolation, or None if there are none."""
    # Also sort by source partition ID so that a heavily skewed value can span multiple range partitions.
    non_null_df = assign(df.select(column).dropna(), _read_by="spark_partition_id()")
    sorted_df = _range_partition(non_null_df, [column, "_read_by"], ())
    partition_stats = (
        sorted_df.groupBy("_slice")
        .agg(*named_columns(size="count(*)", first="min(_serial)"))
        .collect()
    )
    if not partition_stats:
        return None
    rank = Fraction(str(quantile)) * (
        sum(partition.size for partition in partition_stats) - 1
    )

    def get_row_id(position: int) -> int:
        for partition in sorted(partition_stats):
            if position < partition.size:
                return partition.first + position
            position -= partition.size
        raise ValueError(f"share must lie between 0 and 1, not {quantile}")

    bounds_df = sorted_df.where(
        f"_serial IN ({get_row_id(math.floor(rank))}, {get_row_id(math.ceil(rank))})"
    )
    bounds = [float(row[column]) for row in bounds_df.collect()]
    return min(bounds) + float(rank % 1) * (max(bounds) - min(bounds))


def compute_upper_cutoff(df: DataFrame, column: str, top_fraction: float) -> float:
    """Return the exact ``1 - top_fraction`` quantile of the non-null values, or 0 if there are none."""
    return exact_percentile(df, column, 1 - Fraction(str(top_fraction))) or 0.0


def flag_top_share(
    scored_df: DataFrame, top_fraction: float = 0.10, score_col: str = "score"
) -> DataFrame:
    """Flag the ``top_fraction`` of scores, adding ``cutoff``, ``anomaly_score`` (score - cutoff) and ``is_anomaly``."""
    cutoff = double(compute_upper_cutoff(scored_df, score_col, top_fraction))
    return assign(
        scored_df,
        cutoff=cutoff,
        anomaly_score=f"{score_col} - {cutoff}",
        is_anomaly=f"{score_col} > {cutoff}",
    )
