"""Count overlaps between intervals without a pairwise self-join.

Time is divided into aligned (dyadic) cells of 1, 2, 4, ... units. An interval decomposes into at most two cells of each
size, and a point lies in one cell of each size. Two intervals overlap if and only if one starts inside the other, so
per-cell counts and one equi-join are sufficient. The work per interval is logarithmic in the maximum interval length,
and a skewed key is distributed across its cells. Only intervals with a different label nearby are decomposed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimrisk.functions.sql import assign, named_columns, explode_rows
from claimrisk.operators.joins import join_groups
from claimrisk.runtime.scratch import TemporaryTables, materialize
from claimrisk.runtime.sessions import get_shuffle_partitions


def find_cross_label_overlaps(intervals: DataFrame, key: str, label: str) -> DataFrame:
    """Return the distinct ``(key, label, start, stop)`` that overlap intervals with the same key and a different label.

    ``overlapping`` counts those intervals, including duplicates, and ``other_labels`` counts their distinct labels.
    Intervals are half-open, with integer bounds and ``start < stop``. None of the four columns may be null.
    """
    interval_cols = [key, label, "start", "stop"]
    with TemporaryTables(intervals.sparkSession) as tables:
        deduplicated = tables.store(
            intervals.groupBy(*interval_cols).agg(*named_columns(copies="count(*)"))
        )
        key_aggs = named_columns(
            size="count(*)",
            levels="length(bin(max(stop - start)))",
            mixed=f"min({label}) < max({label})",
        )
        multi_label_keys = tables.store(
            deduplicated.groupBy(key).agg(*key_aggs).where("mixed")
        )
        multi_label_intervals = join_groups(
            deduplicated,
            multi_label_keys,
            key,
            "inner",
            size="size",
            row_key="start, stop",
        )
        candidates = tables.store(
            _filter_overlap_candidates(
                multi_label_intervals.select(*interval_cols, "copies", "levels"),
                key,
                label,
            )
        )
        # A fixed partition count stops Spark from coalescing partitions whose input is small but whose output is large.
        num_partitions = get_shuffle_partitions(intervals.sparkSession)
        levelled = assign(
            candidates.repartition(num_partitions, key, "start"),
            level="explode(sequence(0, levels - 1))",
        )
        # An overlapping interval either starts within this one, or starts strictly earlier and is still open.
        query_cells = _cells(
            levelled,
            {
                "starts": _covering_cell_exprs("start"),
                "goes_on": [_containing_cell_expr("start")],
            },
        )
        index_cells = _cells(
            levelled,
            {
                "starts": [_containing_cell_expr("start")],
                "goes_on": _covering_cell_exprs("start + 1"),
            },
        )
        join_keys = [key, "level", "role", "cell"]
        joined = query_cells.repartition(num_partitions, *join_keys).join(
            _count_intervals_per_cell(index_cells, join_keys, label), join_keys
        )
        overlap_cols = named_columns(
            others=f"total - zeroifnull(by_label[{label}])", labels="map_keys(by_label)"
        )
        per_interval = (
            joined.select(*interval_cols, *overlap_cols)
            .where("others > 0")
            .groupBy(*interval_cols)
        )
        other_labels = (
            f"bigint(size(array_except(flatten(collect_list(labels)), array({label}))))"
        )
        return materialize(
            per_interval.agg(
                *named_columns(overlapping="sum(others)", other_labels=other_labels)
            )
        )


def _filter_overlap_candidates(intervals: DataFrame, key: str, label: str) -> DataFrame:
    """Keep the intervals that share one of their key's largest cells with a different label. Each spans at most three."""
    cells_expr = "explode(sequence(shiftright(start, levels - 1), shiftright(stop - 1, levels - 1)))"
    cell_window = f"OVER (PARTITION BY {key}, cell)"
    flagged = assign(
        assign(intervals, cell=cells_expr),
        shared=f"min({label}) {cell_window} < max({label}) {cell_window}",
    )
    return flagged.where("shared").select(*intervals.columns).distinct()


def _count_intervals_per_cell(
    offered: DataFrame, cell: list[str], label: str
) -> DataFrame:
    """Count each cell's intervals as a ``total`` and a ``by_label`` map. One row per label would fan out the join."""
    counts = offered.groupBy(*cell, label).agg(*named_columns(copies="sum(copies)"))
    by_label = f"map_from_entries(collect_list(struct({label}, copies)))"
    return counts.groupBy(*cell).agg(
        *named_columns(total="sum(copies)", by_label=by_label)
    )


def _containing_cell_expr(point: str) -> str:
    return f"shiftright({point}, level)"


def _covering_cell_exprs(start: str) -> list[str]:
    """Return expressions for this level's cells that lie in ``[start, stop)`` while their parent does not; null if none."""
    start_cell = f"-shiftright(-({start}), level)"
    stop_cell = _containing_cell_expr("stop")
    boundary_cells = {start_cell: start_cell, stop_cell: f"{stop_cell} - 1"}
    return [
        f"if({start_cell} < {stop_cell} AND pmod({boundary}, 2) = 1, {cell}, NULL)"
        for boundary, cell in boundary_cells.items()
    ]


def _cells(levelled: DataFrame, by_role: dict[str, list[str]]) -> DataFrame:
    cell_rows = (
        {"role": f"'{role}'", "cell": expr}
        for role, exprs in by_role.items()
        for expr in exprs
    )
    return levelled.select("*", explode_rows(*cell_rows)).where("cell IS NOT NULL")
