"""Resolve groups of near-duplicates once and remove them from a similarity join, instead of comparing them in every run.

Pages generated from one template collide in nearly every run, each time in a slightly different bucket. Each such group
gets a *pivot*, the shingles present in most of its sets, and each set is encoded as its symmetric difference from it.

A set that lacks ``m`` of the pivot's ``p`` shingles and adds ``x`` has a deviation of ``m + t * x``, where ``t`` is the
threshold. Two sets whose deviations sum to at most ``(1 - t) * p`` are guaranteed to be similar. Sets within half of
that bound form the group's *core*, whose links (similar pairs) are counted without comparison. The other members, the
*fringe*, are compared with all members using only their differences. So are *guests*: non-members that share a bucket
with a member. At that point all links involving a member are known, and the members are removed from all buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import assign, double, named_columns
from claimrisk.llm.arrays import HashIndex, RaggedArray
from claimrisk.llm.batches import (
    PORTION_BYTES,
    Columns,
    map_groups,
    map_group_chunks,
    to_numpy_columns,
)
from claimrisk.llm.chosen_paths import ChosenPathConfig
from claimrisk.llm.set_tiles import TileSets, links_in_tiles
from claimrisk.llm.shingles import shingle_sets
from claimrisk.operators.joins import join_groups, union_by_name
from claimrisk.operators.ordering import top_per_group
from claimrisk.runtime.scratch import TemporaryTables

# Sets sampled per group to choose its pivot by majority vote. A poor pivot adds comparisons but never loses links.
PIVOT_VOTERS = 31
# Safety margin on the bounds, so that floating-point rounding cannot misclassify a pair.
_ROUNDING = 1e-9
_ROLES = ("core", "fringe", "guest")


@dataclass(frozen=True)
class DenseGroups:
    """Resolves dense groups among the materialized ``(id, copies, text, bytes)`` ``texts`` of sets sharing a bucket."""

    texts: DataFrame
    method: ChosenPathConfig
    tables: TemporaryTables

    def take_out(self, memberships: DataFrame) -> tuple[DataFrame, DataFrame] | None:
        """Return the group members' ids and ``(id, root, links)`` for their links, or None if there are no groups."""
        assignments = self._homes(memberships)
        if assignments is None:
            return None
        samples = top_per_group(
            assignments, ["home"], PIVOT_VOTERS, [F.xxhash64("id")]
        ).join(self.texts, "id")
        compute_pivots = partial(_compute_pivots, self.method)
        threshold = self.method.threshold
        pivots = self.tables.store(
            map_groups(
                samples, ["home"], compute_pivots, "home long, pivot array<long>"
            )
        )
        members = self.tables.store(
            self._differences(
                assignments, assign(pivots, reach=double(1 - threshold**2))
            )
        )
        groups = self.tables.store(
            members.groupBy("home").agg(
                *named_columns(members="count(*)", radius="max(distance)")
            )
        )
        if groups.isEmpty():
            return None

        deviation = f"missing + {double(threshold)} * (size(differences) - missing)"
        is_core = (
            f"{deviation} <= {double((1 - threshold) / 2 - _ROUNDING)} * pivot_size"
        )
        labeled_dfs = [assign(members, role=f"if({is_core}, 'core', 'fringe')")]
        guests = self.tables.store(self._visits(memberships, members, groups))
        if not guests.isEmpty():
            # By the triangle inequality for Jaccard distance, a guest farther from the pivot is similar to no member.
            guest_pivots = assign(
                pivots.join(groups, "home"),
                reach=f"radius + {double(1 - threshold + _ROUNDING)}",
            )
            labeled_dfs.append(
                assign(
                    self.tables.store(self._differences(guests, guest_pivots)),
                    role="'guest'",
                )
            )
        return members.select("id"), self.tables.store(
            self._links(union_by_name(labeled_dfs))
        )

    def _homes(self, memberships: DataFrame) -> DataFrame | None:
        """Return ``(id, home)`` for the sets that frequently fall into large buckets, or None if there are none.

        ``home`` is the group id: among the sets sharing those buckets, the id of the one in the most large buckets.
        """
        by_id = memberships.where(
            f"sets > {min(self.method.group_sets, self.method.small_bucket)}"
        ).groupBy("id")
        set_stats = by_id.agg(
            *named_columns(buckets="collect_list(bucket)", largest="max(sets)")
        )
        is_candidate = f"4 * size(buckets) >= {self.method.runs} OR largest > {self.method.small_bucket}"
        candidates = self.tables.store(set_stats.where(is_candidate))
        if candidates.isEmpty():
            return None
        set_buckets = candidates.selectExpr(
            "id",
            "size(buckets) AS crowds",
            "explode(array_distinct(buckets)) AS bucket",
        )
        leaders = set_buckets.groupBy("bucket").agg(
            *named_columns(size="count(*)", leader="max(struct(crowds, id))")
        )
        with_leader = join_groups(
            set_buckets,
            self.tables.store(leaders),
            "bucket",
            "inner",
            size="size",
            row_key="id",
        )
        return self.tables.store(
            with_leader.groupBy("id").agg(*named_columns(home="max(leader).id"))
        )

    def _differences(self, assignments: DataFrame, pivots: DataFrame) -> DataFrame:
        """Encode each ``(id, home)`` within distance ``reach`` of its pivot as its symmetric difference from it."""
        return map_group_chunks(
            assignments.join(self.texts, "id"),
            pivots,
            "home",
            partial(_diff_against_pivot, self.method),
            "home long, id long, copies long, size long, pivot_size long, missing long, distance double,"
            " differences array<long>",
            weight="bytes",
            limit=2 * PORTION_BYTES,
            tables=self.tables,
        )

    def _visits(
        self, memberships: DataFrame, members: DataFrame, groups: DataFrame
    ) -> DataFrame:
        """Return ``(id, home)`` for each guest of each group.

        When two groups share a bucket, the smaller group's members become guests of the larger one.
        """
        with_group_size = join_groups(
            members.select("id", "home"),
            groups,
            "home",
            "inner",
            size="members",
            row_key="id",
        )
        set_buckets = memberships.join(
            with_group_size.selectExpr("id", "struct(members, home) AS own"),
            "id",
            "left",
        )
        buckets = set_buckets.groupBy("bucket").agg(
            *named_columns(
                size="count(*)", grouped="count(own)", hosts="collect_set(own)"
            )
        )
        mixed_buckets = self.tables.store(
            buckets.where("size(hosts) > 1 OR grouped BETWEEN 1 AND size - 1")
        )
        candidates = assign(
            join_groups(
                set_buckets, mixed_buckets, "bucket", "inner", size="size", row_key="id"
            ),
            host="explode(hosts)",
        )
        return (
            candidates.where("own IS NULL OR own < host")
            .select("id", "host.home")
            .distinct()
        )

    def _links(self, labeled_sets: DataFrame) -> DataFrame:
        def num_blocks_expr(role: str) -> str:
            sets = f"count_if(role = '{role}')"
            tokens = f"sum(if(role = '{role}', size(differences), 0))"
            return f"int(ceil(greatest({sets} / {self.method.block_sets}, {tokens} / {self.method.block_tokens})))"

        core_filter = "FILTER (WHERE role = 'core')"
        agg_cols = named_columns(
            sets="count(*)",
            core_copies=f"sum(copies) {core_filter}",
            root=f"min(id) {core_filter}",
        )
        layout = labeled_sets.groupBy("home").agg(
            *agg_cols,
            *named_columns(**{role: num_blocks_expr(role) for role in _ROLES}),
        )
        with_layout = join_groups(
            labeled_sets,
            self.tables.store(layout),
            "home",
            "inner",
            size="sets",
            row_key="id",
        )
        core_links = with_layout.where("role = 'core'").selectExpr(
            "id", "root", "core_copies - copies AS links"
        )

        # Blocks are numbered core first and guests last. Core-core and guest-guest pairs are not compared.
        case_by_role = (
            "CASE role WHEN 'core' THEN {} WHEN 'fringe' THEN {} ELSE {} END".format
        )
        with_blocks = with_layout.select(
            *("id", "copies", "size", "differences"),
            *named_columns(bucket="home", unlisted="pivot_size / 2 - missing"),
            *named_columns(
                block=f"{case_by_role(0, 'core', 'core + fringe')} + pmod(hash(id), {case_by_role(*_ROLES)})"
            ),
            *named_columns(
                first=case_by_role("core", 0, 0),
                stop=f"core + fringe + {case_by_role('guest', 'guest', 0)}",
            ),
        )
        return union_by_name(
            [
                core_links,
                links_in_tiles(
                    with_blocks,
                    "first",
                    "stop",
                    _read_differences,
                    self.method.threshold,
                ),
            ]
        )


def _compute_pivots(
    method: ChosenPathConfig, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    sets = shingle_sets(batch["text"], method.shingle_words)
    pivots = []
    for start, stop in pairwise(bounds.tolist()):
        shingles, counts = np.unique(sets.rows(start, stop).values, return_counts=True)
        pivots.append(shingles[2 * counts > stop - start].view(np.int64))
    return {
        "home": batch["home"].take(bounds[:-1]),
        "pivot": pa.array(pivots, pa.list_(pa.int64())),
    }


def _diff_against_pivot(
    method: ChosenPathConfig, piece: pa.RecordBatch, group: pa.RecordBatch
) -> Columns:
    pivot = group["pivot"].flatten().to_numpy().view(np.uint64)
    index = HashIndex(pivot)
    sets = shingle_sets(piece["text"], method.shingle_words)
    intersection_sizes = np.bincount(
        sets.owners[index.find(sets.values)[0]], minlength=len(piece)
    )
    distances = 1 - intersection_sizes / (
        sets.lengths + len(pivot) - intersection_sizes
    )
    near_rows = np.flatnonzero(distances <= group["reach"][0].as_py())
    differences = [
        np.setxor1d(sets.rows(row, row + 1).values, pivot, True).view(np.int64)
        for row in near_rows
    ]
    return {
        **{name: piece[name].take(near_rows) for name in ("home", "id", "copies")},
        "size": sets.lengths[near_rows],
        "pivot_size": np.full(len(near_rows), len(pivot)),
        "missing": len(pivot) - intersection_sizes[near_rows],
        "distance": distances[near_rows],
        "differences": pa.array(differences, pa.list_(pa.int64())),
    }


def _read_differences(batch: pa.RecordBatch) -> TileSets:
    return TileSets(
        RaggedArray.from_arrow(batch["differences"]),
        *to_numpy_columns(batch, "size", "unlisted"),
    )
