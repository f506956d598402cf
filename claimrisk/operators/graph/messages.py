"""Iterative, Pregel-style message passing along directed arcs.

The arcs are partitioned once and cached. Each step joins the vertex state to them and aggregates by receiving vertex,
which leaves the new state partitioned for the next join: one shuffle per step, of combined messages only. The arcs of
a hub (high-degree vertex) are salted across all tasks, and its state is replicated to each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession

from claimrisk.functions.sql import assign, named_columns
from claimrisk.operators.joins import SALT_COLUMN, KeySalter, union_by_name
from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.runtime.sessions import (
    derive_session,
    estimate_partitions,
    get_shuffle_partitions,
)

# Computes the next state from one step's messages.
Step = Callable[[DataFrame], DataFrame]


def create_loop_session(spark: SparkSession, rows_per_step: int) -> SparkSession:
    """Create a session tuned for an iterative algorithm that processes about ``rows_per_step`` rows per step."""
    settings = {
        # A fixed partition count and join strategy keep arcs and state co-partitioned from step to step.
        "spark.sql.shuffle.partitions": str(estimate_partitions(spark, rows_per_step)),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Reuse one compiled class across steps, and delete a step's shuffle files as soon as it is checkpointed.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # The JVM does not JIT-compile larger methods, which is slower than skipping whole-stage codegen.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Each task has messages for too many vertices to fit the aggregation's small first-level hash map.
        "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
        # Constraint propagation is slow over a chain of joins and infers no filters here.
        "spark.sql.constraintPropagation.enabled": "false",
        # Let isEmpty() scan all partitions in a single job.
        "spark.sql.limit.initialNumPartitions": str(
            estimate_partitions(spark, rows_per_step)
        ),
    }
    return derive_session(spark, settings)


def partition_id_expr(vertex_col: str, num_partitions: int) -> str:
    """Return a SQL expression for the ID of the partition that receives a vertex's messages."""
    return f"pmod(hash({vertex_col}), {num_partitions})"


@dataclass(frozen=True)
class Arcs:
    """Directed arcs ``(id, neighbour, ...)`` that join to vertex state on ``keys``."""

    rows: DataFrame
    keys: Sequence[str]
    salt: KeySalter | None
    # Grouping the output of ``by_receiver`` by these columns and ``id`` avoids a shuffle.
    place: ClassVar[tuple[str, ...]] = ()

    @classmethod
    def of(cls, rows: DataFrame, max_rows: int, keys: Sequence[str] = ("id",)) -> Arcs:
        """Detect the hubs in ``rows`` and salt their arcs. ``max_rows`` is an upper bound on the row count."""
        return cls(rows, keys, KeySalter.measure(rows, "id", max_rows)).holding(rows)

    def holding(self, rows: DataFrame) -> Arcs:
        """Return a copy with different arcs between the same vertices, salted on the same hubs."""
        return replace(
            self, rows=self.salt.scatter(rows, "neighbour") if self.salt else rows
        )

    def pinned(self, tables: TemporaryTables) -> Arcs:
        """Persist the arcs partitioned by join key, so that ``send`` never reshuffles them."""
        return replace(self, rows=tables.pin(self.rows, self._join_keys))

    def send(self, state: DataFrame) -> DataFrame:
        """Join ``state`` to the arcs, returning one row per arc with a matching ``id`` and the columns of both."""
        replicated_state = self.salt.replicate(state) if self.salt else state
        return self.rows.join(
            replicated_state.hint("shuffle_hash"), self._join_keys
        ).drop(SALT_COLUMN)

    def by_receiver(
        self, messages: DataFrame, *extra_keys: str | Column
    ) -> GroupedData:
        """Group messages by their receiver, aliased as ``id``, and by any ``extra_keys``."""
        if self.salt is None:
            # Without hubs, a vertex's messages fit in a task, and one shuffle serves this step and the next join.
            messages = messages.repartition(
                *("neighbour" if key == "id" else key for key in self.keys)
            )
        return messages.groupBy(*named_columns(id="neighbour"), *extra_keys)

    def settle(
        self,
        state: DataFrame,
        step_fn: Step,
        active_condition: str,
        steps_per_job: int,
        tables: TemporaryTables,
    ) -> DataFrame:
        """Iterate ``send`` and ``step_fn`` to convergence, when no row of the state matches ``active_condition``.

        Each job runs ``steps_per_job`` steps and writes a checkpoint that replaces the previous one.
        """
        state = tables.checkpoint(self._states(state, step_fn, steps_per_job)[-1])
        while not state.where(active_condition).isEmpty():
            previous_state = state
            state = tables.checkpoint(self._states(state, step_fn, steps_per_job)[-1])
            tables.discard(previous_state)
        return state

    def spread(
        self, state: DataFrame, step_fn: Step, tables: TemporaryTables
    ) -> DataFrame:
        """Iterate ``send`` and ``step_fn`` until the state is empty, and return the union of every step's output."""
        states = [tables.store(step_fn(self.send(state)))]
        while not states[-1].isEmpty():
            states.append(tables.store(step_fn(self.send(states[-1]))))
        return union_by_name(states)

    def _states(
        self, state: DataFrame, step_fn: Step, num_steps: int
    ) -> list[DataFrame]:
        return [state := step_fn(self.send(state)) for _ in range(num_steps)]

    @property
    def _join_keys(self) -> list[str]:
        return [*self.keys, SALT_COLUMN] if self.salt else [*self.keys]


@dataclass(frozen=True)
class PartitionedArcs(Arcs):
    """Arcs partitioned by receiver, for messages that cannot be combined map-side.

    Messages are never shuffled. Instead, a vertex's state is sent once to each partition listed for it in ``routes``.
    """

    routes: DataFrame
    place: ClassVar[tuple[str, ...]] = ("inbox",)

    @classmethod
    def unless_split(cls, arcs: Arcs, tables: TemporaryTables) -> Arcs:
        """Persist ``arcs`` partitioned by receiver, or by sender if there are hubs, whose messages would overload a task."""
        if arcs.salt:
            return arcs.pinned(tables)
        num_partitions = get_shuffle_partitions(arcs.rows.sparkSession)
        rows = tables.pin_numbered(
            assign(arcs.rows, inbox=partition_id_expr("neighbour", num_partitions)),
            num_partitions,
            "inbox",
        )
        routes = tables.pin(
            rows.groupBy("id").agg(*named_columns(inboxes="collect_set(inbox)")), ["id"]
        )
        return cls(rows, arcs.keys, None, routes)

    def holding(self, rows: DataFrame) -> Arcs:
        return Arcs(rows, self.keys, None)

    def send(self, state: DataFrame) -> DataFrame:
        replicated_state = assign(
            self.routes.join(state.hint("shuffle_hash"), "id"), inbox="explode(inboxes)"
        ).drop("inboxes")
        routed_state = replicated_state.repartitionById(
            get_shuffle_partitions(self.rows.sparkSession), "inbox"
        )
        return self.rows.join(routed_state.hint("shuffle_hash"), ["inbox", *self.keys])

    def by_receiver(
        self, messages: DataFrame, *extra_keys: str | Column
    ) -> GroupedData:
        return messages.groupBy("inbox", *named_columns(id="neighbour"), *extra_keys)
