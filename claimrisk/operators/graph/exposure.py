"""Distance from each vertex to a set of flagged vertices, using multi-source breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimrisk.functions.numbers import safe_ratio
from claimrisk.functions.sql import assign, double, named_columns
from claimrisk.operators.exclusions import flag_excluded
from claimrisk.operators.graph.core import Graph, to_directed_arcs
from claimrisk.operators.graph.messages import Arcs, create_loop_session
from claimrisk.operators.joins import union_by_name
from claimrisk.runtime.scratch import TemporaryTables, materialize
from claimrisk.runtime.sessions import bind_to_session

STEPS_PER_JOB = 4


def compute_exclusion_exposure(graph: Graph, exclusions: DataFrame) -> DataFrame:
    """Compute each vertex's distance to the nearest excluded vertex, and its excluded neighbours' count and weight share.

    ``hops`` ignores edge weights, and ties for ``nearest_excluded_id`` are broken by the smallest ID. Both are null
    if no excluded vertex is reachable. Self-loops are ignored, and fraud labels are not used.
    """
    spark = graph.edges.sparkSession
    arc_count = 2 * graph.edge_count + graph.vertex_count
    loop_session = create_loop_session(spark, arc_count)
    with TemporaryTables(spark) as tables:
        flagged = flag_excluded(
            graph.vertices.selectExpr("provider_id AS id"),
            exclusions,
            "id",
            row_key=None,
        )
        vertices = tables.store(flagged, loop_session)
        # Scale weights down only as much as needed to keep their sums from overflowing.
        scaled_weight = f"weight / {double(max(1.0, graph.max_weight / 1e280))}"
        neighbour_arcs = to_directed_arcs(
            bind_to_session(graph.edges.where("src <> dst"), loop_session),
            weight=scaled_weight,
        )
        self_loops = vertices.selectExpr("id", "id AS neighbour", "0D AS weight")
        arcs = Arcs.of(union_by_name([neighbour_arcs, self_loops]), arc_count).pinned(
            tables
        )
        direct_exposure = arcs.by_receiver(arcs.send(vertices)).agg(
            *named_columns(
                is_excluded="bool_or(is_excluded AND id = neighbour)",
                excluded_neighbours="count_if(is_excluded AND id <> neighbour)",
                excluded_weight_share=safe_ratio(
                    "sum(if(is_excluded, weight, 0D))", "sum(weight)"
                ),
            )
        )
        nearest = find_nearest_sources(arcs, vertices.where("is_excluded"), tables)
        exposure = direct_exposure.join(nearest, "id", "left").selectExpr(
            *(
                "id AS provider_id",
                "is_excluded",
                "hops",
                "source AS nearest_excluded_id",
            ),
            *("excluded_neighbours", "excluded_weight_share"),
        )
        return materialize(exposure, spark)


def find_nearest_sources(
    arcs: Arcs, sources: DataFrame, tables: TemporaryTables
) -> DataFrame:
    """Return ``(id, hops, source)`` with each reachable vertex's nearest source, breaking ties by the smallest ID.

    ``arcs`` must include a self-loop on every vertex to carry its state between steps. Only frontier vertices (those
    reached in the last step) message their neighbours, so every other arc is shuffled once, regardless of step count.
    """

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        active_messages = assign(
            messages.where("is_new OR id = neighbour"), is_told="id <> neighbour"
        )
        aggregations = named_columns(
            best="min(struct(hops + int(is_told) AS hops, source))",
            is_new="bool_and(is_told)",
        )
        return (
            arcs.by_receiver(active_messages)
            .agg(*aggregations)
            .select("id", "best.*", "is_new")
        )

    initial_state = sources.select(
        "id", *named_columns(hops="0", source="id", is_new="true")
    )
    return arcs.settle(
        initial_state, aggregate_messages, "is_new", STEPS_PER_JOB, tables
    ).drop("is_new")
