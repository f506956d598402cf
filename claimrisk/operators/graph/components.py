"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Every edge is directed from its larger endpoint to its smaller one. Both steps redirect edges to smaller vertices of
the same component, never adding an edge, until each component is a star centred on its smallest ID. Path lengths halve
in every iteration, so the iteration count grows with the logarithm of a component's size rather than its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimrisk.functions.sql import named_columns, explode_rows
from claimrisk.operators.joins import lookup_join
from claimrisk.runtime.scratch import TemporaryTables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every vertex linked to another by the ``(src, dst)`` edges.

    Each component is identified by its smallest vertex ID.
    """
    with TemporaryTables(edges.sparkSession) as tables:
        oriented_edges = edges.where("src != dst").select(
            *named_columns(high="greatest(src, dst)", low="least(src, dst)")
        )
        current_edges = tables.store(oriented_edges.distinct())
        max_edges = current_edges.count()
        while not _is_star_forest(current_edges):
            current_edges = tables.replace(
                current_edges,
                _small_star(_large_star(current_edges, max_edges), max_edges),
            )
        assignments = explode_rows(
            {"id": "high", "component": "low"}, {"id": "low", "component": "low"}
        )
        return materialize(current_edges.select(assignments).distinct())


def _with_min_neighbour(edges: DataFrame, endpoint: str, max_edges: int) -> DataFrame:
    min_neighbours = edges.groupBy(*named_columns(**{endpoint: "high"})).agg(
        *named_columns(lowest="min(low)")
    )
    return lookup_join(
        edges, min_neighbours, endpoint, row_key="high, low", at_most=max_edges
    )


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint, if that neighbour is smaller still."""
    return _with_min_neighbour(edges, "low", max_edges).select(
        "high", *named_columns(low="coalesce(lowest, low)")
    )


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Keep each vertex's edge to its minimum neighbour, and connect its other smaller neighbours to that minimum."""
    joined = _with_min_neighbour(edges, "high", max_edges)
    return joined.select(
        *named_columns(high="if(low = lowest, high, low)", low="lowest")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        explode_rows({"id": "high", "points": "true"}, {"id": "low", "points": "false"})
    )
    return (
        endpoints.groupBy("id")
        .agg(*named_columns(unsettled="bool_or(points) AND count(*) > 1"))
        .where("unsettled")
        .isEmpty()
    )
