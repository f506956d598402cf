"""Build the undirected provider graph from reported links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimrisk.functions.numbers import coalesce_zero, round_columns, total
from claimrisk.functions.sql import assign, named_columns, explode_rows
from claimrisk.operators.joins import generate_member_pairs, union_by_name
from claimrisk.runtime.scratch import materialize

_CANONICAL_ENDPOINTS = {
    "src": "least(source_id, target_id)",
    "dst": "greatest(source_id, target_id)",
}


@dataclass(frozen=True)
class Graph:
    """Materialized results of ``deduplicate_edges`` and ``compute_degrees``, with statistics for planning algorithms."""

    edges: DataFrame
    vertices: DataFrame
    vertex_count: int
    isolated_count: int
    edge_count: int
    max_weight: float


def deduplicate_edges(links: DataFrame) -> DataFrame:
    """Return one edge ``(src, dst, weight, relationship)`` per unordered pair of endpoints, with ``src <= dst``.

    All values come from the link with the highest ``edge_id``, or the highest weight if that column is absent.
    Weights that are not positive, finite numbers default to 1.
    """
    weight = "if(weight > 0 AND weight < double('inf'), weight, 1D)"
    relationship = "coalesce(relationship, 'unknown')"
    order_key = (
        "edge_id" if "edge_id" in links.columns else f"struct({weight}, {relationship})"
    )
    aggregations = named_columns(
        weight=f"max_by({weight}, {order_key})",
        relationship=f"max_by({relationship}, {order_key})",
    )
    return links.groupBy(*named_columns(**_CANONICAL_ENDPOINTS)).agg(*aggregations)


def compute_degrees(edges: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute the degrees and ``max_weight`` of every provider and edge endpoint. Self-loops count twice."""
    endpoints = edges.selectExpr("explode(array(src, dst)) AS provider_id", "weight")
    vertex_rows = union_by_name([endpoints, providers.select("provider_id")])
    return vertex_rows.groupBy("provider_id").agg(
        *named_columns(
            degree="count(weight)",
            weighted_degree=total("weight"),
            is_isolated="count(weight) = 0",
            is_listed="count(weight) < count(*)",
            max_weight=coalesce_zero("max(weight)"),
        )
    )


def build_graph(links: DataFrame, providers: DataFrame) -> Graph:
    """Build a graph whose vertices are all providers and all link endpoints."""
    edges = materialize(deduplicate_edges(links))
    vertices = materialize(compute_degrees(edges, providers))
    aggregations = named_columns(
        vertex_count="count(*)",
        isolated_count="count_if(is_isolated)",
        edge_count=f"{total('degree')} div 2",
        max_weight=coalesce_zero("max(max_weight)"),
    )
    return Graph(edges, vertices, **vertices.agg(*aggregations).first().asDict())


def build_shared_patient_links(claims: DataFrame, links: DataFrame) -> DataFrame:
    """Return provider pairs that billed for the same patient, with the shared count and whether ``links`` has the pair."""
    visits = claims.select("patient_id", "provider_id").dropna().distinct()
    provider_pairs = generate_member_pairs(visits, "patient_id", "provider_id")
    grouped_pairs = union_by_name(
        [provider_pairs, links.select(*named_columns(**_CANONICAL_ENDPOINTS))]
    ).groupBy("src", "dst")
    pair_counts = grouped_pairs.agg(
        *named_columns(
            shared_patients="count(patient_id)",
            is_reported="count(patient_id) < count(*)",
        )
    )
    return pair_counts.where("shared_patients > 0")


def to_directed_arcs(edges: DataFrame, **column_exprs: str) -> DataFrame:
    """Expand each edge into two arcs ``(id, neighbour)``, one per direction, with the given columns."""
    directions = explode_rows(
        {"id": "src", "neighbour": "dst"}, {"id": "dst", "neighbour": "src"}
    )
    return edges.select(directions, *named_columns(**column_exprs))


def nodes(vertices: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return every vertex with its degree, plus its name, state, label, risk score and community from ``attributes``."""
    enriched = vertices.select("provider_id", "degree").join(
        attributes, "provider_id", "left"
    )
    return enriched.selectExpr(
        "provider_id",
        "coalesce(provider_name, left(provider_id, 10)) AS provider_name",
        "coalesce(state, 'Unknown') AS state",
        "is_fraud IS TRUE AS is_fraud",
        f"{coalesce_zero('ensemble_score')} AS ensemble_score",
        "community_id",
        "degree",
    )


def format_nodes(graph_nodes: DataFrame) -> DataFrame:
    """Round the risk scores in the result of ``nodes`` for output."""
    return assign(graph_nodes, **round_columns(4, "ensemble_score"))


def format_edges(edges: DataFrame) -> DataFrame:
    """Round the edge weights for output."""
    return assign(edges, **round_columns(2, "weight"))
