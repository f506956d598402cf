"""Exact weighted betweenness centrality within each community.

Nearly all communities are small, and each of those is processed as one group after a single shuffle. A large community
is never collected into one task. It is split into connected components, which are small again when the community is
just the providers sharing a placeholder code. Components that are still large use the distributed search in ``paths``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimrisk.functions.numbers import coalesce_zero, safe_ratio
from claimrisk.functions.sql import named_columns
from claimrisk.operators.graph import paths
from claimrisk.operators.graph.betweenness import path_shares
from claimrisk.operators.graph.communities import internal_edges, with_community_size
from claimrisk.operators.graph.components import connected_components
from claimrisk.operators.graph.core import to_directed_arcs
from claimrisk.operators.joins import lookup_join, union_by_name
from claimrisk.runtime.scratch import materialize

# A subgraph with at most this many non-isolated vertices runs in one task, in about a second and a few megabytes.
MAX_SMALL_SUBGRAPH_SIZE = 300


def community_betweenness(
    edges: DataFrame,
    membership: DataFrame,
    max_small_size: int = MAX_SMALL_SUBGRAPH_SIZE,
) -> DataFrame:
    """Return each member with its community size and its normalized betweenness over intra-community edges."""
    community_edges = internal_edges(
        edges.select("src", "dst", "weight"), membership
    ).where("src <> dst")
    totals = _compute_betweenness_totals(
        community_edges.withColumnRenamed("community_id", "part"),
        max_small_size,
        connected=False,
    )
    scored = with_community_size(membership).join(totals, "provider_id", "left")
    normalized_betweenness = safe_ratio(
        coalesce_zero("total"), "(community_size - 1D) * (community_size - 2)"
    )
    return scored.selectExpr(
        "provider_id",
        "community_id",
        "community_size",
        f"{normalized_betweenness} AS betweenness",
    )


def _compute_betweenness_totals(
    edges: DataFrame, max_small_size: int, connected: bool
) -> DataFrame:
    """Return unnormalized betweenness as ``(provider_id, total)`` for vertex-disjoint subgraphs keyed by ``part``."""
    edges = materialize(edges)
    vertices = to_directed_arcs(edges, part="part").select("id", "part").distinct()
    subgraph_sizes = materialize(
        vertices.groupBy("part").agg(*named_columns(linked="count(*)"))
    )
    small_subgraphs = subgraph_sizes.where(f"linked BETWEEN 3 AND {max_small_size}")
    small_totals = _compute_small_subgraph_totals(
        lookup_join(edges, small_subgraphs, "part", "left_semi", row_key="src, dst")
    )
    large_subgraphs = subgraph_sizes.where(f"linked > {max_small_size}")
    if large_subgraphs.isEmpty():
        return small_totals
    remaining_edges = materialize(
        lookup_join(edges, large_subgraphs, "part", "inner", row_key="src, dst")
    )
    if connected:
        members = lookup_join(
            vertices, large_subgraphs, "part", "left_semi", row_key="id"
        ).toDF("id", "component")
        return union_by_name(
            [small_totals, path_shares(remaining_edges, materialize(members))]
        )
    component_edges = lookup_join(
        remaining_edges.select("src", "dst", "weight"),
        connected_components(remaining_edges).toDF("src", "part"),
        "src",
        row_key="dst",
    )
    return union_by_name(
        [
            small_totals,
            _compute_betweenness_totals(
                component_edges, max_small_size, connected=True
            ),
        ]
    )


def _compute_small_subgraph_totals(edges: DataFrame) -> DataFrame:
    """Return ``(provider_id, total)`` for small subgraphs, using Floyd-Warshall and Brandes' dependency accumulation.

    Matrices have one row per source and one column per vertex.
    """

    def compute_betweenness(subgraph: pa.Table) -> pa.Table:
        members, endpoints = np.unique(
            np.concatenate([subgraph["src"], subgraph["dst"]]), return_inverse=True
        )
        src, dst = endpoints.reshape(2, -1)
        sources = np.arange(len(members))
        edge_length = np.full((len(members), len(members)), np.inf)
        edge_length[src, dst] = edge_length[dst, src] = subgraph["length"]

        distance = np.where(np.eye(len(members), dtype=bool), 0, edge_length)
        for pivot in sources:
            np.minimum(
                distance, distance[:, pivot, None] + distance[pivot], out=distance
            )
        nearest_first = np.argsort(distance).T[1:]

        def get_predecessor_mask(targets: np.ndarray) -> np.ndarray:
            target_distance = distance[sources, targets, None]
            return (
                (distance + edge_length[targets] == target_distance)
                & (distance < target_distance)
                & np.isfinite(target_distance)
            )

        path_counts = np.eye(len(members))
        for targets in nearest_first:
            path_counts[sources, targets] = (
                path_counts * get_predecessor_mask(targets)
            ).sum(axis=1)
        dependency = np.zeros_like(path_counts)
        for targets in nearest_first[::-1]:
            dependency_per_path = (1 + dependency[sources, targets]) / np.maximum(
                path_counts[sources, targets], 1
            )
            dependency += (
                get_predecessor_mask(targets)
                * path_counts
                * dependency_per_path[:, None]
            )
        dependency[sources, sources] = 0
        return pa.table({"provider_id": members, "total": dependency.sum(axis=0)})

    edges_with_length = edges.select(
        "part", "src", "dst", *named_columns(length=paths.EDGE_LENGTH_EXPR)
    )
    return edges_with_length.groupBy("part").applyInArrow(
        compute_betweenness, "provider_id string, total double"
    )
