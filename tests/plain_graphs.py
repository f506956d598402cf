"""Reference graph algorithms in plain Python and NumPy, used to validate the distributed implementations."""

from __future__ import annotations

import heapq
import math
import random
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping

import numpy as np
import pyarrow.parquet as pq

# Edge weights keyed by endpoint pair, with the smaller vertex ID first.
Edges = Mapping[tuple[str, str], float]


def read_graph(data_dir: str) -> tuple[list[str], dict[tuple[str, str], float]]:
    """Read the vertices and edges from a data directory."""
    edges = {}
    for edge in (
        pq.read_table(f"{data_dir}/network_edges.parquet")
        .sort_by("edge_id")
        .to_pylist()
    ):
        has_valid_weight = edge["weight"] is not None and 0 < edge["weight"] < math.inf
        edges[tuple(sorted((edge["source_id"], edge["target_id"])))] = (
            edge["weight"] if has_valid_weight else 1.0
        )
    provider_ids = pq.read_table(f"{data_dir}/providers.parquet")[
        "provider_id"
    ].to_pylist()
    return (
        sorted({*provider_ids, *(endpoint for pair in edges for endpoint in pair)}),
        edges,
    )


def build_adjacency(edges: Edges) -> dict[str, dict[str, float]]:
    """Map each vertex to its neighbours and their edge weights, excluding self-loops."""
    adjacency = defaultdict(dict)
    for (a, b), weight in edges.items():
        if a != b:
            adjacency[a][b] = adjacency[b][a] = weight
    return adjacency


def pagerank(
    vertices: list[str], edges: Edges, damping: float = 0.85
) -> dict[str, float]:
    """Compute PageRank by solving its linear system directly."""
    index = {vertex: i for i, vertex in enumerate(vertices)}
    n = len(vertices)
    weights = np.zeros((n, n))
    for (a, b), weight in edges.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(n) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(vertices, np.linalg.solve(coefficients, np.full(n, (1 - damping) / n)))
    )


def betweenness(vertices: list[str], edges: Edges) -> dict[str, float]:
    """Compute betweenness centrality from its definition: the fraction of each pair's shortest paths through a vertex."""
    index = {vertex: i for i, vertex in enumerate(vertices)}
    n = len(vertices)
    adjacency = build_adjacency(edges)
    distance = np.full((n, n), np.inf)
    path_counts = np.eye(n)
    for row, source in enumerate(vertices):
        distance[row, row] = 0
        queue = [(0, source)]
        while queue:
            current_distance, vertex = heapq.heappop(queue)
            if current_distance > distance[row, index[vertex]]:
                continue
            for neighbour, weight in adjacency[vertex].items():
                length = current_distance + max(round(weight * 1e6), 1)
                cell = (row, index[neighbour])
                if length < distance[cell]:
                    distance[cell], path_counts[cell] = length, 0
                    heapq.heappush(queue, (length, neighbour))
                if length == distance[cell]:
                    path_counts[cell] += path_counts[row, index[vertex]]
    centrality = {}
    for vertex, i in index.items():
        fractions = (
            np.outer(path_counts[:, i], path_counts[i])
            / np.maximum(path_counts, 1)
            * (distance[:, i, None] + distance[i] == distance)
        )
        fractions[i, :] = fractions[:, i] = 0
        centrality[vertex] = fractions.sum() / max((n - 1) * (n - 2), 1)
    return centrality


def modularity(edges: Edges, membership: Mapping[str, Hashable]) -> float:
    """Compute the weighted modularity of a partition."""
    total_weight = sum(edges.values())
    volumes = Counter()
    for pair, weight in edges.items():
        for endpoint in pair:
            volumes[membership[endpoint]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if membership[a] == membership[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def sequential_louvain(edges: Edges, seed: int = 42) -> dict[str, str]:
    """Run Louvain: move one vertex at a time until modularity stops improving, then recurse on the contracted graph."""
    adjacency = build_adjacency(edges)
    degree = Counter()
    for pair, weight in edges.items():
        for endpoint in pair:
            degree[endpoint] += weight
    membership = {vertex: vertex for vertex in degree}
    volumes = dict(degree)
    total_volume = sum(degree.values())
    visit_order = random.Random(seed).sample(sorted(degree), len(degree))
    moved = True
    while moved:
        moved = False
        for vertex in visit_order:
            volumes[membership[vertex]] -= degree[vertex]
            weight_to = Counter({membership[vertex]: 1e-9})
            for neighbour, weight in adjacency[vertex].items():
                weight_to[membership[neighbour]] += weight
            best = max(
                weight_to,
                key=lambda community: weight_to[community]
                - degree[vertex] * volumes[community] / total_volume,
            )
            moved |= best != membership[vertex]
            membership[vertex] = best
            volumes[best] += degree[vertex]
    if len(set(membership.values())) == len(membership):
        return membership
    contracted_edges = Counter()
    for (a, b), weight in edges.items():
        contracted_edges[tuple(sorted((membership[a], membership[b])))] += weight
    parent_membership = sequential_louvain(contracted_edges, seed)
    return {
        vertex: parent_membership[community] for vertex, community in membership.items()
    }


def components(vertices: Iterable[str], edges: Edges) -> dict[str, str]:
    """Map each vertex to a representative of its connected component."""
    adjacency, roots = build_adjacency(edges), {}
    for start in vertices:
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in roots:
                roots[vertex] = start
                stack += adjacency[vertex]
    return roots
