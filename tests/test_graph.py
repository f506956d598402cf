"""Tests for the distributed graph algorithms against hand-computed values and reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from claimrisk.operators.graph import communities, core, paths
from claimrisk.operators.graph.components import connected_components
from claimrisk.operators.graph.messages import (
    Arcs,
    PartitionedArcs,
    create_loop_session,
)
from claimrisk.plans.communities import community_brokers
from claimrisk.runtime import files
from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.runtime.sessions import derive_session, bind_to_session
from claimrisk.sources.tables import load
from tests import plain_graphs
from tests.support import make_dataframe, physical_plan, table, values


def links(*rows):
    return [
        {"edge_id": i, "source_id": a, "target_id": b, "weight": weight}
        for i, (a, b, weight) in enumerate(rows)
    ]


def make_graph(spark, edges, partitions=1):
    rows = links(*((*pair, weight) for pair, weight in edges.items()))
    return core.build_graph(
        table(spark, "network_edges", rows).repartition(partitions),
        table(spark, "providers", []),
    )


def get_vertices(edges):
    return sorted({endpoint for pair in edges for endpoint in pair})


def generate_edge_case_graph(size=70):
    """Generate a graph with a hub adjacent to a third of the vertices, many tied paths, a self-loop and a separate component."""
    rng = random.Random(3)
    vertices = [f"v{i:03d}" for i in range(size)]
    pairs = [sorted(rng.sample(vertices, 2)) for _ in range(2 * size)] + [
        ("hub", vertex) for vertex in vertices[::3]
    ]
    edges = {tuple(pair): rng.choice([0.1, 0.2, 0.3]) for pair in pairs}
    return edges | {("hub", "hub"): 2.0, ("x", "y"): 1.0, ("y", "z"): 1e-9}


def group_by_community(membership):
    groups = defaultdict(list)
    for vertex, community in sorted(membership.items()):
        groups[community].append(vertex)
    return groups


def assert_good_partition(membership, vertices, edges):
    component_by_vertex = plain_graphs.components(vertices, edges)
    assert sorted(membership) == vertices
    for community_id, members in group_by_community(membership).items():
        assert (
            community_id == members[0]
            and len({component_by_vertex[member] for member in members}) == 1
        )
    reference_modularity = plain_graphs.modularity(
        edges, plain_graphs.sequential_louvain(edges)
    )
    assert plain_graphs.modularity(edges, membership) >= reference_modularity - 0.02


def reference_brokers(membership, edges):
    expected = {}
    for members in group_by_community(membership).values():
        expected |= plain_graphs.betweenness(
            members, {pair: w for pair, w in edges.items() if set(pair) <= {*members}}
        )
    return expected


def test_iteration_keeps_one_checkpoint_and_survives_cache_and_shuffle_file_loss(spark):
    """Simulate executor loss after each job: the cache is unpersisted and the loop session removes shuffle files."""
    chain_df = bind_to_session(
        make_dataframe(spark, id=range(9), neighbour=range(1, 10)),
        create_loop_session(spark, 100),
    )

    class SpyTemporaryTables(TemporaryTables):
        paths = []

        def checkpoint(self, state):
            checkpointed_df = super().checkpoint(state)
            self.paths.append(self._own_paths[checkpointed_df])
            return checkpointed_df

    def propagate(messages_df):
        arcs.rows.unpersist(blocking=True)
        return messages_df.selectExpr("neighbour AS id").distinct()

    with SpyTemporaryTables(spark) as tables:
        arcs = Arcs.of(chain_df, 9).pinned(tables)
        assert arcs.settle(
            chain_df.where("id = 0").select("id"), propagate, "id < 9", 3, tables
        ).collect() == [(9,)]
        assert [files.exists(spark, path) for path in tables.paths] == [
            False,
            False,
            True,
        ]
    assert not any(files.exists(spark, path) for path in tables.paths)


@pytest.mark.overlapped
def test_connected_components_with_long_chain_and_hub(crowded):
    chain = [f"c{i}" for i in random.Random(4).sample(range(300), 300)]
    edges = generate_edge_case_graph() | dict.fromkeys(pairwise(chain), 1.0)
    actual = values(
        connected_components(make_graph(crowded, edges).edges), "component", "id"
    )
    assert actual == plain_graphs.components(get_vertices(edges), edges)


def test_deduplicate_edges_keeps_max_weight_without_an_order_column(spark):
    raw_edges_df = table(
        spark,
        "network_edges",
        links(("a", "b", 3), ("b", "a", 2), ("a", "b", math.inf)),
    )
    assert core.deduplicate_edges(raw_edges_df.drop("edge_id")).collect() == [
        ("a", "b", 3, "unknown")
    ]


@pytest.mark.overlapped
def test_shortest_path_search_stores_one_tile_per_block_pair_instead_of_one_row_per_arc(
    spark,
):
    small_block_session = derive_session(spark, {paths.BLOCK_VERTICES_CONF: "10"})
    edges = {
        (a, b): 1.0 + a * b % 3 for a, b in combinations(range(30), 2) if (a + b) % 4
    }
    src, dst = zip(*edges)
    edges_df = make_dataframe(
        small_block_session, src=src, dst=dst, weight=edges.values()
    )
    vertices_df = make_dataframe(
        small_block_session,
        id=range(30),
        position=range(30),
        mass=[1] * 30,
        weight=[1] * 30,
    )
    with TemporaryTables(small_block_session) as tables:
        search = paths.ShortestPathSearch.over(edges_df, vertices_df, 1, tables)
        assert search.arcs.rows.where("batch = 0").count() == 9
        actual = values(
            search.dependencies(paths.assign_source_batches(vertices_df, 0, 1), tables),
            "total",
            "id",
        )
    expected = plain_graphs.betweenness(get_vertices(edges), edges)
    assert actual == pytest.approx(
        {vertex: centrality * 29 * 28 for vertex, centrality in expected.items()},
        rel=1e-9,
        abs=0,
    )


def attach_trees(edges, count):
    """Return the edges extended with ``count`` new vertices in pendant trees, half of them attached to one vertex."""
    rng = random.Random(5)
    vertices = get_vertices(edges)
    extended_edges = dict(edges)
    for i in range(count):
        vertices.append(f"z{i:04d}")
        extended_edges["v001" if i % 2 else rng.choice(vertices[:-1]), vertices[-1]] = (
            rng.choice([0.1, 5.0])
        )
    return extended_edges


def test_partitioned_arcs_shuffle_vertex_state_but_not_messages(spark):
    ids, neighbours = zip(*combinations(range(12), 2))
    loop_session = create_loop_session(spark, 100)
    arcs_df = make_dataframe(loop_session, id=ids, neighbour=neighbours)
    state_df = make_dataframe(loop_session, id=range(12), side=[0, 1] * 6)
    with TemporaryTables(spark) as tables:
        arcs = PartitionedArcs.unless_split(Arcs.of(arcs_df, len(ids)), tables)
        counts_df = arcs.by_receiver(arcs.send(state_df), "side").count()
        plan_above_join, join_node, _ = physical_plan(counts_df).partition(
            "ShuffledHashJoin [inbox"
        )
        assert (
            join_node
            and "Exchange" not in plan_above_join
            and "hashpartitioning(inbox" not in physical_plan(counts_df)
        )
        actual = {(row.id, row.side): row["count"] for row in counts_df.collect()}
    assert actual == Counter(
        (receiver, sender % 2) for sender, receiver in zip(ids, neighbours)
    )


def test_ring_matches_community_with_largest_overlap_then_smallest_id(spark):
    membership_df = make_dataframe(spark, provider_id="abcdefg", community_id="YYXXXXZ")
    providers_df = make_dataframe(
        spark,
        provider_id="abcdeg",
        is_fraud=[True] * 4 + [False, True],
        fraud_ring_id=[0] * 6,
    )
    assert communities.evaluate_ring_recovery(
        membership_df, providers_df
    ).collect() == [(0, 5, "X", 4, 2, 0.4, 0.5, True)]


def test_suspicious_community_requires_over_30_percent_fraud_and_at_least_three_members(
    spark,
):
    members_df = make_dataframe(
        spark,
        community_id="A" * 10 + "BBBCC",
        is_fraud=[True] * 3 + [False] * 9 + [True] * 3,
    )
    suspicious_flags = values(
        communities.compute_fraud_stats(members_df), "is_suspicious", "community_id"
    )
    assert suspicious_flags == {"A": False, "B": True, "C": False}
