"""Metrics for communities, whether detected by an algorithm or assigned from an attribute.

A membership DataFrame has one ``(provider_id, community_id)`` row per member. Providers without a community are omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.numbers import coalesce_zero, safe_ratio, round_columns, total
from claimrisk.functions.sql import assign, double, named_columns
from claimrisk.operators.graph.triangles import local_clustering
from claimrisk.operators.joins import (
    join_groups,
    lookup_join,
    combine_summaries,
    union_by_name,
)
from claimrisk.operators.ordering import top, top_per_group, with_position
from claimrisk.runtime.scratch import materialize

# A community is suspicious if its fraud rate exceeds this threshold and it meets the minimum size.
SUSPICIOUS_FRAUD_RATE = 0.3
MIN_SUSPICIOUS_SIZE = 3
# Maximum number of member IDs listed per community in a report.
MAX_LISTED_MEMBERS = 20


def assign_by_attribute(providers: DataFrame, attribute: str) -> DataFrame:
    """Assign providers to one community per non-null value of ``attribute``, keeping all their columns."""
    return assign(providers, community_id=attribute).where("community_id IS NOT NULL")


def with_community_size(membership: DataFrame) -> DataFrame:
    """Add each member's ``community_size``."""
    sizes = membership.groupBy("community_id").agg(
        *named_columns(community_size="count(*)")
    )
    return lookup_join(membership, sizes, "community_id", row_key="provider_id")


def internal_edges(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Return the edges whose endpoints are in the same community, along with its ``community_id``."""
    joined = edges
    for endpoint in ("src", "dst"):
        lookup = membership.selectExpr(
            f"provider_id AS {endpoint}", f"community_id AS {endpoint}_community"
        )
        joined = lookup_join(
            joined, lookup, endpoint, "inner", row_key="src, dst", keys_from=edges
        )
    return joined.where("src_community = dst_community").selectExpr(
        "src_community AS community_id", *edges.columns
    )


def compute_fraud_stats(
    members: DataFrame,
    flag: str = "is_fraud",
    rate_threshold: float = SUSPICIOUS_FRAUD_RATE,
    min_size: int = MIN_SUSPICIOUS_SIZE,
) -> DataFrame:
    """Compute each community's size and fraud rate. ``flag`` may be the ground-truth label or a model prediction."""
    counts = members.groupBy("community_id").agg(
        *named_columns(community_size="count(*)", fraud_count=f"count_if({flag})")
    )
    rates = assign(counts, fraud_rate="fraud_count / community_size")
    return assign(
        rates,
        is_suspicious=f"fraud_rate > {double(rate_threshold)} AND community_size >= {min_size}",
    )


def compute_cohesion(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Compute each community's density and mean unweighted clustering coefficient from its internal edges."""
    intra_edges = materialize(internal_edges(edges.select("src", "dst"), membership))
    members = membership.select("provider_id", "community_id").join(
        local_clustering(intra_edges, membership), "provider_id"
    )
    means = members.groupBy("community_id").agg(
        *named_columns(community_size="count(*)", mean="avg(clustering_coeff)")
    )
    stats = means.join(
        intra_edges.groupBy("community_id").count(), "community_id", "left"
    )
    density = safe_ratio(
        f"2 * {coalesce_zero('count')}", "community_size * (community_size - 1D)"
    )
    metric_cols = named_columns(
        internal_edges=coalesce_zero("count"), density=density, avg_clustering="mean"
    )
    return stats.select("community_id", "community_size", *metric_cols)


def measure(edges: DataFrame, membership: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute fraud and cohesion metrics per community. Members missing from ``providers`` count as non-fraud."""
    stats = compute_fraud_stats(_join_provider_labels(membership, providers))
    cohesion = compute_cohesion(edges, membership).select(
        "community_id", "density", "avg_clustering"
    )
    return stats.join(cohesion, "community_id").select(
        "community_id",
        "community_size",
        "fraud_count",
        "fraud_rate",
        "density",
        "avg_clustering",
        "is_suspicious",
    )


def collect_member_ids(
    membership: DataFrame, limit: int = MAX_LISTED_MEMBERS
) -> DataFrame:
    """Return ``(community_id, member_ids)`` with each community's ``limit`` smallest IDs in ascending order."""
    smallest_ids = top_per_group(
        membership.select("community_id", "provider_id"),
        ["community_id"],
        limit,
        ["provider_id"],
    )
    return smallest_ids.groupBy("community_id").agg(
        *named_columns(member_ids="array_sort(collect_list(provider_id))")
    )


def format_communities(metrics: DataFrame, membership: DataFrame) -> DataFrame:
    """Format the result of ``measure`` for output: add member IDs, sort by descending fraud rate and round."""
    report = metrics.join(collect_member_ids(membership), "community_id").orderBy(
        F.desc("fraud_rate"), "community_id"
    )
    return assign(
        report,
        **round_columns(3, "fraud_rate"),
        **round_columns(4, "density", "avg_clustering"),
    )


def rank_by_fraud_rate(
    members: DataFrame, limit: int = 20, min_size: int = 2
) -> DataFrame:
    """Return the top communities by fraud rate (to three decimals), each with its first member IDs comma-separated."""
    stats = compute_fraud_stats(members).where(f"community_size >= {min_size}")
    decimal_rate = "cast(bround(cast(fraud_count AS decimal(18,0)) / community_size, 3) AS decimal(4,3))"
    top_communities = top(
        assign(stats, fraud_rate=decimal_rate),
        limit,
        [F.desc("fraud_rate"), "community_id"],
    )
    # Safe to broadcast: there are at most `limit` rows.
    selected_members = members.join(
        F.broadcast(top_communities), "community_id", "left_semi"
    )
    return top_communities.join(
        collect_member_ids(selected_members), "community_id"
    ).selectExpr(
        "community_id",
        "item_no",
        "community_size",
        "fraud_rate",
        "int(round(100 * fraud_rate)) AS fraud_pct",
        "array_join(member_ids, ',') AS member_ids",
    )


def rank_members_by_risk(members: DataFrame, communities: DataFrame) -> DataFrame:
    """Rank the members of each given community by descending ``ensemble_score``, as a 1-based ``item_no``."""
    selected = lookup_join(
        members,
        communities.select("community_id"),
        "community_id",
        "left_semi",
        row_key="provider_id",
    )
    ranked = with_position(
        selected, [F.desc("ensemble_score"), "provider_id"], within=["community_id"]
    )
    return assign(ranked, item_no="int(position + 1)").drop("position")


def count_relationships(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Count each community's internal edges by relationship type."""
    return (
        internal_edges(edges, membership)
        .groupBy("community_id", "relationship")
        .agg(*named_columns(edge_count="count(*)"))
    )


def build_member_links(
    nodes: DataFrame, edges: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Rank the ``nodes`` linked to another node by risk within each community, adding its ``metrics`` and edge counts.

    ``inside_degree`` counts a member's edges within its community. ``relationships`` lists the community's internal
    edge counts by type, e.g. 'referral:12,shared_patient:3'.
    """
    intra_edges = materialize(
        internal_edges(edges.select("src", "dst", "relationship"), nodes)
    )
    endpoints = intra_edges.select(
        *named_columns(provider_id="explode(array(src, dst))", is_loop="src = dst")
    )
    degrees = endpoints.groupBy("provider_id").agg(
        *named_columns(inside_degree="count(*)", loop_degree="count_if(is_loop)")
    )
    members = nodes.join(degrees, "provider_id", "left").fillna(
        0, ["inside_degree", "loop_degree"]
    )
    ranked = with_position(
        members.where("degree > loop_degree"),
        [F.desc("ensemble_score"), "provider_id"],
        within=["community_id"],
    )
    edge_counts = intra_edges.groupBy("community_id", "relationship").agg(
        *named_columns(edges="count(*)")
    )
    counts_expr = (
        "array_sort(collect_list(if(edges > 0, struct(relationship, edges), NULL)))"
    )
    metric_cols = ("community_size", "fraud_count", "is_suspicious")
    relationships_expr = f"array_join(transform({counts_expr}, kind -> concat(kind.relationship, ':', kind.edges)), ',')"
    per_community = union_by_name(
        [metrics.select("community_id", *metric_cols), edge_counts]
    ).groupBy("community_id")
    summaries = materialize(
        per_community.agg(
            *named_columns(
                **{name: f"max({name})" for name in metric_cols},
                relationships=relationships_expr,
            )
        )
    )
    joined = join_groups(
        ranked,
        summaries,
        "community_id",
        "inner",
        size="community_size",
        row_key="provider_id",
    )
    return joined.selectExpr(
        "provider_id",
        "community_id",
        *metric_cols,
        "int(position + 1) AS item_no",
        "state",
        "is_fraud",
        "ensemble_score AS risk_score",
        "degree",
        "inside_degree",
        "relationships",
    )


def compute_modularity(
    edges: DataFrame, vertices: DataFrame, membership: DataFrame
) -> DataFrame:
    """Return one row with the weighted ``modularity``. Unassigned vertices count as singleton communities."""
    intra_weights = internal_edges(edges.where("src <> dst"), membership).select(
        "weight"
    )
    intra_total = intra_weights.union(edges.where("src = dst").select("weight")).agg(
        *named_columns(inside=total("weight"))
    )
    assignments = vertices.join(
        membership.select("provider_id", "community_id"), "provider_id", "left"
    )
    groups = assignments.groupBy(
        "community_id",
        *named_columns(loner="if(community_id IS NULL, provider_id, NULL)"),
    )
    volumes = groups.agg(*named_columns(volume="sum(weighted_degree)"))
    volume_totals = volumes.agg(
        *named_columns(whole=total("volume"), squares=total("volume * volume"))
    )
    modularity_expr = f"{safe_ratio('2 * inside', 'whole')} - {safe_ratio('squares', 'whole * whole')}"
    return combine_summaries(intra_total, volume_totals).select(
        *named_columns(modularity=modularity_expr)
    )


def network_summary(
    edges: DataFrame, vertices: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row with the vertex, edge, community and suspicious community counts, and the modularity."""
    return combine_summaries(
        vertices.agg(
            *named_columns(node_count="count(*)", edge_count=f"{total('degree')} div 2")
        ),
        compute_fraud_stats(members).agg(
            *named_columns(
                community_count="count(*)", suspicious_count="count_if(is_suspicious)"
            )
        ),
        compute_modularity(edges, vertices, members),
    )


def evaluate_ring_recovery(membership: DataFrame, providers: DataFrame) -> DataFrame:
    """Match each known fraud ring to the community with the largest overlap, and compute precision and recall."""
    members = _join_provider_labels(membership, providers)
    overlaps = (
        members.where("is_fraud AND fraud_ring_id >= 0")
        .groupBy("fraud_ring_id", "community_id")
        .count()
    )
    rings = overlaps.groupBy("fraud_ring_id").agg(
        *named_columns(
            ring_size="sum(count)",
            community_id="min_by(community_id, struct(-count, community_id))",
            members_found="max(count)",
        )
    )
    return lookup_join(
        rings,
        materialize(compute_fraud_stats(members)),
        "community_id",
        row_key="fraud_ring_id",
    ).selectExpr(
        "fraud_ring_id",
        "ring_size",
        "community_id",
        "community_size",
        "members_found",
        "members_found / ring_size AS ring_recall",
        "members_found / community_size AS ring_precision",
        "is_suspicious",
    )


def _join_provider_labels(membership: DataFrame, providers: DataFrame) -> DataFrame:
    return membership.select("provider_id", "community_id").join(
        providers.drop("community_id"), "provider_id", "left"
    )
