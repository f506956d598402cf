"""Jobs that analyze communities defined by a provider attribute, ``by``.

The default, zip code, groups providers by practice location. For metrics on detected communities, see
``network.community_report``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators.graph import communities, core
from claimrisk.operators.graph.brokers import community_betweenness
from claimrisk.plans.network import provider_degrees
from claimrisk.plans.screening import screened_providers
from claimrisk.runtime.scratch import materialize, resolve_output_folder
from claimrisk.sources.reports import publish_bundle
from claimrisk.sources.tables import load, load_all

LOCATION = "zip_code"


def community_fraud_stats(
    spark: SparkSession, data_dir: str, by: str = LOCATION
) -> DataFrame:
    """Compute each community's known fraud rate and flag suspicious communities."""
    return communities.compute_fraud_stats(
        communities.assign_by_attribute(load(spark, data_dir, "providers"), by)
    )


def rank_communities(
    spark: SparkSession, data_dir: str, by: str = LOCATION, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` communities of two or more members by fraud rate, each with its first member IDs."""
    return communities.rank_by_fraud_rate(
        communities.assign_by_attribute(load(spark, data_dir, "providers"), by), limit
    )


def community_edges(
    spark: SparkSession, data_dir: str, by: str = LOCATION
) -> DataFrame:
    """Return the edges within each community, for visualization or inspection."""
    return communities.internal_edges(*_load_edges_and_members(spark, data_dir, by))


def community_cohesion(
    spark: SparkSession, data_dir: str, by: str = LOCATION
) -> DataFrame:
    """Compute the density and average clustering coefficient within each community."""
    return communities.compute_cohesion(*_load_edges_and_members(spark, data_dir, by))


def community_brokers(
    spark: SparkSession, data_dir: str, by: str = LOCATION
) -> DataFrame:
    """Identify the brokers within each community using exact weighted betweenness centrality."""
    return community_betweenness(*_load_edges_and_members(spark, data_dir, by))


def relationship_mix(
    spark: SparkSession, data_dir: str, by: str = LOCATION
) -> DataFrame:
    """Count the edges within each community by relationship type."""
    return communities.count_relationships(
        *_load_edges_and_members(spark, data_dir, by)
    )


def network_summary(
    spark: SparkSession, data_dir: str, by: str = LOCATION
) -> DataFrame:
    """Return the counts of vertices, edges, communities and suspicious communities, along with the modularity."""
    raw_edges, providers = load_all(spark, data_dir, "network_edges", "providers")
    edges = materialize(core.deduplicate_edges(raw_edges).drop("relationship"))
    return communities.network_summary(
        edges,
        core.compute_degrees(edges, providers),
        communities.assign_by_attribute(providers, by),
    )


def network_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, by: str = LOCATION
) -> DataFrame:
    """Publish every vertex with its name, label, rule-based risk score, community and degree to ``graph_nodes``."""
    scored = screened_providers(spark, data_dir).selectExpr(
        "*", f"{by} AS community_id"
    )
    nodes = materialize(core.nodes(provider_degrees(spark, data_dir), scored))
    publish_bundle(
        resolve_output_folder(spark, out_dir, "graph_nodes"),
        {"nodes": core.format_nodes(nodes)},
    )
    return nodes


def community_members(
    spark: SparkSession, data_dir: str, by: str = LOCATION
) -> DataFrame:
    """Return all members of each suspicious community, ranked by descending rule-based risk score."""
    members = communities.assign_by_attribute(screened_providers(spark, data_dir), by)
    ranked = communities.rank_members_by_risk(
        members, community_fraud_stats(spark, data_dir, by).where("is_suspicious")
    )
    return ranked.join(provider_degrees(spark, data_dir), "provider_id").select(
        "provider_id",
        "community_id",
        "item_no",
        "state",
        "is_fraud",
        "ensemble_score",
        "degree",
    )


def _load_edges_and_members(
    spark: SparkSession, data_dir: str, by: str
) -> tuple[DataFrame, DataFrame]:
    raw_edges, providers = load_all(spark, data_dir, "network_edges", "providers")
    return core.deduplicate_edges(raw_edges), communities.assign_by_attribute(
        providers, by
    )
