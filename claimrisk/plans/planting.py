"""Jobs that inject synthetic fraud into existing tables and measure how much of it is detected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.domain import FRAUD_PATTERNS, SEED
from claimrisk.functions.sql import assign
from claimrisk.operators import planting
from claimrisk.operators.features import build_provider_features
from claimrisk.operators.graph.core import build_graph
from claimrisk.operators.graph.louvain import RESOLUTION
from claimrisk.operators.learning import recovery
from claimrisk.operators.learning.detectors import DEFAULT_SETTINGS, ModelSettings
from claimrisk.runtime.scratch import materialize
from claimrisk.runtime.sessions import run_concurrently
from claimrisk.sources.tables import load, load_all

_ALTERABLE = (
    "service_date",
    "service_hour",
    "day_of_week",
    "is_weekend",
    "hcpcs_code",
    "units",
    "billed_amount",
)


def plant_labels(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign new random fraud labels and ring IDs to providers, as ground truth for evaluating detectors."""
    labelled_df = planting.inject_fraud_labels(
        load(spark, data_dir, "providers").select("provider_id"), seed=seed
    )
    return labelled_df.toDF("provider_id", "planted_fraud", "planted_ring_id")


def plant_patterns(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample fraud patterns at fixed rates for providers labelled as fraudulent."""
    patterns_df = planting.inject_fraud_patterns(
        load(spark, data_dir, "providers"), seed=seed
    )
    return patterns_df.select("provider_id", "is_fraud", *FRAUD_PATTERNS)


def plant_claim_anomalies(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return all claims, injecting anomalies that match each fraud-labelled provider's patterns."""
    claims_df = planting.plant_claim_anomalies(
        *load_all(spark, data_dir, "claims", "providers", "fee_schedule"), seed
    )
    return claims_df.select(
        "claim_id",
        "received_at",
        "provider_id",
        "patient_id",
        *_ALTERABLE,
        "place_of_service",
    )


def plant_ring_edges(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate dense edges within known fraud rings, plus background noise edges, for testing ring detection."""
    return planting.generate_synthetic_links(
        load(spark, data_dir, "providers"), seed
    ).drop("relationship")


def planted_pattern_recovery(
    spark: SparkSession,
    data_dir: str,
    ring_size: int = 10,
    resolution: float = RESOLUTION,
    seed: int = SEED,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Inject fraud labels, patterns, claim anomalies and rings, and report each detector's recall per pattern.

    The number of rings scales with the provider count, while ring size does not. The detectors match the scoring run:
    both classifiers (scored on held-out data), the isolation forest, their ensemble, and community detection at the
    ``resolution`` used in the reports.
    """
    providers_df, claims_df, fee_schedule_df = load_all(
        spark, data_dir, "providers", "claims", "fee_schedule"
    )
    num_rings = max(int(providers_df.count() * planting.FRAUD_RATE) // ring_size, 1)
    labelled_df = planting.inject_fraud_labels(
        assign(providers_df, was_fraud="is_fraud"), rings=num_rings, seed=seed
    )
    patterns_df = materialize(planting.inject_fraud_patterns(labelled_df, seed=seed))
    # Pre-existing fraud is neither injected nor legitimate, so it gets a null label: it is scored, but excluded from
    # training and evaluation.
    ground_truth_df = assign(
        patterns_df, is_fraud="if(was_fraud AND NOT is_fraud, NULL, is_fraud)"
    )
    altered_claims_df = planting.plant_claim_anomalies(
        claims_df, patterns_df, fee_schedule_df, seed
    )
    features_df, graph = run_concurrently(
        spark,
        lambda: materialize(
            build_provider_features(ground_truth_df, altered_claims_df)
        ),
        lambda: build_graph(
            planting.generate_synthetic_links(patterns_df, seed), patterns_df
        ),
    )
    return recovery.evaluate_pattern_recovery(
        recovery.run_detectors(features_df, graph, resolution, settings),
        ground_truth_df,
    )
