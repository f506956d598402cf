"""Evaluate how well the detectors recover each known fraud pattern."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimrisk.domain import FRAUD_PATTERNS
from claimrisk.functions.numbers import safe_ratio
from claimrisk.functions.sql import double, named_columns, is_in, quoted, explode_rows
from claimrisk.operators.graph.communities import compute_fraud_stats
from claimrisk.operators.graph.core import Graph
from claimrisk.operators.graph.louvain import louvain
from claimrisk.operators.joins import lookup_join, union_by_name
from claimrisk.operators.learning.classifiers import DECISION_THRESHOLD
from claimrisk.operators.learning.detectors import (
    LABEL_COLUMN,
    AnomalyDetector,
    ModelSettings,
    blend_out_of_fold_scores,
    cross_validate,
)
from claimrisk.operators.learning.evaluation import roc_auc
from claimrisk.operators.risk import FLAGGED_LEVELS
from claimrisk.runtime.scratch import materialize
from claimrisk.runtime.sessions import run_concurrently

ANY_PATTERN = "any"


def run_detectors(
    features_df: DataFrame, graph: Graph, resolution: float, settings: ModelSettings
) -> DataFrame:
    """Return ``(provider_id, detector, score, flagged)`` from detectors that do not see the provider's own label.

    Both classifiers use out-of-fold scores, the isolation forest is unsupervised, and 'ensemble' blends the three. The
    'community' detector flags all members of a detected community with a high concentration of 'forest' flags.
    """
    out_of_fold_scores, anomaly_detector, membership_df = run_concurrently(
        features_df.sparkSession,
        lambda: cross_validate(features_df, settings),
        lambda: AnomalyDetector.fit(features_df, settings),
        lambda: louvain(graph, resolution).select("provider_id", "community_id"),
    )
    threshold = double(DECISION_THRESHOLD)
    unpivot_expr = explode_rows(
        {
            "detector": "'boosted'",
            "score": "boosted_score",
            "flagged": f"boosted_score > {threshold}",
        },
        {
            "detector": "'forest'",
            "score": "forest_score",
            "flagged": f"forest_score > {threshold}",
        },
        {"detector": "'isolation'", "score": "anomaly_score", "flagged": "is_anomaly"},
        {
            "detector": "'ensemble'",
            "score": "ensemble_score",
            "flagged": is_in("risk_level", FLAGGED_LEVELS),
        },
    )
    predictions_df = materialize(
        blend_out_of_fold_scores(
            anomaly_detector.score(features_df), out_of_fold_scores, anomaly_detector
        ).select("provider_id", unpivot_expr)
    )
    forest_flags_df = predictions_df.where("detector = 'forest'")
    community_stats_df = materialize(
        compute_fraud_stats(
            membership_df.join(forest_flags_df, "provider_id", "left"), flag="flagged"
        )
    )
    member_stats_df = lookup_join(
        membership_df, community_stats_df, "community_id", row_key="provider_id"
    )
    community_cols = named_columns(
        detector="'community'", score="fraud_rate", flagged="is_suspicious"
    )
    return union_by_name(
        [predictions_df, member_stats_df.select("provider_id", *community_cols)]
    )


def evaluate_pattern_recovery(
    predictions_df: DataFrame,
    providers_df: DataFrame,
    patterns: Sequence[str] = FRAUD_PATTERNS,
) -> DataFrame:
    """Compute recall, false positive rate and ROC AUC per detector and pattern, including the catch-all 'any'.

    Providers with a given pattern are compared with all non-fraud providers; other fraud providers are excluded.
    """
    all_patterns_expr = (
        "array(" + ", ".join(map(quoted, (*patterns, ANY_PATTERN))) + ")"
    )
    provider_patterns_expr = f"array_intersect({all_patterns_expr}, array_append(coalesce(fraud_type, array()), {quoted(ANY_PATTERN)}))"
    labelled_df = materialize(
        predictions_df.join(
            providers_df.select("provider_id", LABEL_COLUMN, "fraud_type"),
            "provider_id",
        )
    )
    exploded_df = labelled_df.select(
        "*",
        *named_columns(
            fraud_pattern=f"explode(if({LABEL_COLUMN}, {provider_patterns_expr}, {all_patterns_expr}))"
        ),
    )
    group_cols = ["detector", "fraud_pattern"]
    counts_df = exploded_df.groupBy(*group_cols).agg(
        *named_columns(
            recovered=f"count_if(flagged AND {LABEL_COLUMN})",
            false_alarms=f"count_if(flagged AND NOT {LABEL_COLUMN})",
        )
    )
    metric_cols = named_columns(
        planted="positives",
        recovered="recovered",
        recall=safe_ratio("recovered", "positives"),
        false_alarm_rate=safe_ratio("false_alarms", "negatives"),
        auc="auc",
    )
    return (
        roc_auc(exploded_df, "score", LABEL_COLUMN, group_cols)
        .join(counts_df, group_cols)
        .select(*group_cols, *metric_cols)
    )
