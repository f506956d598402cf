"""Rule-based provider screening jobs.

The rules run in a single pass over the claims, need no labels or training, and serve as the baseline for the models.
The report operators used here also apply to the model-based report from ``scoring``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators import features, risk
from claimrisk.operators.learning import evaluation
from claimrisk.operators.ordering import flag_top_share
from claimrisk.runtime.scratch import checkpoint, resolve_output_folder
from claimrisk.schemas import RISK_REPORT
from claimrisk.sources.reports import publish_bundle, read_part
from claimrisk.sources.tables import load, load_all

# Rule scores are simple fractions, so any further decimal places are floating-point noise.
SCORE_PLACES = 9

# Used when the caller passes no searches: all providers, by risk level, by risk level and state, and by ID substring.
DEFAULT_SEARCHES = (
    risk.ProviderSearch(),
    risk.ProviderSearch("critical"),
    risk.ProviderSearch("medium", "ca"),
    risk.ProviderSearch("all", "77"),
)


def screened_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full provider table with rule scores, ensemble score and risk level added."""
    return risk.blend_scores(_compute_rule_scores(spark, data_dir), places=SCORE_PLACES)


def ensemble_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's three rule scores, ensemble score and risk level."""
    score_cols = (
        "boosted_score",
        "forest_score",
        "anomaly_score",
        "anomaly_scaled",
        "ensemble_score",
    )
    return screened_providers(spark, data_dir).select(
        "provider_id", *score_cols, "risk_level"
    )


def top_risk_providers(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the providers with the highest risk scores."""
    output_cols = (
        "state",
        "credential",
        "ensemble_score",
        "risk_level",
        "total_billed",
        "is_fraud",
    )
    return risk.rank_by_risk(
        screened_providers(spark, data_dir).select("provider_id", *output_cols), limit
    )


def flagged_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total billed amount of providers rated High or Critical."""
    return risk.compute_flagged_exposure(screened_providers(spark, data_dir))


def risk_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the provider report to ``screening`` and count providers per risk level."""
    return risk.compute_risk_distribution(
        _save_and_reload_report(spark, data_dir, out_dir)
    )


def search_providers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    searches: Sequence[risk.ProviderSearch] = DEFAULT_SEARCHES,
) -> DataFrame:
    """Save the provider report to ``screening`` and search it by risk level and by provider ID or state substring."""
    matches_df = risk.search(
        _save_and_reload_report(spark, data_dir, out_dir), searches
    )
    return matches_df.select(
        "search_no",
        "provider_id",
        "item_no",
        "state",
        "ensemble_score",
        "risk_level",
        "match_count",
    )


def risk_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six capped indicators that explain each provider's risk, each rated low, medium or high."""
    feature_groups = (
        features.billing_feature_group()
        | features.temporal_feature_group()
        | features.benford_feature_group()
    )
    return risk.compute_risk_indicators(
        features.with_claim_features(
            *load_all(spark, data_dir, "providers", "claims"), feature_groups
        )
    )


def flag_anomalies(
    spark: SparkSession, data_dir: str, share: float = 0.10
) -> DataFrame:
    """Flag the top ``share`` of providers by mean units per claim, using an exact percentile cutoff."""
    scores_df = _compute_rule_scores(spark, data_dir).selectExpr(
        "provider_id", "anomaly_score AS score"
    )
    return flag_top_share(checkpoint(scores_df), share)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for predicting fraud when most of a provider's claims are long sessions."""
    confusion_matrix = evaluation.confusion(
        _compute_rule_scores(spark, data_dir), "boosted_score > 0.5D", "is_fraud"
    )
    return evaluation.classification_report(confusion_matrix)


def roc_auc(
    spark: SparkSession,
    data_dir: str,
    scores: Sequence[str] = ("billed_amount", "allowed_amount", "units"),
) -> DataFrame:
    """Compute the ROC AUC of individual claim columns against the fraud label, overall and per procedure code."""
    return evaluation.compare_scores(
        load(spark, data_dir, "claims"), scores, "is_fraud", "hcpcs_code", "code"
    )


def _compute_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.compute_rule_scores(*load_all(spark, data_dir, "providers", "claims"))


def _save_and_reload_report(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    report_df = screened_providers(spark, data_dir).select(*RISK_REPORT)
    bundle = publish_bundle(
        resolve_output_folder(spark, out_dir, "screening"), {"providers": report_df}
    )
    return read_part(spark, bundle, "providers", RISK_REPORT)
