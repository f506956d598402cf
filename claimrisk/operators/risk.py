"""Ensemble risk scoring, risk level assignment and analyst reports on the results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.numbers import (
    bucketize,
    min_max_scale,
    coalesce_zero,
    safe_ratio,
    round_columns,
    total,
)
from claimrisk.functions.sql import (
    assign,
    double,
    named_columns,
    is_in,
    quoted,
    explode_rows,
)
from claimrisk.operators.ordering import top, top_per_group, with_position
from claimrisk.runtime.scratch import materialize
from claimrisk.schemas import MONEY_TOTAL

# Ensemble weights of the three scores, and the upper bound of every risk level except the highest.
BLEND_WEIGHTS = {"boosted_score": 0.4, "forest_score": 0.3, "anomaly_scaled": 0.3}
RISK_THRESHOLDS = (0.3, 0.6, 0.8)
RISK_LEVELS = ("Low", "Medium", "High", "Critical")
FLAGGED_LEVELS = ("High", "Critical")

# The (min, max) range used to scale each indicator to [0, 1].
INDICATOR_RANGES = {
    "high_reimb_code_ratio": (0, 0.5),
    "weekend_billing_ratio": (0, 0.3),
    "school_hours_ratio": (0, 0.5),
    "billed_to_allowed_ratio": (1, 1.5),
    "claims_per_patient": (0, 30),
    "benfords_deviation": (0, 0.3),
}
ANOMALY_GAUGE_RANGE = (0, 2)
RATING_THRESHOLDS = (0.3, 0.6)
RATINGS = ("low", "medium", "high")


@dataclass(frozen=True)
class ProviderSearch:
    """Search criteria: a risk level (or 'all') and a substring of the provider ID or, case-insensitively, the state."""

    level: str = "all"
    text: str = ""

    def condition(self) -> str:
        """Return a SQL predicate that selects the matching rows of the provider report."""
        level = self.level.lower()
        text = quoted(self.text)
        level_filter = (
            "true" if level == "all" else f"lower(risk_level) = {quoted(level)}"
        )
        return f"({level_filter} AND (contains(provider_id, {text}) OR contains(lower(state), lower({text}))))"


def compute_rule_scores(
    providers: DataFrame,
    claims: DataFrame,
    units_threshold: int = 12,
    billed_threshold: int = 300,
) -> DataFrame:
    """Add ``total_billed`` and three rule-based scores to ``providers``, for screening without labels.

    The rules replace the three models in the ensemble: the fraction of claims with more than ``units_threshold``
    units, the fraction billed above ``billed_threshold``, and the mean units. All are 0 for providers with no claims.
    """
    aggregates = {
        "total_billed": "sum(billed_amount)",
        "boosted_score": f"count_if(units > {units_threshold}) / count(*)",
        "forest_score": f"count_if(billed_amount > {billed_threshold}) / count(*)",
        "anomaly_score": "avg(units)",
    }
    scored = providers.join(
        claims.groupBy("provider_id").agg(*named_columns(**aggregates)),
        "provider_id",
        "left",
    )
    return assign(scored, **{name: coalesce_zero(name) for name in aggregates})


def get_value_range(df: DataFrame, column: str) -> tuple[float, float]:
    """Return the minimum and maximum of a column, or (0, 0) if it has no non-null values."""
    low, high = df.selectExpr(
        coalesce_zero(f"min({column})"), coalesce_zero(f"max({column})")
    ).first()
    return low, high


def blend_scores(
    scores: DataFrame,
    anomaly_range: tuple[float, float] | None = None,
    places: int | None = None,
) -> DataFrame:
    """Add ``anomaly_scaled``, ``ensemble_score`` and ``risk_level`` to boosted, forest and anomaly scores.

    The anomaly score is min-max scaled using ``anomaly_range``, which defaults to its observed range. Rule-based
    scores often fall exactly on a threshold; rounding the ensemble score to ``places`` decimals prevents
    floating-point error from affecting their risk level and rank.
    """
    if anomaly_range is None:
        scores = materialize(scores)
        anomaly_range = get_value_range(scores, "anomaly_score")
    scaled = assign(
        scores, anomaly_scaled=min_max_scale("anomaly_score", *anomaly_range)
    )
    weighted_sum = " + ".join(
        f"{double(weight)} * {score}" for score, weight in BLEND_WEIGHTS.items()
    )
    blended = assign(
        scaled,
        ensemble_score=(
            weighted_sum if places is None else f"round({weighted_sum}, {places})"
        ),
    )
    return assign(
        blended, risk_level=bucketize("ensemble_score", RISK_THRESHOLDS, RISK_LEVELS)
    )


def build_provider_report(
    risk_scores: DataFrame, providers: DataFrame, network_metrics: DataFrame
) -> DataFrame:
    """Build the provider report by joining ensemble scores and features with provider names and network metrics."""
    provider_names = providers.select("provider_id", "provider_name", "state")
    joined = risk_scores.join(provider_names, "provider_id", "left").join(
        network_metrics, "provider_id", "left"
    )
    return joined.selectExpr(
        "provider_id",
        "coalesce(provider_name, concat('Unknown_', left(provider_id, 8))) AS provider_name",
        "coalesce(state, 'Unknown') AS state",
        "credential",
        "entity_type",
        "years_in_practice",
        "total_claims",
        "total_billed",
        "unique_patients",
        "ensemble_score",
        "boosted_score",
        "forest_score",
        "anomaly_score",
        "risk_level",
        "is_fraud AS is_actual_fraud",
        "high_reimb_code_ratio AS high_reimb_ratio",
        "weekend_billing_ratio AS weekend_ratio",
        "school_hours_ratio",
        "billed_to_allowed_ratio",
        "claims_per_patient",
        "benfords_deviation",
        "pagerank",
        "community_id",
        "community_size",
        "weighted_degree",
    )


def format_report(report: DataFrame) -> DataFrame:
    """Format the provider report for output: sort by descending risk and round the metrics."""
    score_columns = (
        "ensemble_score",
        "boosted_score",
        "forest_score",
        "anomaly_score",
        "benfords_deviation",
    )
    ratio_columns = (column for column in report.columns if column.endswith("_ratio"))
    return assign(
        rank_by_risk(report),
        **round_columns(4, *score_columns, *ratio_columns),
        **round_columns(6, "pagerank"),
        **round_columns(2, "weighted_degree", "claims_per_patient"),
    )


def rank_by_risk(report: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort providers by descending risk score. If ``limit`` is set, return only the top rows, ranked in ``item_no``."""
    order = [F.desc("ensemble_score"), "provider_id"]
    return report.orderBy(*order) if limit is None else top(report, limit, order)


def compute_risk_distribution(report: DataFrame) -> DataFrame:
    """Return the count and percentage of providers at each risk level, including levels with no providers."""
    count_exprs = {
        level: f"count_if(risk_level = {quoted(level)})" for level in RISK_LEVELS
    }
    wide_counts = report.agg(*named_columns(providers="count(*)", **count_exprs))
    level_counts = wide_counts.unpivot(
        "providers", None, "risk_level", "provider_count"
    )
    return assign(
        level_counts, pct_of_total=safe_ratio("100 * provider_count", "providers")
    ).drop("providers")


def compute_flagged_exposure(report: DataFrame) -> DataFrame:
    """Return a single row with the number of providers at flagged risk levels and their total billed amount."""
    is_flagged = is_in("risk_level", FLAGGED_LEVELS)
    billed_expr = total(f"if({is_flagged}, total_billed, NULL)")
    return report.agg(
        *named_columns(
            total_providers="count(*)",
            flagged_providers=f"count_if({is_flagged})",
            flagged_pct=safe_ratio(f"100 * count_if({is_flagged})", "count(*)"),
            flagged_billed=f"cast({billed_expr} AS {MONEY_TOTAL})",
        )
    )


def search(
    report: DataFrame, searches: Sequence[ProviderSearch], limit: int = 50
) -> DataFrame:
    """Return the top ``limit`` matches by risk per search, with a 1-based ``search_no`` and total ``match_count``."""
    match_flags = explode_rows(
        *(
            {"search_no": str(i), "_found": query.condition()}
            for i, query in enumerate(searches, start=1)
        )
    )
    matches = report.select("*", match_flags).where("_found").drop("_found")
    counts = matches.groupBy("search_no").agg(*named_columns(match_count="count(*)"))
    top_matches = top_per_group(
        matches, ["search_no"], limit, [F.desc("ensemble_score"), "provider_id"]
    )
    return top_matches.join(counts, "search_no")


def compute_risk_indicators(features: DataFrame) -> DataFrame:
    """Return one row per provider and indicator, scaled to [0, 1] and rated. Includes ``anomaly_score`` if present."""
    ranges = INDICATOR_RANGES | (
        {"anomaly_score": ANOMALY_GAUGE_RANGE}
        if "anomaly_score" in features.columns
        else {}
    )
    indicators = (
        {
            "indicator_name": quoted(name),
            "raw_value": name,
            "scaled_value": _scaled_indicator_expr(name, bounds),
        }
        for name, bounds in ranges.items()
    )
    return assign(
        features.select("provider_id", explode_rows(*indicators)),
        rating=bucketize("scaled_value", RATING_THRESHOLDS, RATINGS),
    )


def build_review_list(report: DataFrame) -> DataFrame:
    """Rank all providers in a stored report by descending risk, adding risk level totals and high-rated indicators."""
    high_indicator_exprs = (
        f"if({_scaled_indicator_expr(name, bounds)} > {double(RATING_THRESHOLDS[-1])}, {quoted(name)}, NULL)"
        for name, bounds in sorted(INDICATOR_RANGES.items())
    )
    score_columns = ("boosted_score", "forest_score", "anomaly_score", "ensemble_score")
    output_columns = (
        "state",
        "is_actual_fraud",
        "total_billed",
        *score_columns,
        "risk_level",
    )
    rated = report.select(
        "provider_id",
        *output_columns,
        *named_columns(
            high_indicators=f"concat_ws(',', {', '.join(high_indicator_exprs)})"
        ),
    )
    billed_expr = f"cast({total('total_billed')} AS {MONEY_TOTAL})"
    level_totals = report.groupBy("risk_level").agg(
        *named_columns(band_providers="count(*)", band_billed=billed_expr)
    )
    # Safe to broadcast: there is only one row per risk level.
    ranked = with_position(rated, [F.desc("ensemble_score"), "provider_id"]).join(
        F.broadcast(level_totals), "risk_level"
    )
    return ranked.selectExpr(
        "provider_id",
        "position + 1 AS item_no",
        *output_columns,
        f"{is_in('risk_level', FLAGGED_LEVELS)} AS is_flagged",
        "band_providers",
        "band_billed",
        "high_indicators",
    )


def _scaled_indicator_expr(indicator: str, bounds: tuple[float, float]) -> str:
    return f"round({min_max_scale(indicator, *bounds)}, 9)"
