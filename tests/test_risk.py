"""Tests for score blending, risk levels, provider search and risk indicators."""

import pytest

from claimrisk.operators import risk
from claimrisk.plans.claims import claims_distribution_report
from tests.support import (
    write_data_folder,
    make_dataframe,
    collect_by_key,
    read_published_records,
    values,
)


def test_risk_level_upper_bounds_are_inclusive(spark):
    scores = [0.0, 0.3, 0.3001, 0.6, 0.8, 1.0]
    blended_df = risk.blend_scores(
        make_dataframe(
            spark, boosted_score=scores, forest_score=scores, anomaly_score=scores
        ),
        places=9,
    )
    levels = ["Low", "Low", "Medium", "Medium", "High", "Critical"]
    assert values(blended_df, "risk_level", "ensemble_score") == dict(
        zip(scores, levels)
    )


def test_anomaly_scores_are_min_max_scaled(spark):
    scores_df = make_dataframe(
        spark,
        boosted_score=[1.0, 0.0],
        forest_score=[0.0, 1.0],
        anomaly_score=[-5.0, -5.0],
    )
    assert values(risk.blend_scores(scores_df), "ensemble_score", "boosted_score") == {
        1: 0.4,
        0: 0.3,
    }
    assert (
        risk.blend_scores(scores_df, anomaly_range=(-8, -6)).first().anomaly_scaled == 1
    )


def test_search_counts_matches_before_limit_and_treats_text_as_literal(spark):
    report_df = make_dataframe(
        spark,
        provider_id=["1", "2", "3", "o'%"],
        state=["CA", "ca", None, "NV"],
        ensemble_score=[0.5, 0.5, 0.9, 0.1],
        risk_level=["Medium", "Medium", "Critical", "Low"],
    )
    searches = [
        risk.ProviderSearch(),
        risk.ProviderSearch("MEDIUM", "Ca"),
        risk.ProviderSearch(text="'%"),
        risk.ProviderSearch("high"),
    ]
    matches_df = risk.search(report_df, searches, limit=1).select(
        "search_no", "provider_id", "match_count"
    )
    assert sorted(matches_df.collect()) == [(1, "3", 4), (2, "1", 2), (3, "o'%", 1)]


def test_indicators_are_capped_and_rated(spark):
    metrics = dict(
        zip(risk.INDICATOR_RANGES, ([0.15], [0.18], [0.9], [0.8], [18.3], [0.0]))
    )
    indicators = collect_by_key(
        risk.compute_risk_indicators(
            make_dataframe(spark, provider_id=["1"], anomaly_score=[0.2], **metrics)
        ),
        "indicator_name",
    )
    assert [row.scaled_value for row in indicators.values()] == pytest.approx(
        [0.3, 0.6, 1, 0, 0.61, 0, 0.1]
    )
    assert [row.rating for row in indicators.values()] == [
        "low",
        "medium",
        "high",
        "low",
        "high",
        "low",
        "low",
    ]


def test_claims_distribution_is_published_by_section(spark, tmp_path):
    claims = [
        {"is_fraud": True, "units": units, "service_date": f"202{units}-02-01"}
        for units in (1, 1, 2)
    ]
    claims_distribution_report(
        spark, write_data_folder(tmp_path, claims=claims), str(tmp_path)
    )
    report_dir = tmp_path / "claims_distribution"
    assert read_published_records(spark, report_dir, "by_code") == []
    assert read_published_records(spark, report_dir, "by_month") == [
        {"month": 2, "claim_count": 3, "fraud_claims": 3}
    ]
    assert read_published_records(spark, report_dir, "fraud_vs_legit") == [
        {
            "label": "fraud",
            "claim_count": 3,
            "avg_billed": None,
            "avg_units": 1.33,
            "total_billed": 0,
        }
    ]
