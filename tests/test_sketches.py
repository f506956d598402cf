"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from claimrisk.operators import sketches
from claimrisk.plans.claims import approx_anomaly_cutoffs
from claimrisk.plans.features import approx_patient_reach
from claimrisk.plans.utilization import approx_utilization_providers
from tests.support import collect_by_key, connect_duckdb, table


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_patient_reach_matches_exact_counts(spark, data_dir):
    exact_query = "SELECT provider_id, count(*), count(DISTINCT patient_id) FROM claims WHERE provider_id NOTNULL GROUP BY 1"
    estimates = collect_by_key(approx_patient_reach(spark, data_dir), "provider_id")
    for provider_id, claim_count, patient_count in (
        connect_duckdb(data_dir).sql(exact_query).fetchall()
    ):
        assert estimates.pop(provider_id)[1:] == (
            claim_count,
            patient_count,
            claim_count / max(patient_count, 1),
        )
    assert not estimates


def test_high_cardinality_estimate_is_accurate_and_independent_of_partitioning(spark):
    def estimate_reach(num_partitions):
        claims_df = spark.range(0, 600_000, 1, num_partitions).selectExpr(
            "'A' provider_id", "string(id % 200000) patient_id"
        )
        return sketches.estimate_patient_reach(claims_df).first().approx_patients

    assert estimate_reach(1) == estimate_reach(50) == pytest.approx(200_000, rel=0.03)


def test_empty_patient_id_counts_and_null_does_not(spark):
    claims_df = table(
        spark, "claims", [{"provider_id": "A", "patient_id": ""}, {"provider_id": "B"}]
    )
    assert sorted(sketches.estimate_patient_reach(claims_df).collect()) == [
        ("A", 1, 1, 1),
        ("B", 1, 0, 1),
    ]


def test_practitioners_are_counted_once_per_grouping_set(spark, data_dir):
    exact_query = """
        SELECT ['code_year', 'code', 'year', 'all'][grouping(hcpcs_cd, data_year) + 1],
               coalesce(hcpcs_cd, '*'), coalesce(data_year, '*'), count(*), count(DISTINCT rndrng_npi)
        FROM utilization WHERE rndrng_npi NOTNULL AND hcpcs_cd NOTNULL GROUP BY CUBE (hcpcs_cd, data_year)"""
    assert sorted(approx_utilization_providers(spark, data_dir).collect()) == sorted(
        connect_duckdb(data_dir).sql(exact_query).fetchall()
    )


def test_cutoffs_approximate_90th_percentile_and_totals_are_exact(spark, data_dir):
    amounts_by_code = defaultdict(list)
    query = "SELECT hcpcs_code, billed_amount FROM claims WHERE hcpcs_code NOTNULL AND billed_amount NOTNULL ORDER BY 2"
    for code, amount in connect_duckdb(data_dir).sql(query).fetchall():
        amounts_by_code[code].append(amount)
    cutoffs = collect_by_key(approx_anomaly_cutoffs(spark, data_dir), "hcpcs_code")
    assert cutoffs.keys() == amounts_by_code.keys()
    for code, sorted_amounts in amounts_by_code.items():
        row, count = cutoffs[code], len(sorted_amounts)
        min_rank = bisect_left(sorted_amounts, row.cutoff) + 1
        max_rank = bisect_right(sorted_amounts, row.cutoff)
        assert (
            min_rank <= max_rank
            and min_rank - 0.001 * count - 1
            <= 0.9 * count
            <= max_rank + 0.001 * count + 1
        )
        assert (row.claim_count, row.flagged_claims, row.flagged_billed) == (
            count,
            count - max_rank,
            sum(sorted_amounts[max_rank:]),
        )


def test_cutoff_preserves_decimal_precision_for_large_amounts(spark):
    claims_df = table(
        spark, "claims", [{"hcpcs_code": "A", "billed_amount": "1234567890123456.78"}]
    )
    assert (
        str(sketches.estimate_billed_cutoffs(claims_df).first().cutoff)
        == "1234567890123456.78"
    )
