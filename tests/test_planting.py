"""Injected synthetic fraud has the specified structure and rates."""

import math
from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from claimrisk.domain import FRAUD_PATTERNS
from claimrisk.operators import planting
from claimrisk.plans import planting as jobs
from claimrisk.sources.tables import load
from tests.support import make_dataframe, table, values

PATTERN_RATES = {
    "upcoding": 0.45,
    "excessive_hours": 0.35,
    "phantom_billing": 0.25,
    "credential_fraud": 0.20,
    "school_hours_billing": 0.15,
    "weekend_anomaly": 0.12,
}
UPCODED_PERCENT = {
    "97151": 8,
    "97152": 6,
    "97153": 28,
    "97154": 6,
    "97155": 25,
    "97156": 14,
    "97157": 5,
    "97158": 8,
}
PLACE_PERCENT = {"11": 30, "12": 30, "02": 15, "03": 10, "99": 15}
UNIT_BLOCK_WEIGHTS = (1, 1, 2, 3, 4, 5, 4, 3, 2, 1, 1)
LINK_WEIGHTS = {"ring": (5, 20), "cluster": (2, 10), "random": (1, 5), "cross": (1, 6)}


def assert_rate(count, trials, probability):
    assert (
        abs(count - trials * probability)
        <= 4 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def assert_distribution(samples, weights):
    counts = Counter(samples)
    assert counts.keys() == weights.keys()
    for category, weight in weights.items():
        assert_rate(counts[category], counts.total(), weight / sum(weights.values()))


def make_providers(spark, ring_ids):
    """Create one provider per entry: a ring ID (-1 for no ring) labels it as fraud, and None as non-fraud."""
    return make_dataframe(
        spark,
        provider_id=(f"{i:04d}" for i in range(len(ring_ids))),
        is_fraud=(ring_id is not None for ring_id in ring_ids),
        fraud_ring_id=(-1 if ring_id is None else ring_id for ring_id in ring_ids),
    )


@pytest.mark.parametrize(
    ("count", "rings"), [(500, {0: 9, 1: 9, 2: 9, 3: 9, 4: 11}), (40, {4: 3}), (10, {})]
)
def test_fraud_rings_are_equal_sized_with_remainder_in_last_ring(spark, count, rings):
    labelled_rows = planting.inject_fraud_labels(
        make_providers(spark, [0] * count)
    ).collect()
    assert Counter(row.fraud_ring_id for row in labelled_rows if row.is_fraud) == rings
    assert {row.fraud_ring_id for row in labelled_rows if not row.is_fraud} == {-1}


def test_different_seeds_label_different_providers(spark, sample_dir):
    first, second = (
        values(jobs.plant_labels(spark, sample_dir, seed), "planted_fraud")
        for seed in (1, 2)
    )
    assert (
        first != second
        and sum(first.values()) == sum(second.values()) == 95 * len(first) // 1000
    )


def test_patterns_are_sampled_independently_at_specified_rates(spark):
    injected_rows = planting.inject_fraud_patterns(
        make_providers(spark, [0] * 5000 + [-1] * 500 + [None] * 50)
    ).collect()
    ring_members = [row for row in injected_rows if row.fraud_ring_id == 0]
    for pattern, rate in PATTERN_RATES.items():
        assert_rate(sum(row[pattern] for row in ring_members), 5000, rate)
    assert_rate(
        sum(row.upcoding and row.excessive_hours for row in ring_members),
        5000,
        0.45 * 0.35,
    )
    for row in injected_rows:
        assert row.fraud_type == [pattern for pattern in FRAUD_PATTERNS if row[pattern]]
        assert (bool(row.fraud_type), row.network_fraud) == (
            row.is_fraud,
            row.fraud_ring_id == 0,
        )


def test_each_pattern_modifies_only_its_target_columns(spark, tiny_dir):
    sunday_visit = {
        "service_date": "2024-03-03",
        "day_of_week": 6,
        "service_hour": 19,
        "place_of_service": "11",
    }
    base_claim = {
        **sunday_visit,
        "hcpcs_code": "97153",
        "units": 2,
        "billed_amount": 1,
        "is_school_age": True,
    }
    patterns = [
        "upcoding",
        "excessive_hours",
        "school_hours_billing",
        "weekend_anomaly",
        "phantom_billing",
    ]
    providers_df = table(
        spark,
        "providers",
        ({"provider_id": p, "is_fraud": True, "fraud_type": [p]} for p in patterns),
    )
    rows = (
        {"claim_id": f"{p}{i}", "provider_id": p, **base_claim}
        for p in patterns
        for i in range(1500)
    )
    claims_df = table(spark, "claims", rows)
    fees_df = load(spark, tiny_dir, "fee_schedule")
    before = claims_df.drop("claim_id", "provider_id").first().asDict()
    rate_by_code = values(fees_df, "rate", "hcpcs_code")
    injected_rows = planting.plant_claim_anomalies(
        claims_df, providers_df, fees_df
    ).collect()
    rows_by_pattern = (
        [row for row in injected_rows if row.provider_id == pattern]
        for pattern in patterns
    )
    upcoded, excessive, school_hours, weekend, phantom = rows_by_pattern

    def get_changed_columns(rows):
        return {
            column for row in rows for column in before if row[column] != before[column]
        }

    assert get_changed_columns(phantom) == {"place_of_service"}
    assert_distribution((row.place_of_service for row in injected_rows), PLACE_PERCENT)
    assert get_changed_columns(upcoded) == {
        "place_of_service",
        "hcpcs_code",
        "billed_amount",
    }
    assert_distribution((row.hcpcs_code for row in upcoded), UPCODED_PERCENT)
    assert all(
        Decimal("1.019")
        < row.billed_amount / rate_by_code[row.hcpcs_code] / 2
        < Decimal("1.201")
        for row in upcoded
    )
    assert get_changed_columns(excessive) == {
        "place_of_service",
        "units",
        "billed_amount",
    }
    assert_distribution(
        (row.units for row in excessive),
        {u: UNIT_BLOCK_WEIGHTS[u // 4 - 1] for u in range(4, 48)},
    )
    assert all(
        row.billed_amount == rate_by_code["97153"] * row.units for row in excessive
    )
    assert get_changed_columns(school_hours) == {"place_of_service", "service_hour"}
    assert_distribution(
        (row.service_hour for row in school_hours), dict.fromkeys(range(8, 15), 1)
    )
    day_weights = {(date(2024, 3, 9), 5, True): 3, (date(2024, 3, 3), 6, None): 7}
    assert_distribution(
        ((row.service_date, row.day_of_week, row.is_weekend) for row in weekend),
        day_weights,
    )


def test_claims_of_non_fraud_providers_are_unchanged(crowded, odd_dir):
    injected_df = jobs.plant_claim_anomalies(crowded, odd_dir)
    claims_df = load(crowded, odd_dir, "claims")
    fraud_labels = values(jobs.plant_patterns(crowded, odd_dir), "is_fraud")
    after = Counter(injected_df.collect())
    before = Counter(claims_df.select(injected_df.columns).collect())
    assert sorted(after.values()) == sorted(before.values()), "copies must stay copies"
    assert after != before and all(
        fraud_labels[row.provider_id] for row in after - before
    )


def test_synthetic_links_match_spec_for_each_edge_kind(spark):
    ring_ids = [i // 15 for i in range(150)] + [-1] * 10 + [None] * 310
    providers_df = make_providers(spark, ring_ids)
    links = planting.generate_synthetic_links(providers_df).collect()
    assert Counter(
        planting.generate_synthetic_links(
            providers_df.orderBy("fraud_ring_id").repartition(3)
        ).collect()
    ) == Counter(links)
    counts = Counter(link.edge_kind for link in links)
    assert (counts["random"], counts["cross"]) == (2 * 310, 3 * 160)
    assert_rate(counts["ring"], 10 * math.comb(15, 2), 0.7)
    assert_rate(counts["cluster"], 10 * math.comb(30, 2) + math.comb(10, 2), 0.3)
    for link in links:
        source = int(link.source_id)
        target = int(link.target_id)
        spec = planting.LINK_SPECS[link.edge_kind]
        min_weight, max_weight = LINK_WEIGHTS[link.edge_kind]
        assert (
            min_weight <= link.weight < max_weight
            and link.relationship in spec.relationships
        )
        assert link.is_fraud_edge == (link.edge_kind == "ring")
        has_valid_endpoints = {
            "ring": source < target < 150 and ring_ids[source] == ring_ids[target],
            "cluster": 160 <= source < target
            and (source - 160) // 30 == (target - 160) // 30,
            "random": 160 <= source != target >= 160,
            "cross": source < 160 <= target,
        }
        assert has_valid_endpoints[link.edge_kind]


@pytest.mark.parametrize(
    ("rings", "kinds"), [([-1, -1], {}), ([-1, None], {"cross": 3}), ([None], {})]
)
def test_links_require_eligible_endpoints(spark, rings, kinds):
    assert (
        Counter(
            link.edge_kind
            for link in planting.generate_synthetic_links(
                make_providers(spark, rings)
            ).collect()
        )
        == kinds
    )
