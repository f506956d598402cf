"""Inject synthetic fraud into existing tables to measure detector recall.

Every random value is derived from the seed and the row ID, so the same input always produces the same output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from claimrisk.domain import FRAUD_PATTERNS, SCHOOL_HOURS, SEED, THERAPY_CODES
from claimrisk.functions.claim_flags import SATURDAY
from claimrisk.functions.draws import RandomSampler
from claimrisk.functions.sql import assign, named_columns, quoted
from claimrisk.operators.joins import generate_member_pairs, lookup_join, union_by_name
from claimrisk.operators.ordering import with_position, with_shuffled_position
from claimrisk.runtime.scratch import materialize
from claimrisk.schemas import MONEY

# Fraction of providers labelled as fraudulent.
FRAUD_RATE = 0.095

# Probability that a fraudulent provider is assigned each pattern.
PATTERN_RATES = {
    "upcoding": 0.45,
    "excessive_hours": 0.35,
    "phantom_billing": 0.25,
    "credential_fraud": 0.20,
    "school_hours_billing": 0.15,
    "weekend_anomaly": 0.12,
}

# Claim-level effects: the code distribution and markup for upcoding, the weight of each four-unit bucket (4 to 7,
# 8 to 11, ...) for excessive hours, the fraction of claims moved to Saturday, and the place-of-service distribution.
UPCODED_MIX = dict(zip(THERAPY_CODES, (8, 6, 28, 6, 25, 14, 5, 8), strict=True))
UPCODING_MARKUP = (1.02, 1.20)
EXCESSIVE_UNIT_BLOCKS = dict(
    zip(range(4, 48, 4), (1, 1, 2, 3, 4, 5, 4, 3, 2, 1, 1), strict=True)
)
WEEKEND_SHARE = 0.30
FRAUD_PLACE_MIX = {"11": 30, "12": 30, "02": 15, "03": 10, "99": 15}


@dataclass(frozen=True)
class LinkSpec:
    """The weight range and relationship type distribution for one kind of synthetic link."""

    weights: tuple[float, float]
    relationships: Mapping[str, int]


# The four kinds of synthetic link, followed by the settings that control how many of each are generated.
LINK_SPECS = {
    "ring": LinkSpec(
        (5, 20),
        {
            "referral": 1,
            "shared_patient": 1,
            "shared_location": 1,
            "same_organization": 1,
        },
    ),
    "cluster": LinkSpec(
        (2, 10), {"referral": 40, "shared_patient": 30, "same_organization": 30}
    ),
    "random": LinkSpec((1, 5), {"referral": 70, "shared_patient": 30}),
    "cross": LinkSpec((1, 6), {"referral": 1}),
}
RING_DENSITY = 0.7
CLUSTER_SIZE = 30
CLUSTER_DENSITY = 0.3
RANDOM_LINKS = 2
CROSS_LINKS = 3


def inject_fraud_labels(
    providers_df: DataFrame,
    fraud_rate: float = FRAUD_RATE,
    rings: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Overwrite ``is_fraud`` and ``fraud_ring_id``, assigning a random ``fraud_rate`` of providers to equal-size rings.

    The fraud count is rounded down, and the last ring takes the remainder. All other providers get ring ID -1.
    """
    fraud_count = math.floor(Fraction(str(fraud_rate)) * providers_df.count())
    ring_size = fraud_count // rings
    ring_id_expr = (
        f"least(position div {ring_size}, {rings - 1})"
        if ring_size
        else f"{rings - 1}L"
    )
    shuffled_df = with_shuffled_position(
        providers_df, "provider_id", seed, "planted label"
    )
    is_selected = f"position < {fraud_count}"
    return assign(
        shuffled_df,
        is_fraud=is_selected,
        fraud_ring_id=f"if({is_selected}, {ring_id_expr}, -1)",
    ).drop("position")


def inject_fraud_patterns(
    providers_df: DataFrame,
    pattern_rates: Mapping[str, float] = PATTERN_RATES,
    seed: int = SEED,
) -> DataFrame:
    """Sample patterns for fraudulent providers, adding one flag column per pattern and a ``fraud_type`` array.

    Ring members always get network fraud. A fraudulent provider with no pattern gets upcoding or excessive hours.
    """
    sampler = RandomSampler(seed, "provider_id")
    flag_exprs = {
        pattern: f"is_fraud AND {sampler.chance(pattern, pattern_rates.get(pattern, 0))}"
        for pattern in FRAUD_PATTERNS
    }
    flagged_df = assign(
        providers_df,
        **flag_exprs | {"network_fraud": "is_fraud AND fraud_ring_id >= 0"},
    )
    needs_fallback = f"is_fraud AND NOT ({' OR '.join(FRAUD_PATTERNS)})"
    use_upcoding = sampler.chance("fallback pattern", 0.5)
    with_fallback_df = assign(
        flagged_df,
        upcoding=f"upcoding OR ({needs_fallback} AND {use_upcoding})",
        excessive_hours=f"excessive_hours OR ({needs_fallback} AND NOT {use_upcoding})",
    )
    pattern_names_sql = ", ".join(
        f"if({pattern}, {quoted(pattern)}, NULL)" for pattern in FRAUD_PATTERNS
    )
    return assign(
        with_fallback_df, fraud_type=f"array_compact(array({pattern_names_sql}))"
    )


def plant_claim_anomalies(
    claims_df: DataFrame,
    providers_df: DataFrame,
    fee_schedule_df: DataFrame,
    seed: int = SEED,
) -> DataFrame:
    """Modify the claims of fraudulent providers to match their ``fraud_type``. All other claims are unchanged.

    All versions and duplicates of a claim are modified in the same way.
    """
    sampler = RandomSampler(seed, "claim_id")

    def has_pattern(pattern: str) -> str:
        return f"array_contains(_patterns, {quoted(pattern)})"

    fraud_providers_df = providers_df.where("is_fraud").selectExpr(
        "provider_id", "coalesce(fraud_type, array()) AS _patterns"
    )
    move_to_weekend = f"{has_pattern('weekend_anomaly')} AND service_date IS NOT NULL AND {sampler.chance('weekend', WEEKEND_SHARE)}"
    units_expr = f"int({sampler.choice('unit block', EXCESSIVE_UNIT_BLOCKS)} + {sampler.integer('units', 0, 3)})"
    school_hour_expr = f"int({sampler.integer('hour', *SCHOOL_HOURS)})"
    modified_df = assign(
        assign(
            lookup_join(
                claims_df, fraud_providers_df, "provider_id", row_key="claim_id"
            ),
            _moved=move_to_weekend,
        ),
        hcpcs_code=f"if({has_pattern('upcoding')}, {sampler.choice('code', UPCODED_MIX)}, hcpcs_code)",
        units=f"if({has_pattern('excessive_hours')}, {units_expr}, units)",
        service_hour=f"if({has_pattern('school_hours_billing')} AND is_school_age, {school_hour_expr}, service_hour)",
        service_date=f"if(_moved, date_add(service_date, pmod({SATURDAY} - weekday(service_date), 7)), service_date)",
        day_of_week=f"if(_moved, {SATURDAY}, day_of_week)",
        is_weekend="if(_moved, true, is_weekend)",
        place_of_service=f"if(_patterns IS NULL, place_of_service, {sampler.choice('place', FRAUD_PLACE_MIX)})",
    )
    priced_df = lookup_join(
        modified_df,
        fee_schedule_df.selectExpr("hcpcs_code", "rate AS _rate"),
        "hcpcs_code",
        row_key="claim_id",
    )
    amount_expr = f"""CASE WHEN {has_pattern("upcoding")}
                          THEN cast(_rate * units * {sampler.uniform("markup", *UPCODING_MARKUP)} AS {MONEY})
                          WHEN {has_pattern("excessive_hours")} THEN cast(_rate * units AS {MONEY}) END"""
    return assign(
        priced_df, billed_amount=f"coalesce({amount_expr}, billed_amount)"
    ).select(*claims_df.columns)


def generate_synthetic_links(providers_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Generate a provider network with dense links inside each fraud ring and background links as noise.

    Non-fraud providers form clusters of ``CLUSTER_SIZE`` in ID order. Both fraud and non-fraud providers also link to
    random non-fraud providers. Targets are sampled as positions in ID order and resolved in a single join.
    """
    ring_pairs_df = generate_member_pairs(
        providers_df.where("is_fraud AND fraud_ring_id >= 0"),
        "fraud_ring_id",
        "provider_id",
    )
    ring_links_df = ring_pairs_df.where(
        RandomSampler(seed, "src, dst").chance("ring link", RING_DENSITY)
    )

    non_fraud_df = materialize(
        with_position(
            providers_df.where("NOT is_fraud").select("provider_id"), ["provider_id"]
        )
    )
    non_fraud_count = non_fraud_df.count()
    sampler = RandomSampler(seed, "provider_id, attempt")

    def generate_candidates(
        sources_df: DataFrame, edge_kind: str, num_attempts: int, target_expr: str
    ) -> DataFrame:
        attempts_df = assign(
            sources_df, attempt=f"explode(sequence(1, {num_attempts}))"
        )
        return assign(
            attempts_df, edge_kind=quoted(edge_kind), target_position=target_expr
        )

    cluster_links_df = generate_candidates(
        non_fraud_df, "cluster", CLUSTER_SIZE - 1, "position + attempt"
    ).where(
        f"position % {CLUSTER_SIZE} + attempt < {CLUSTER_SIZE} AND {sampler.chance('cluster link', CLUSTER_DENSITY)}"
    )
    candidate_dfs = [cluster_links_df]
    if non_fraud_count > 1:
        random_target_expr = f"(position + {sampler.integer('random link', 1, non_fraud_count - 1)}) % {non_fraud_count}"
        candidate_dfs.append(
            generate_candidates(
                non_fraud_df, "random", RANDOM_LINKS, random_target_expr
            )
        )
    if non_fraud_count > 0:
        fraud_providers_df = providers_df.where("is_fraud").select("provider_id")
        candidate_dfs.append(
            generate_candidates(
                fraud_providers_df,
                "cross",
                CROSS_LINKS,
                sampler.integer("cross link", 0, non_fraud_count - 1),
            )
        )
    targets_df = non_fraud_df.selectExpr(
        "position AS target_position", "provider_id AS dst"
    )
    noise_links_df = (
        union_by_name(candidate_dfs)
        .join(targets_df, "target_position")
        .withColumnRenamed("provider_id", "src")
    )
    return _sample_link_attributes(
        union_by_name([noise_links_df, assign(ring_links_df, edge_kind="'ring'")]), seed
    )


def _sample_link_attributes(links_df: DataFrame, seed: int) -> DataFrame:
    """Sample each link's weight and relationship according to its ``edge_kind``."""
    sampler = RandomSampler(seed, "edge_kind, src, dst, attempt")
    weight_exprs = {
        kind: sampler.uniform("weight", *spec.weights)
        for kind, spec in LINK_SPECS.items()
    }
    relationship_exprs = {
        kind: sampler.choice("relationship", spec.relationships)
        for kind, spec in LINK_SPECS.items()
    }

    def build_case_expr(exprs_by_kind: Mapping[str, str]) -> str:
        return (
            "CASE edge_kind "
            + " ".join(
                f"WHEN {quoted(kind)} THEN {sql}" for kind, sql in exprs_by_kind.items()
            )
            + " END"
        )

    return links_df.select(
        *named_columns(source_id="src", target_id="dst"),
        "edge_kind",
        *named_columns(
            relationship=build_case_expr(relationship_exprs),
            weight=build_case_expr(weight_exprs),
            is_fraud_edge="edge_kind = 'ring'",
        ),
    )
