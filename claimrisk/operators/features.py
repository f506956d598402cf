"""Per-provider features of billing behaviour.

A feature group declares plain aggregates (``tallies``) and the features derived from them (``figures``). Any set of
groups runs as one aggregation with fixed-size state per provider and partial aggregation before the shuffle, so even
a provider with a third of all claims causes no skew. The streaming job uses the same declarations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.domain import HIGH_PAYING_CODES, THERAPY_CODES
from claimrisk.functions import claim_flags
from claimrisk.functions.numbers import (
    benford_distance,
    entropy,
    first_digit,
    coalesce_zero,
    safe_ratio,
    total,
)
from claimrisk.functions.sql import assign, identifier, named_columns, quoted
from claimrisk.operators.categories import CATEGORICAL_COLUMNS, category_codes, encode
from claimrisk.operators.ordering import top
from claimrisk.schemas import require_columns


@dataclass(frozen=True)
class FeatureGroup:
    """Named SQL expressions, in evaluation order, that define a set of features. Combine groups with ``|``."""

    reads: frozenset[str]
    figures: dict[str, str]
    tallies: dict[str, str]
    per_claim: dict[str, str] = field(default_factory=dict)
    distinct: dict[str, str] = field(default_factory=dict)

    def __or__(self, other: FeatureGroup) -> FeatureGroup:
        return FeatureGroup(
            *(
                getattr(self, attr.name) | getattr(other, attr.name)
                for attr in fields(self)
            )
        )


def volume() -> FeatureGroup:
    """Define billing volume features: claims, amounts, patients and units."""
    claim_stats = {
        "total_claims": "count(*)",
        "total_billed": total("billed_amount"),
        "total_allowed": total("allowed_amount"),
        "total_payment": total("payment_amount"),
        "avg_billed": safe_ratio("sum(billed_amount)", "count(billed_amount)"),
        "std_billed": coalesce_zero("stddev_samp(billed_amount)"),
        "max_billed": coalesce_zero("max(billed_amount)"),
    }
    unit_stats = {
        "avg_units": coalesce_zero("avg(units)"),
        "max_units": coalesce_zero("max(units)"),
        "std_units": coalesce_zero("stddev_samp(units)"),
    }
    return FeatureGroup(
        reads=frozenset(
            {"patient_id", "units", "billed_amount", "allowed_amount", "payment_amount"}
        ),
        tallies=claim_stats | unit_stats,
        distinct={"unique_patients": "patient_id"},
        figures={name: name for name in (*claim_stats, "unique_patients", *unit_stats)},
    )


def code_mix_feature_group(codes: Sequence[str] = THERAPY_CODES) -> FeatureGroup:
    """Define the share of each of ``codes`` among a provider's claims with a non-null code."""
    code_counts = {
        f"claims_{code}": f"count_if(hcpcs_code = {quoted(code)})" for code in codes
    }
    return FeatureGroup(
        reads=frozenset({"hcpcs_code"}),
        tallies={"coded_claims": "count(hcpcs_code)", **code_counts},
        figures={
            f"code_ratio_{code}": safe_ratio(
                identifier(f"claims_{code}"), "coded_claims"
            )
            for code in codes
        },
    )


def billing_feature_group(
    high_paying_codes: Sequence[str] = HIGH_PAYING_CODES,
) -> FeatureGroup:
    """Define indicators of upcoding and phantom billing."""
    return FeatureGroup(
        reads=frozenset(
            {"patient_id", "hcpcs_code", "billed_amount", "allowed_amount"}
        ),
        tallies={
            "total_claims": "count(*)",
            "total_billed": total("billed_amount"),
            "total_allowed": total("allowed_amount"),
            "high_paying_claims": f"count_if({claim_flags.is_high_paying_code(codes=high_paying_codes)})",
        },
        distinct={"unique_patients": "patient_id"},
        figures={
            "high_reimb_code_ratio": safe_ratio("high_paying_claims", "total_claims"),
            "billed_to_allowed_ratio": safe_ratio("total_billed", "total_allowed"),
            "claims_per_patient": "total_claims / greatest(unique_patients, 1)",
        },
    )


def temporal_feature_group() -> FeatureGroup:
    """Define temporal features from the calendar columns stored on the claim. Months are pooled across years."""
    month_counts = {
        f"claims_in_month_{month}": f"count_if(service_month = {month})"
        for month in range(1, 13)
    }
    return FeatureGroup(
        reads=frozenset(
            {
                "service_date",
                "service_hour",
                "day_of_week",
                "is_weekend",
                "is_school_age",
            }
        ),
        per_claim={"service_month": "month(service_date)"},
        tallies={
            "weekend_claims": "count_if(is_weekend)",
            "weekend_known": "count(is_weekend)",
            "school_age_claims": "count_if(is_school_age)",
            "school_hours_claims": f"count_if(is_school_age AND {claim_flags.is_school_hours()})",
            "dated_claims": "count(service_month)",
            **month_counts,
        },
        figures={
            "weekend_billing_ratio": safe_ratio("weekend_claims", "weekend_known"),
            "school_hours_ratio": safe_ratio(
                "school_hours_claims", "school_age_claims"
            ),
            "billing_entropy": entropy(list(month_counts), "dated_claims"),
        },
    )


def geographic_feature_group() -> FeatureGroup:
    """Define geographic features: the share of out-of-state claims and the number of distinct patient states."""
    return FeatureGroup(
        reads=frozenset({"provider_state", "patient_state"}),
        tallies={
            "total_claims": "count(*)",
            "mismatched_claims": f"count_if({claim_flags.is_state_mismatch()})",
        },
        distinct={"unique_patient_states": "patient_state"},
        figures={
            "state_mismatch_ratio": safe_ratio("mismatched_claims", "total_claims"),
            "unique_patient_states": "unique_patient_states",
        },
    )


def benford_feature_group(min_amounts: int = 10) -> FeatureGroup:
    """Define the deviation of billed amounts' first digits from Benford's law; 0 with fewer than ``min_amounts``."""
    digit_counts = {
        f"amounts_with_digit_{digit}": f"count_if(first_digit = {digit})"
        for digit in range(1, 10)
    }
    distance = benford_distance(list(digit_counts), "nonzero_amounts")
    return FeatureGroup(
        reads=frozenset({"billed_amount"}),
        per_claim={"first_digit": first_digit("billed_amount")},
        tallies={
            "amounts": "count(billed_amount)",
            "nonzero_amounts": "count_if(first_digit > 0)",
            **digit_counts,
        },
        figures={
            "benfords_deviation": f"if(amounts >= {min_amounts} AND nonzero_amounts > 0, {distance}, 0D)"
        },
    )


ALL_FEATURES = (
    volume()
    | code_mix_feature_group()
    | billing_feature_group()
    | temporal_feature_group()
    | geographic_feature_group()
    | benford_feature_group()
)

LABEL_COLUMNS = ("is_fraud", "fraud_ring_id")
PROVIDER_INPUTS = ("years_in_practice", "num_locations")
# Labels, fraud rings, fraud patterns and graph metrics are excluded from the model inputs to prevent target leakage.
MODEL_INPUTS = (
    *PROVIDER_INPUTS,
    *(f"{category}_encoded" for category in CATEGORICAL_COLUMNS),
    *ALL_FEATURES.figures,
)


def prepare_claim_inputs(claims: DataFrame, group: FeatureGroup) -> DataFrame:
    """Drop claims with a null provider id and select the columns that the group's aggregates need."""
    require_columns(claims, {"provider_id", *group.reads}, "claims")
    provider_claims = claims.where("provider_id IS NOT NULL")
    return provider_claims.select(
        "provider_id", *sorted(group.reads), *named_columns(**group.per_claim)
    )


def compute_claim_features(
    claims: DataFrame, group: FeatureGroup = ALL_FEATURES
) -> DataFrame:
    """Compute the group's features for every provider in ``claims``. Rows are not deduplicated."""
    by_provider = prepare_claim_inputs(claims, group).groupBy("provider_id")
    aggregates = by_provider.agg(*named_columns(**group.tallies))
    if group.distinct:
        # Inside the main aggregation, a distinct count would shuffle all aggregates once per provider and patient.
        distinct_counts = {
            name: f"count(DISTINCT {column})" for name, column in group.distinct.items()
        }
        aggregates = aggregates.join(
            by_provider.agg(*named_columns(**distinct_counts)), "provider_id", "left"
        )
    return aggregates.select("provider_id", *named_columns(**group.figures))


def with_claim_features(
    providers: DataFrame, claims: DataFrame, group: FeatureGroup = ALL_FEATURES
) -> DataFrame:
    """Add the group's features to ``providers``, defaulting to 0 for providers without claims."""
    joined = providers.join(
        compute_claim_features(claims, group), "provider_id", "left"
    )
    return assign(
        joined, **{name: coalesce_zero(identifier(name)) for name in group.figures}
    )


def build_provider_features(
    providers: DataFrame, claims: DataFrame, codes: DataFrame | None = None
) -> DataFrame:
    """Build one row per provider with its labels (if present), categorical columns and all ``MODEL_INPUTS``.

    ``codes`` are the category codes that a saved model was trained with; by default they come from ``providers``.
    """
    require_columns(
        providers, ["provider_id", *CATEGORICAL_COLUMNS, *PROVIDER_INPUTS], "providers"
    )
    labels = [label for label in LABEL_COLUMNS if label in providers.columns]
    features = with_claim_features(providers.fillna(0, list(PROVIDER_INPUTS)), claims)
    encoded = encode(
        features,
        category_codes(providers) if codes is None else codes,
        keys_from=providers,
    )
    return encoded.select("provider_id", *labels, *CATEGORICAL_COLUMNS, *MODEL_INPUTS)


def get_top_markup_providers(
    providers: DataFrame, claims: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the providers with the highest billed-to-allowed ratio, with supporting metrics."""
    features = with_claim_features(
        providers,
        claims,
        volume()
        | billing_feature_group()
        | temporal_feature_group()
        | benford_feature_group(),
    )
    markup_metrics = features.selectExpr(
        "provider_id",
        "provider_name",
        "total_claims",
        "total_billed",
        "total_allowed",
        "round(billed_to_allowed_ratio, 9) AS billed_to_allowed_ratio",
        "weekend_billing_ratio",
        "benfords_deviation",
    )
    return top(
        markup_metrics, limit, [F.desc("billed_to_allowed_ratio"), "provider_id"]
    )
