"""Screening checks for services billed on public holidays or in two states at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimrisk.domain import PATIENT_PLACES, PROVIDER_PLACES
from claimrisk.functions.claim_flags import is_holiday
from claimrisk.functions.numbers import safe_ratio, total
from claimrisk.functions.sql import assign, double, named_columns, is_in
from claimrisk.functions.text import ascii_upper, non_blank
from claimrisk.operators.claims import get_latest_claims
from claimrisk.operators.intervals import find_cross_label_overlaps
from claimrisk.operators.joins import lookup_join
from claimrisk.runtime.scratch import TemporaryTables, materialize
from claimrisk.schemas import MONEY_TOTAL


def aggregate_holiday_claims(claims: DataFrame) -> DataFrame:
    """Aggregate holiday claims per provider and compare with the overall rate, using each claim's latest version.

    ``excess_score`` is the binomial z-score of the holiday claim count, or 0 if the overall rate is 0 or 1.
    Claims with a null provider or service date are dropped.
    """
    latest_claims = get_latest_claims(
        claims, ["provider_id", "service_date", "billed_amount"]
    )
    valid_claims = latest_claims.dropna(subset=["provider_id", "service_date"])
    by_holiday = valid_claims.groupBy(
        "provider_id", *named_columns(holiday=f"if({is_holiday()}, service_date, NULL)")
    )
    per_holiday = by_holiday.agg(
        *named_columns(claims="count(*)", billed="sum(billed_amount)")
    )
    aggregates = named_columns(
        claim_count="sum(claims)",
        holiday_claims="sum(if(holiday IS NULL, 0, claims))",
        holiday_days="count(holiday)",
        holiday_billed=f"cast({total('if(holiday IS NULL, NULL, billed)')} AS {MONEY_TOTAL})",
    )
    per_provider = materialize(per_holiday.groupBy("provider_id").agg(*aggregates))
    (overall_ratio,) = per_provider.selectExpr(
        safe_ratio("sum(holiday_claims)", "sum(claim_count)")
    ).first()
    expected_count = f"claim_count * {double(overall_ratio)}"
    return assign(
        per_provider,
        holiday_ratio=safe_ratio("holiday_claims", "claim_count"),
        overall_ratio=double(overall_ratio),
        excess_score=safe_ratio(
            f"holiday_claims - {expected_count}",
            f"sqrt({expected_count} * {double(1 - overall_ratio)})",
        ),
    )


def build_located_sessions(claims: DataFrame, fee_schedule: DataFrame) -> DataFrame:
    """Return the latest claims with a known provider, state and time, adding ``service_state``, ``start`` and ``stop``.

    Office visits use the provider's state; home and school visits use the patient's. Telehealth and other places of
    service have no state. Times are hours since the Unix epoch. All sessions start on the hour, so rounding end times
    up does not affect overlap detection.
    """
    at_provider, at_patient = (
        is_in("place_of_service", places)
        for places in (PROVIDER_PLACES, PATIENT_PLACES)
    )
    state_expr = f"CASE WHEN {at_provider} THEN provider_state WHEN {at_patient} THEN patient_state END"
    with_state = assign(claims, service_state=ascii_upper(non_blank(state_expr)))
    columns = [
        "provider_id",
        "service_date",
        "service_hour",
        "service_state",
        "billed_amount",
        "hcpcs_code",
        "units",
    ]
    latest_claims = get_latest_claims(with_state, columns).dropna(
        subset=["provider_id", "service_date", "service_state"]
    )
    valid_claims = latest_claims.where("service_hour BETWEEN 0 AND 23 AND units > 0")
    unit_minutes = fee_schedule.select("hcpcs_code", "unit_minutes").where(
        "unit_minutes > 0"
    )
    with_minutes = lookup_join(
        valid_claims,
        unit_minutes,
        "hcpcs_code",
        "inner",
        row_key="claim_id",
        keys_from=claims,
    )
    start_expr = "24L * unix_date(service_date) + service_hour"
    return assign(
        with_minutes,
        start=start_expr,
        stop=f"{start_expr} + (bigint(units) * unit_minutes + 59) div 60",
    )


def find_impossible_sessions(
    claims: DataFrame, providers: DataFrame, fee_schedule: DataFrame
) -> DataFrame:
    """Return the sessions from ``build_located_sessions`` that overlap one by the same provider in another state.

    Each row includes the number of conflicting claims and states. The provider's ``entity_type`` is also included,
    because an organization can legitimately operate in two places at once.
    """
    with TemporaryTables(claims.sparkSession) as tables:
        sessions = tables.store(build_located_sessions(claims, fee_schedule))
        slot_key = "struct(provider_id, service_state, start, stop)"
        conflicts = find_cross_label_overlaps(
            sessions, "provider_id", "service_state"
        ).select(
            *named_columns(
                slot=slot_key,
                conflicting_claims="overlapping",
                conflicting_states="other_labels",
            )
        )
        conflicting_sessions = lookup_join(
            assign(sessions, slot=slot_key),
            conflicts,
            "slot",
            "inner",
            row_key="claim_id",
        )
        entity_types = providers.select("provider_id", "entity_type")
        enriched = lookup_join(
            conflicting_sessions,
            entity_types,
            "provider_id",
            row_key="claim_id",
            keys_from=sessions,
        ).select(
            *(
                "claim_id",
                "provider_id",
                "entity_type",
                "service_date",
                "service_hour",
                "service_state",
            ),
            *("billed_amount", "conflicting_claims", "conflicting_states"),
        )
        return materialize(enriched)
