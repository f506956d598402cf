"""Claim-level preparation and checks: calendar, enrichment, pricing, validation and weekly hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimrisk.domain import ANALYST_CODES, ANALYST_CREDENTIALS, TECHNICIAN_CREDENTIAL
from claimrisk.functions import claim_flags
from claimrisk.functions.numbers import safe_ratio, total
from claimrisk.functions.parsing import strict_cast
from claimrisk.functions.sql import assign, named_columns, is_in, quoted, explode_rows
from claimrisk.operators.joins import lookup_join, combine_summaries
from claimrisk.operators.ordering import latest
from claimrisk.runtime.scratch import materialize
from claimrisk.schemas import MONEY_TOTAL

VALIDATION_CHECKS = (
    "unknown_provider",
    "unknown_patient",
    "unknown_code",
    "missing_date",
    "missing_amount",
    "stale_weekday",
    "wrong_weekend",
    "repeated_row",
    "superseded_version",
)


def get_latest_claims(claims: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest version of each claim, with ``claim_id``, ``received_at`` and the given columns."""
    return latest(
        claims.select("claim_id", "received_at", *columns), ["claim_id"], "received_at"
    )


def with_calendar_columns(claims: DataFrame) -> DataFrame:
    """Derive month, weekday (Monday is 0) and weekend from ``service_date``. Invalid date strings become null."""
    if dict(claims.dtypes)["service_date"] == "string":
        claims = assign(claims, service_date=strict_cast("service_date", "date"))
    return assign(
        claims,
        service_month="month(service_date)",
        day_of_week="weekday(service_date)",
        is_weekend=f"weekday(service_date) >= {claim_flags.SATURDAY}",
    )


def with_claim_flags(claims: DataFrame) -> DataFrame:
    """Add the school-age, school-hours, high-paying-code and state-mismatch flags to enriched claims."""
    return assign(
        claims,
        is_school_age=claim_flags.is_school_age(),
        is_school_hours=claim_flags.is_school_hours(),
        is_high_reimb=claim_flags.is_high_paying_code(),
        is_state_mismatch=claim_flags.is_state_mismatch(),
    )


def enrich(claims: DataFrame, providers: DataFrame, patients: DataFrame) -> DataFrame:
    """Left-join provider and patient attributes onto each claim; they are null if the join key is null or unmatched."""
    provider_attributes = providers.selectExpr(
        "provider_id",
        "state AS provider_state",
        "credential AS provider_credential",
        "is_fraud",
        "fraud_ring_id",
        "concat_ws(',', fraud_type) AS fraud_types",
    )
    patient_attributes = patients.selectExpr(
        "patient_id",
        "state AS patient_state",
        "age AS patient_age",
        "diagnosis_code AS patient_diagnosis",
        "severity_level",
        "is_school_age",
    )
    with_provider = lookup_join(
        claims, provider_attributes, "provider_id", row_key="claim_id"
    )
    return lookup_join(
        with_provider,
        patient_attributes,
        "patient_id",
        row_key="claim_id",
        keys_from=claims,
    )


def price(claims: DataFrame, fee_schedule: DataFrame) -> DataFrame:
    """Add each claim's code description, level, rate and ``base_amount``, which is rate times units."""
    fees = fee_schedule.selectExpr(
        "hcpcs_code", "description AS hcpcs_description", "code_level", "rate"
    )
    priced = lookup_join(claims, fees, "hcpcs_code", row_key="claim_id")
    return assign(priced, base_amount=f"cast(rate * units AS {MONEY_TOTAL})")


def validate_claims(
    claims: DataFrame,
    providers: DataFrame,
    patients: DataFrame,
    fee_schedule: DataFrame,
) -> DataFrame:
    """Return one row per check in ``VALIDATION_CHECKS``, with the count and share of claim rows that fail it."""

    def count_unmatched(
        join_key: str, reference_table: DataFrame, check: str
    ) -> DataFrame:
        # Pre-aggregate to one row per key so that hot keys cannot skew the join.
        unmatched = (
            claims.groupBy(join_key)
            .count()
            .join(reference_table, join_key, "left_anti")
        )
        return unmatched.agg(*named_columns(**{check: total("count")}))

    row_checks = claims.agg(
        *named_columns(
            total_rows="count(*)",
            missing_date="count_if(service_date IS NULL)",
            missing_amount="count_if(billed_amount IS NULL OR allowed_amount IS NULL OR payment_amount IS NULL)",
            stale_weekday="count_if(day_of_week <> weekday(service_date))",
            wrong_weekend=f"count_if(is_weekend <> (weekday(service_date) >= {claim_flags.SATURDAY}))",
        )
    )
    version_counts = claims.groupBy("claim_id").agg(
        *named_columns(versions="count(DISTINCT received_at)")
    )
    counts = combine_summaries(
        row_checks,
        version_counts.agg(
            *named_columns(versions=total("versions"), claim_ids="count(*)")
        ),
        count_unmatched("provider_id", providers, "unknown_provider"),
        count_unmatched("patient_id", patients, "unknown_patient"),
        count_unmatched("hcpcs_code", fee_schedule, "unknown_code"),
    )
    counts = assign(
        counts,
        repeated_row="total_rows - versions",
        superseded_version="versions - claim_ids",
    )
    checks = explode_rows(
        *(
            {"check_name": quoted(check), "failed_rows": check}
            for check in VALIDATION_CHECKS
        )
    )
    return assign(
        counts.select(checks, "total_rows"),
        failed_share=safe_ratio("failed_rows", "total_rows"),
    )


def find_excessive_weeks(
    claims: DataFrame, fee_schedule: DataFrame, max_hours: int = 40
) -> DataFrame:
    """Return the patient-weeks (Monday to Sunday) whose deduplicated claims total more than ``max_hours``."""
    latest_claims = get_latest_claims(
        claims,
        [
            "provider_id",
            "patient_id",
            "service_date",
            "hcpcs_code",
            "units",
            "billed_amount",
        ],
    ).dropna(subset=["patient_id", "service_date", "units"])
    unit_minutes = fee_schedule.select("hcpcs_code", "unit_minutes")
    with_minutes = lookup_join(
        latest_claims,
        unit_minutes,
        "hcpcs_code",
        "inner",
        row_key="claim_id",
        keys_from=claims,
    )
    weekly_totals = with_minutes.groupBy(
        "patient_id",
        *named_columns(week_start="date_sub(service_date, weekday(service_date))"),
    ).agg(
        *named_columns(
            total_hours="sum(bigint(units) * unit_minutes) / 60",
            claim_count="count(*)",
            provider_count="count(DISTINCT provider_id)",
            total_billed=total("billed_amount"),
        )
    )
    return weekly_totals.where(f"total_hours > {max_hours}")


def find_unsupervised_billing(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the technicians who billed analyst-level work on a day when no analyst billed for the same patient.

    Only the latest version of each claim counts. Credentials come from the provider table, not from the claim.
    A claim with a null patient or date cannot be matched to an analyst's claim, so it is treated as unsupervised.
    """
    latest_claims = get_latest_claims(
        claims,
        [
            "provider_id",
            "patient_id",
            "service_date",
            "hcpcs_code",
            "billed_amount",
            "payment_amount",
        ],
    )
    staff = providers.where(
        is_in("credential", (TECHNICIAN_CREDENTIAL, *ANALYST_CREDENTIALS))
    )
    roles = staff.select(
        "provider_id",
        *named_columns(by_analyst=is_in("credential", ANALYST_CREDENTIALS)),
    )
    staff_claims = lookup_join(
        latest_claims,
        roles,
        "provider_id",
        "inner",
        row_key="claim_id",
        keys_from=claims,
    )
    # Only claims by analysts or with analyst-level codes get a visit key. The rest aggregate to one row per technician.
    needs_analyst = f"({is_in('hcpcs_code', ANALYST_CODES)}) IS TRUE"
    visit_key = f"if(by_analyst OR {needs_analyst}, concat(unix_date(service_date), ' ', patient_id), NULL)"
    by_visit = staff_claims.groupBy(
        "provider_id",
        "by_analyst",
        *named_columns(needs_analyst=needs_analyst, visit=visit_key),
    )
    visit_aggregates = named_columns(
        claims="count(*)", billed="sum(billed_amount)", paid="sum(payment_amount)"
    )
    visits = materialize(by_visit.agg(*visit_aggregates))

    supervised_visits = (
        visits.where("by_analyst")
        .select("visit", *named_columns(is_supervised="true"))
        .distinct()
    )
    technician_visits = lookup_join(
        visits.where("NOT by_analyst"),
        supervised_visits,
        "visit",
        row_key="provider_id",
    )
    is_unsupervised = "needs_analyst AND is_supervised IS NULL"
    provider_aggregates = named_columns(
        claim_count="sum(claims)",
        analyst_claims="sum(if(needs_analyst, claims, 0))",
        unsupervised_claims=f"sum(if({is_unsupervised}, claims, 0))",
        unsupervised_billed=f"cast({total(f'if({is_unsupervised}, billed, NULL)')} AS {MONEY_TOTAL})",
        unsupervised_paid=f"cast({total(f'if({is_unsupervised}, paid, NULL)')} AS {MONEY_TOTAL})",
    )
    return (
        technician_visits.groupBy("provider_id")
        .agg(*provider_aggregates)
        .where("unsupervised_claims > 0")
    )
