"""Jobs that enrich, validate and profile claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import named_columns
from claimrisk.operators import claims, profiles, schedules, sketches
from claimrisk.runtime.scratch import checkpoint, resolve_output_folder
from claimrisk.sources.reports import publish_bundle
from claimrisk.sources.tables import SOURCE_TABLES, load, load_all


def claim_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted claim's calendar fields and its school, high-reimbursement and state-mismatch flags."""
    enriched = claims.enrich(
        *load_all(spark, data_dir, "submissions", "providers", "patients")
    )
    return claims.with_claim_flags(claims.with_calendar_columns(enriched)).select(
        "claim_id",
        "received_at",
        "service_date",
        "service_month",
        "day_of_week",
        "is_weekend",
        "is_school_age",
        "is_school_hours",
        "is_high_reimb",
        "is_state_mismatch",
    )


def enrich_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each submitted claim with provider and patient attributes."""
    submissions, providers, patients = load_all(
        spark, data_dir, "submissions", "providers", "patients"
    )
    claim_keys = submissions.select(
        "claim_id", "received_at", "provider_id", "patient_id"
    )
    return claims.enrich(claim_keys, providers, patients)


def price_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each submitted claim using the fee schedule, for comparison with the billed amount."""
    submissions, fee_schedule = load_all(spark, data_dir, "submissions", "fee_schedule")
    billed = submissions.select(
        "claim_id", "received_at", "hcpcs_code", "units", "billed_amount"
    )
    return claims.price(billed, fee_schedule)


def claims_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims that fail each data quality check. Review these counts before relying on a scoring run."""
    return claims.validate_claims(
        *load_all(spark, data_dir, "claims", "providers", "patients", "fee_schedule")
    )


def excessive_weekly_hours(
    spark: SparkSession, data_dir: str, max_hours: int = 40
) -> DataFrame:
    """Find patients billed for more than ``max_hours`` of therapy in one week, across all their providers."""
    return claims.find_excessive_weeks(
        *load_all(spark, data_dir, "claims", "fee_schedule"), max_hours
    )


def unsupervised_credential_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find technicians who billed analyst-level codes when no analyst billed for that patient that day, with totals."""
    return claims.find_unsupervised_billing(
        *load_all(spark, data_dir, "claims", "providers")
    )


def holiday_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's billing on public holidays, when most practices are closed, with the overall rate."""
    return schedules.aggregate_holiday_claims(load(spark, data_dir, "claims"))


def geographic_impossibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose provider billed an overlapping session in another state."""
    return schedules.find_impossible_sessions(
        *load_all(spark, data_dir, "claims", "providers", "fee_schedule")
    )


def claims_distribution_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the distribution of claims by procedure code, fraud label and month to ``claims_distribution``."""
    distribution = checkpoint(
        profiles.claims_distribution(load(spark, data_dir, "claims"))
    )
    publish_bundle(
        resolve_output_folder(spark, out_dir, "claims_distribution"),
        profiles.distribution_sections(distribution),
    )
    return distribution


def code_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure code's percentage of claims, cumulative offset and size relative to the most common code."""
    claims_with_code = load(spark, data_dir, "claims").where("hcpcs_code IS NOT NULL")
    counts = claims_with_code.groupBy("hcpcs_code").agg(
        *named_columns(claim_count="count(*)")
    )
    return profiles.with_shares(counts, "claim_count", "hcpcs_code")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four source tables: row counts, label counts and rates, fraud rings and patient demographics."""
    return profiles.dataset_profile(*load_all(spark, data_dir, *SOURCE_TABLES))


def fraud_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled providers per known fraud pattern."""
    return profiles.pattern_counts(load(spark, data_dir, "providers"))


def approx_anomaly_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 90th percentile of billed amounts per procedure code, with totals of claims above it."""
    return sketches.estimate_billed_cutoffs(load(spark, data_dir, "claims"))
