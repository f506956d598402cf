"""Jobs that process the provider exclusion list."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import assign
from claimrisk.operators import exclusions
from claimrisk.runtime.scratch import resolve_output_folder
from claimrisk.sources.reports import publish_bundle, read_part
from claimrisk.sources.tables import load, load_all
from claimrisk.sources.versions import Version


def tag_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's exclusion date and its therapy and healthcare specialty flags."""
    tagged_df = exclusions.with_exclusion_dates(
        exclusions.with_specialty_flags(load(spark, data_dir, "exclusions"))
    )
    return tagged_df.select(
        "record_id",
        "excl_date",
        "excl_year",
        "is_therapy_related",
        "is_healthcare_provider",
    )


def exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's statute code to its exclusion reason."""
    return exclusions.with_exclusion_reason(load(spark, data_dir, "exclusions")).select(
        "record_id", "excltype", "reason"
    )


def excluded_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record to a provider profile with a normalized name and entity type."""
    return exclusions.to_provider_profiles(load(spark, data_dir, "exclusions"))


def recent_exclusions(
    spark: SparkSession, data_dir: str, limit: int = 200
) -> DataFrame:
    """Return the most recent therapy-related exclusions."""
    parties_df = exclusions.get_recent_therapy_exclusions(
        load(spark, data_dir, "exclusions"), limit
    )
    return parties_df.drop(
        "ensemble_score",
        "is_actual_fraud",
        "total_claims",
        "total_billed",
        "unique_patients",
    )


def exclusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the exclusion list: total and tagged record counts, year range and number of states."""
    return exclusions.summary(load(spark, data_dir, "exclusions"))


def excluded_provider_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total billed and the amount paid since exclusion for each excluded provider with claims."""
    return exclusions.aggregate_excluded_billing(
        *load_all(spark, data_dir, "claims", "exclusions")
    )


def exclusion_list_curation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the curated list to ``exclusions`` and return record counts by year, state, reason and specialty."""
    records = load(spark, data_dir, "exclusions")
    bundle = publish_exclusions(
        records, resolve_output_folder(spark, out_dir, "exclusions"), run_date
    )
    return read_part(spark, bundle, "breakdowns")


def publish_exclusions(
    records: DataFrame, folder: str, run_date: date | None = None
) -> Version:
    """Publish the ``summary`` (dated ``run_date`` or today), ``breakdowns`` and most recent ``parties`` as a bundle."""
    parts = {
        "summary": assign(
            exclusions.summary(records),
            last_updated=f"DATE '{run_date or date.today()}'",
        ),
        "breakdowns": exclusions.breakdowns(records),
        "parties": exclusions.get_recent_therapy_exclusions(records),
    }
    return publish_bundle(folder, parts)
