"""Incremental jobs that process all available claims and return the stored result.

Rerunning a job with the same ``out_dir`` processes only new data. The streams read from ``claims.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.runtime.scratch import resolve_output_folder
from claimrisk.schemas import REQUIRED_CLAIM_COLUMNS
from claimrisk.sources.tables import load
from claimrisk.streaming import intake, screening, totals
from claimrisk.streaming.feeds import claim_stream
from claimrisk.streaming.refresh import ProviderVolumes


def stream_claims_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each claim into ``current_claims``, handling duplicate and out-of-order records."""
    folder = resolve_output_folder(spark, out_dir, "current_claims")
    intake.start_claims_upsert_stream(
        _read_claim_stream(spark, data_dir), folder
    ).awaitTermination()
    current_df = intake.current_claims(spark, folder).read()
    return current_df.select(
        "claim_id",
        "received_at",
        "first_received_at",
        "version_count",
        *REQUIRED_CLAIM_COLUMNS,
    )


def stream_provider_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each provider's volume features and risk indicators in ``live_features``."""
    folder = resolve_output_folder(spark, out_dir, "live_features")
    totals.start_live_features_stream(
        _read_claim_stream(spark, data_dir), folder
    ).awaitTermination()
    return totals.live_features(spark, folder).read()


def stream_monthly_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update totals per service month in ``monthly_claims``; late-arriving rows count toward their service month."""
    folder = resolve_output_folder(spark, out_dir, "monthly_claims")
    totals.start_monthly_totals_stream(
        _read_claim_stream(spark, data_dir, totals.MONTH_PARTITIONS), folder
    ).awaitTermination()
    return totals.get_monthly_totals_table(spark, folder).read()


def stream_exclusion_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one alert to ``exclusion_alerts`` for each incoming claim version from an excluded provider."""
    folder = resolve_output_folder(spark, out_dir, "exclusion_alerts")
    screening.start_exclusion_alerts_stream(
        _read_claim_stream(spark, data_dir), load(spark, data_dir, "exclusions"), folder
    ).awaitTermination()
    return screening.get_alerts_table(spark, folder).read()


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh ``provider_volumes`` in monthly batches; corrections supersede earlier versions of a claim."""
    volumes = ProviderVolumes(
        spark, resolve_output_folder(spark, out_dir, "provider_volumes")
    )
    volumes.apply_by_month(load(spark, data_dir, "claims"))
    return volumes.read()


def _read_claim_stream(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    return claim_stream(
        spark, f"{data_dir}/claims.parquet", state_partitions=state_partitions
    )
