"""CSV ingestion and export jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators import profiles
from claimrisk.operators.ordering import latest
from claimrisk.runtime.scratch import resolve_output_folder
from claimrisk.runtime.sessions import run_concurrently
from claimrisk.schemas import REQUIRED_CLAIM_COLUMNS
from claimrisk.sources import deliveries
from claimrisk.sources.tables import (
    SOURCE_TABLES,
    export_tables,
    load,
    load_all,
    read_export,
)


def claims_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a raw claims delivery into ``delivery`` and return each line's parsed values or reject reason."""
    return deliveries.load_delivery(
        load(spark, data_dir, "claims_csv"),
        resolve_output_folder(spark, out_dir, "delivery"),
    )


def claims_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a raw delivery into ``stored_claims`` and return every claim with its merge outcome.

    On the first run, the table is initialized with the latest version of each claim in ``data_dir``.
    """
    table = deliveries.stored_claims(
        spark, resolve_output_folder(spark, out_dir, "stored_claims")
    )

    def initialize_if_missing() -> None:
        if not table.exists:
            claims_df = load(spark, data_dir, "claims")
            table.upsert(
                table.one_per_key(
                    claims_df, lambda df, keys: latest(df, keys, "received_at")
                )
            )

    delivery_df, _ = run_concurrently(
        spark, lambda: claims_csv_load(spark, data_dir, out_dir), initialize_if_missing
    )
    outcomes_df = deliveries.merge_delivery(
        table, delivery_df.where("reject_reason IS NULL")
    )
    merged_df = table.read().select("claim_id", "received_at", *REQUIRED_CLAIM_COLUMNS)
    return merged_df.join(outcomes_df, "claim_id", "left").fillna("kept", "outcome")


def source_files_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export the four source tables as CSV to ``source_files`` and return control totals computed from the files."""
    source_dfs = load_all(spark, data_dir, *SOURCE_TABLES)
    export = export_tables(
        dict(zip(SOURCE_TABLES, source_dfs, strict=True)),
        profiles.dataset_profile(*source_dfs),
        resolve_output_folder(spark, out_dir, "source_files"),
        run_time or datetime.now(UTC),
    )
    return profiles.control_totals(*read_export(spark, export).values())
