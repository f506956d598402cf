"""Streaming alerts for claims from excluded providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimrisk.functions.sql import assign
from claimrisk.operators.exclusions import get_excluded_ids, join_exclusions
from claimrisk.runtime.scratch import TemporaryTables, materialize
from claimrisk.schemas import MONEY
from claimrisk.sources.keyed_table import KeyedTable, Progress
from claimrisk.streaming.feeds import make_idempotent_batch_writer, start

ALERTS = {
    "claim_id": "string",
    "received_at": "timestamp_ntz",
    "provider_id": "string",
    "service_date": "date",
    "billed_amount": MONEY,
    "first_excluded": "date",
    "is_after_exclusion": "boolean",
}


def get_alerts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the append-only table of alerts."""
    return KeyedTable(spark, f"{folder}/table", ALERTS, ["claim_id", "received_at"])


def start_exclusion_alerts_stream(
    claims: DataFrame,
    exclusions: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per claim version from an excluded provider, using a snapshot of the list taken at startup.

    The stream is stateless: rows are deduplicated against the stored alerts, no matter how late they arrive.
    """
    excluded_ids = materialize(get_excluded_ids(exclusions))

    def append_alerts(table: KeyedTable, batch: DataFrame, progress: Progress) -> None:
        with TemporaryTables(table.spark) as temp_tables:
            matches = temp_tables.store(
                join_exclusions(
                    batch, excluded_ids, "provider_id", "claim_id"
                ).distinct()
            )
            new_alerts = matches.join(table.rows_for(matches), table.keys, "left_anti")
            table.upsert(
                assign(
                    new_alerts,
                    is_after_exclusion="(service_date >= first_excluded) IS TRUE",
                ),
                progress,
            )

    claim_versions = claims.select(
        "claim_id", "received_at", "provider_id", "service_date", "billed_amount"
    )
    batch_writer = make_idempotent_batch_writer(
        get_alerts_table(claims.sparkSession, folder), append_alerts
    )
    return start(
        claim_versions.writeStream.foreachBatch(batch_writer), folder, trigger_interval
    )
