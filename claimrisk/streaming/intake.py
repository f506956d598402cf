"""Maintain the current claims table from a stream containing duplicates, corrections and late-arriving versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimrisk.functions.sql import assign, named_columns
from claimrisk.operators.joins import union_by_name
from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.schemas import CLAIMS
from claimrisk.sources.keyed_table import KeyedTable, Progress
from claimrisk.streaming.feeds import make_idempotent_batch_writer, start

CURRENT_CLAIMS = {
    **CLAIMS,
    "first_received_at": "timestamp_ntz",
    "version_count": "bigint",
}
_VERSION_KEY = {"claim_id": "string", "received_at": "timestamp_ntz"}


def current_claims(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each claim's latest version, first receipt time and version count."""
    return KeyedTable(
        spark,
        f"{folder}/table",
        CURRENT_CLAIMS,
        ["claim_id"],
        journal_schema=_VERSION_KEY,
    )


def start_claims_upsert_stream(
    claims: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of claim versions into ``current_claims``.

    There are too many claims for a state store, so the stream is stateless. The table's journal records the versions
    seen so far, so duplicates are detected no matter how late they arrive.
    """
    batch_writer = make_idempotent_batch_writer(
        current_claims(claims.sparkSession, folder), _upsert_batch
    )
    return start(
        claims.writeStream.foreachBatch(batch_writer), folder, trigger_interval
    )


def _upsert_batch(table: KeyedTable, batch: DataFrame, progress: Progress) -> None:
    with TemporaryTables(table.spark) as temp_tables:
        rows_per_version = temp_tables.store(batch.groupBy(*_VERSION_KEY).count())
        batch_versions = rows_per_version.drop("count")
        new_versions, duplicates, updated_ids = (
            batch_versions,
            batch_versions.limit(0),
            batch_versions.select("claim_id").distinct(),
        )
        if table.exists:
            new_versions = temp_tables.store(table.not_in_journal(batch_versions))
            duplicates = temp_tables.store(batch_versions.subtract(new_versions))
            # Most claims are new, so look up ids first and fetch full rows only for claims that already exist.
            updated_ids = temp_tables.store(
                table.rows_for(new_versions).select("claim_id")
            )
        # Every version in the batch is counted, so subtract those already counted by an earlier batch.
        rows = union_by_name(
            [
                table.rows_for(updated_ids),
                batch,
                duplicates.selectExpr("claim_id", "-1L AS version_count"),
            ]
        )
        key_counts = rows_per_version.groupBy("claim_id").agg(
            *named_columns(count="sum(count)")
        )
        changes = table.one_per_key(rows, _merge_claim_versions, key_counts)
        # If received_at is always null, a claim has no latest version to take its columns from, so null its id too.
        table.upsert(
            assign(changes, claim_id="if(received_at IS NULL, NULL, claim_id)"),
            progress,
            entries=new_versions,
        )


def _merge_claim_versions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each claim's incoming rows (null ``version_count``) with its rows that already have a count."""
    grouped = assign(
        rows, arriving="if(version_count IS NULL, struct(received_at), NULL)"
    ).groupBy(*keys)
    merged = grouped.agg(
        *named_columns(
            newest=f"max_by(struct({', '.join(name for name in CLAIMS if name not in keys)}), received_at)",
            first_received_at="min(coalesce(first_received_at, received_at))",
            version_count="zeroifnull(sum(version_count)) + count(DISTINCT arriving)",
        )
    )
    # A claim with only previously seen versions in the batch has a count of 0 here, so its stored row is unchanged.
    return merged.where("version_count > 0").select(
        *keys, "newest.*", "first_received_at", "version_count"
    )
