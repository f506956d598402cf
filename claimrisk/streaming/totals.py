"""Streaming aggregates per month and per provider. Each micro-batch upserts only the rows that changed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimrisk.functions.numbers import total
from claimrisk.functions.sql import assign, named_columns
from claimrisk.operators import features
from claimrisk.operators.joins import union_by_name
from claimrisk.schemas import MONEY_TOTAL
from claimrisk.sources.keyed_table import KeyedTable
from claimrisk.streaming.feeds import make_idempotent_batch_writer, start

LATE_AFTER_DAYS = 30
# The state is one row per month, so a few state stores suffice regardless of the session's shuffle partition count.
MONTH_PARTITIONS = 4

MONTHLY_TOTALS = {
    "month_start": "date",
    "claim_count": "bigint",
    "fraud_claims": "bigint",
    "late_claims": "bigint",
    "total_billed": MONEY_TOTAL,
}

LIVE_FEATURES = {
    "provider_id": "string",
    "total_claims": "bigint",
    "unique_patients": "bigint",
    "total_billed": MONEY_TOTAL,
    "std_billed": "double",
    "high_reimb_code_ratio": "double",
    "billed_to_allowed_ratio": "double",
    "claims_per_patient": "double",
    "weekend_billing_ratio": "double",
    "school_hours_ratio": "double",
    "benfords_deviation": "double",
}


def get_monthly_totals_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of total, fraud-labelled and late claim counts and billed amount per calendar month of service."""
    return KeyedTable(
        spark, f"{base_dir}/table", MONTHLY_TOTALS, ["month_start"], buckets=1
    )


def start_monthly_totals_stream(
    claims: DataFrame, base_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains the monthly totals table.

    The state is only one row per month, so old months can stay open for late-arriving data.
    """
    by_month = claims.where("service_date IS NOT NULL").groupBy(
        *named_columns(month_start="trunc(service_date, 'month')")
    )
    totals = by_month.agg(
        *named_columns(
            claim_count="count(*)",
            fraud_claims="count_if(is_fraud)",
            late_claims=f"count_if(datediff(date(received_at), service_date) > {LATE_AFTER_DAYS})",
            total_billed=total("billed_amount"),
        )
    )
    write_batch = make_idempotent_batch_writer(
        get_monthly_totals_table(claims.sparkSession, base_dir)
    )
    return start(
        totals.writeStream.outputMode("update").foreachBatch(write_batch),
        base_dir,
        every,
    )


def live_features(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of cumulative volume and risk features per provider."""
    return KeyedTable(spark, f"{base_dir}/table", LIVE_FEATURES, ["provider_id"])


def start_live_features_stream(
    claims: DataFrame, base_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains the ``live_features`` table, reusing the batch feature definitions.

    Streaming aggregations do not support distinct counts. Instead, the first occurrence of each provider-patient pair
    is unioned in as an extra row. Its remaining columns are null, so it does not affect the other aggregates.
    """
    feature_group = (
        features.volume()
        | features.billing_feature_group()
        | features.temporal_feature_group()
        | features.benford_feature_group()
    )
    claim_inputs = features.prepare_claim_inputs(claims, feature_group)
    first_visits = _deduplicate_within_batches(
        claim_inputs.select("provider_id", "patient_id").dropna()
    ).dropDuplicates()
    events = union_by_name(
        [assign(claim_inputs, is_claim="true"), assign(first_visits, is_claim="false")]
    )
    count_exprs = {
        "total_claims": "count_if(is_claim)",
        "unique_patients": "count_if(NOT is_claim)",
    }
    aggregates = events.groupBy("provider_id").agg(
        *named_columns(**feature_group.tallies | count_exprs)
    )
    features_df = aggregates.select(
        "provider_id", *named_columns(**feature_group.figures)
    ).select(*LIVE_FEATURES)
    write_batch = make_idempotent_batch_writer(
        live_features(claims.sparkSession, base_dir)
    )
    return start(
        features_df.writeStream.outputMode("update").foreachBatch(write_batch),
        base_dir,
        every,
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch.

    On its own, streaming ``dropDuplicates`` would shuffle every copy of a row to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
