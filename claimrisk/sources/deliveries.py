"""Load raw CSV deliveries of claims and merge them into the stored claims table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.parsing import strict_cast
from claimrisk.functions.records import get_field, split_fields
from claimrisk.functions.sql import assign
from claimrisk.operators.joins import union_by_name
from claimrisk.operators.ordering import latest
from claimrisk.runtime.scratch import materialize
from claimrisk.schemas import CLAIMS
from claimrisk.sources.keyed_table import KeyedTable
from claimrisk.sources.reports import publish_bundle, read_part


def parse_claim_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate ``(line_id, file_name, raw_line)`` rows as typed claims, skipping headers and empty lines.

    ``reject_reason`` is the first failed check: ``shape`` (bad quoting or the wrong number of fields), ``value`` (a
    field cannot be cast to its type) or ``key`` (missing ``claim_id`` or ``received_at``). Only rejected lines keep
    their ``raw_line``, and only accepted lines have claim values.
    """
    records_df = lines.where("raw_line <> '' AND NOT startswith(raw_line, 'claim_id,')")
    split_df = assign(records_df, fields=split_fields("raw_line"))
    field_exprs, cast_failure_conditions = [], []
    for index, (name, dtype) in enumerate(CLAIMS.items()):
        if dtype == "string":
            field_exprs.append(f"{get_field('f', index)} AS {name}")
        else:
            field_exprs.append(f"{strict_cast(f'f[{index}]', dtype)} AS {name}")
            cast_failure_conditions.append(
                f"(claim.{name} IS NULL AND fields[{index}] <> '')"
            )
    # Wrap the casts in a lambda; otherwise codegen emits a single method too large for the JVM to compile.
    claim_expr = f"transform(array(fields), f -> if(size(f) = {len(CLAIMS)}, struct({', '.join(field_exprs)}), NULL))[0]"
    validated_df = assign(
        assign(split_df, claim=claim_expr),
        reject_reason=f"""CASE WHEN claim IS NULL THEN 'shape'
                               WHEN {" OR ".join(cast_failure_conditions)} THEN 'value'
                               WHEN claim.claim_id IS NULL OR claim.received_at IS NULL THEN 'key' END""",
    )
    result_df = assign(
        validated_df,
        raw_line="if(reject_reason IS NULL, NULL, raw_line)",
        claim="if(reject_reason IS NULL, claim, NULL)",
    )
    return result_df.select(
        "line_id", "file_name", "reject_reason", "raw_line", "claim.*"
    )


def load_delivery(lines: DataFrame, folder: str) -> DataFrame:
    """Publish a delivery's ``accepted`` and ``quarantine`` parts, then read them back and return their union.

    Both parts replace any earlier load into the same folder, so reruns are idempotent.
    """
    parsed_df = materialize(parse_claim_lines(lines))
    rejected_df = parsed_df.where("reject_reason IS NOT NULL")
    parts = {
        "accepted": parsed_df.where("reject_reason IS NULL").select("line_id", *CLAIMS),
        "quarantine": rejected_df.select(
            "line_id", "file_name", "raw_line", "reject_reason"
        ),
    }
    bundle = publish_bundle(folder, parts, "parquet")
    combined_df = union_by_name(
        [read_part(lines.sparkSession, bundle, name) for name in parts]
    )
    return combined_df.select("line_id", "reject_reason", *CLAIMS)


def stored_claims(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table that holds the latest version of each claim."""
    return KeyedTable(spark, folder, CLAIMS, ["claim_id"])


def merge_delivery(table: KeyedTable, accepted_df: DataFrame) -> DataFrame:
    """Upsert the delivered claim versions that are at least as recent as the stored ones.

    Ties on ``received_at`` within the delivery are broken by the highest ``line_id``. Returns ``(claim_id, outcome)``
    for the claims that were ``inserted`` or ``updated``.
    """
    latest_df = latest(
        accepted_df.select("line_id", *CLAIMS), ["claim_id"], "received_at", "line_id"
    )
    existing_df = table.rows_for(accepted_df.select("claim_id").distinct()).selectExpr(
        "claim_id", "received_at AS held_since"
    )
    upserts_df = latest_df.join(existing_df, "claim_id", "left").where(
        "held_since IS NULL OR received_at >= held_since"
    )
    changes_df = materialize(
        assign(upserts_df, outcome="if(held_since IS NULL, 'inserted', 'updated')")
    )
    table.upsert(changes_df)
    return changes_df.select("claim_id", "outcome")
