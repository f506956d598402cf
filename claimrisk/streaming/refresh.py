"""Provider volume aggregates over current claims, refreshed incrementally for each delivery.

The table's journal is a changelog: a claim version is recorded with sign +1 when it becomes current and again with -1
when a correction retracts it. A delivery's own entries are enough to update counts and sums. Earlier entries are
needed only for the claims and provider-patient pairs that the delivery affects, and to recompute the maximum for
providers with a retraction.

Pending deliveries are numbered by ``step``, starting at 1, and the stored journal is step 0. The deltas for all steps
are computed in one pass, so a backlog reads the journal and the stored rows once rather than once per delivery. The
steps are then merged and committed in order.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.numbers import coalesce_zero, safe_ratio, total
from claimrisk.functions.sql import assign, named_columns, quoted, explode_rows
from claimrisk.operators.joins import lookup_join, split_by_bloom_filter, union_by_name
from claimrisk.operators.ordering import latest
from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.schemas import CLAIMS, MONEY, MONEY_TOTAL
from claimrisk.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

_AMOUNT_COLUMNS = {
    "total_billed": "billed_amount",
    "total_allowed": "allowed_amount",
    "total_payment": "payment_amount",
}
_CLAIM_VERSION_SCHEMA = {
    name: CLAIMS[name]
    for name in (
        "claim_id",
        "received_at",
        "provider_id",
        "patient_id",
        "units",
        *_AMOUNT_COLUMNS.values(),
    )
}
_ADDITIVE_METRICS = {
    "total_claims": "bigint",
    "unique_patients": "bigint",
    **dict.fromkeys(_AMOUNT_COLUMNS, MONEY_TOTAL),
    "total_units": "bigint",
    "claims_with_units": "bigint",
}


class ProviderVolumes:
    """A table of per-provider aggregates that tracks which deliveries have been applied."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = {"provider_id": "string", **_ADDITIVE_METRICS, "max_billed": MONEY}
        self._table = KeyedTable(
            spark,
            folder,
            schema,
            ["provider_id"],
            journal_schema={**_CLAIM_VERSION_SCHEMA, "sign": "int"},
        )

    @property
    def applied(self) -> list[str]:
        """The names of the applied deliveries, in the order they were first applied."""
        return list(self._digests)

    def read(self) -> DataFrame:
        """Return one row per provider with at least one current claim."""
        metrics = named_columns(
            max_billed=coalesce_zero("max_billed"),
            avg_units=safe_ratio("total_units", "claims_with_units"),
        )
        active_providers = self._table.read().where("total_claims > 0")
        return active_providers.select(
            "provider_id", "total_claims", "unique_patients", *_AMOUNT_COLUMNS, *metrics
        )

    def apply(self, name: str, delivery: DataFrame) -> None:
        """Merge a delivery of claim versions, unless ``name`` was already applied. Stale versions are ignored."""
        if name not in self.applied:
            self._apply_in_order({name: None}, assign(delivery, step="1"))

    def apply_by_month(self, claims: DataFrame) -> None:
        """Apply claims as one delivery per calendar month of receipt, oldest first, resuming any interrupted run.

        A month is reapplied if it was incomplete when applied or its rows have changed since. The journal tracks
        the versions already seen, so only new ones take effect.
        """
        month_expr = "string(trunc(date(received_at), 'month'))"
        digest = "concat(count(*), ':', sum(cast(xxhash64(claim_id, received_at) AS decimal(28,0))))"
        monthly_digests = sorted(
            claims.groupBy(*named_columns(month=month_expr))
            .agg(*named_columns(digest=digest))
            .collect()
        )
        if pending := {
            name: digest
            for name, digest in monthly_digests
            if self._digests.get(name) != digest
        }:
            step_expr = f"int(array_position(array({', '.join(map(quoted, pending))}), {month_expr}))"
            self._apply_in_order(
                pending, assign(claims, step=step_expr).where("step > 0")
            )

    @property
    def _digests(self) -> dict[str, str | None]:
        """Each applied delivery's row count and checksum when it was applied; None for non-monthly deliveries."""
        return self._table.progress.get("deliveries", {})

    def _apply_in_order(
        self, digests: Mapping[str, str | None], incoming: DataFrame
    ) -> None:
        with TemporaryTables(self._table.spark) as temp_tables:
            entries = _entries(
                incoming.select(*_CLAIM_VERSION_SCHEMA, "step"),
                assign(self._table.journal(), step="0"),
                temp_tables,
            )
            entries = temp_tables.store(entries, partition_by="step")
            pruned_journal = assign(self._table.journal(near=entries), step="0")
            deltas = temp_tables.store(
                _compute_provider_deltas(entries, pruned_journal, len(digests))
            )
            merged = _apply_provider_deltas(
                assign(self._table.rows_for(deltas), step="0"), deltas
            )
            merged = temp_tables.store(merged, partition_by="step")
            for step, (name, digest) in enumerate(digests.items(), start=1):
                progress = {"deliveries": self._digests | {name: digest}}
                self._table.upsert(
                    merged.where(f"step = {step}"),
                    progress,
                    entries.where(f"step = {step}"),
                )
                log.info("applied the delivery %s", name)


def _entries(
    incoming: DataFrame, journal: DataFrame, temp_tables: TemporaryTables
) -> DataFrame:
    """Build the journal entries for each step. Claims with a single row pass through without a shuffle."""
    incoming, journal = (
        assign(df, claim="xxhash64(string(claim_id))") for df in (incoming, journal)
    )
    duplicate_keys = (
        union_by_name([incoming, journal]).groupBy("claim").count().where("count > 1")
    )
    multi_version, single_version = (
        df.drop("claim")
        for df in split_by_bloom_filter(
            incoming, temp_tables.store(duplicate_keys), "claim"
        )
    )
    return union_by_name(
        [
            _build_version_history(multi_version, journal.drop("claim")),
            assign(single_version, sign="1"),
        ]
    )


def _build_version_history(incoming: DataFrame, journal: DataFrame) -> DataFrame:
    """Build the entries for claims with multiple versions. The windows process at most one row per claim and step."""
    existing = (
        journal.where("sign = 1")
        .drop("sign")
        .join(incoming.select("claim_id").distinct(), "claim_id", "left_semi")
    )
    candidates = latest(
        union_by_name([incoming, existing]), ["claim_id", "step"], "received_at"
    )
    claim_window = "PARTITION BY claim_id ORDER BY step"
    prev_received_at = f"max(received_at) OVER ({claim_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    accepted = assign(candidates, held=prev_received_at).where(
        "held IS NULL OR received_at > held"
    )
    validity_intervals = assign(accepted, until=f"lead(step) OVER ({claim_window})")
    insert_and_retract = explode_rows(
        {"step": "step", "sign": "1"}, {"step": "until", "sign": "-1"}
    )
    return validity_intervals.select(*_CLAIM_VERSION_SCHEMA, insert_and_retract).where(
        "step > 0"
    )


def _compute_provider_deltas(
    entries: DataFrame, journal: DataFrame, num_steps: int
) -> DataFrame:
    """Compute the additive metric deltas and ``max_billed`` per provider and step.

    If the step has a retraction (``withdrew``), ``max_billed`` is fully recomputed and replaces the previous maximum.
    """
    entries = entries.where("provider_id IS NOT NULL")
    signed_metrics = named_columns(
        total_claims="sign",
        **{
            name: f"if(sign > 0, {amount}, -{amount})"
            for name, amount in _AMOUNT_COLUMNS.items()
        },
        total_units="bigint(units) * sign",
        claims_with_units="if(units IS NULL, 0, sign)",
        withdrew="sign < 0",
    )
    claim_deltas = entries.select(
        "provider_id", "step", "billed_amount", *signed_metrics
    )
    combined = union_by_name(
        [
            claim_deltas,
            _compute_unique_patient_deltas(entries, journal),
            _recompute_max_billed(entries, journal, num_steps),
        ]
    )
    max_billed_expr = "if(bool_or(withdrew), max(standing), max(billed_amount))"
    aggregates = named_columns(
        **{name: total(name) for name in _ADDITIVE_METRICS},
        max_billed=max_billed_expr,
        withdrew="bool_or(withdrew)",
    )
    return (
        combined.groupBy("provider_id", "step")
        .agg(*aggregates)
        .where("withdrew IS NOT NULL")
    )


def _apply_provider_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each provider's row after every step that changes it.

    The windows process at most one row per provider and step.
    """
    running_window = "OVER (PARTITION BY provider_id ORDER BY step)"
    running_sums = {
        name: coalesce_zero(f"sum({name}) {running_window}")
        for name in _ADDITIVE_METRICS
    }
    running_totals = assign(
        union_by_name([existing, deltas]),
        **running_sums,
        withdrawals=f"count_if(withdrew) {running_window}",
    )
    # A step with a retraction carries a recomputed maximum, so the running maximum resets at that step.
    running_max = (
        "max(max_billed) OVER (PARTITION BY provider_id, withdrawals ORDER BY step)"
    )
    return assign(running_totals, max_billed=running_max).where("step > 0")


def _compute_unique_patient_deltas(entries: DataFrame, journal: DataFrame) -> DataFrame:
    """Compute the ``unique_patients`` delta per provider-patient pair and step.

    The delta is +1 when a pair gains its first current claim and -1 when it loses its last.
    """
    pair_keys = ["provider_id", "patient_id"]
    net_claims = named_columns(net="sum(sign)")
    pair_deltas = (
        entries.dropna(subset=pair_keys).groupBy(*pair_keys, "step").agg(*net_claims)
    )
    prior_counts = (
        journal.groupBy(*pair_keys, "step")
        .agg(*net_claims)
        .join(pair_deltas, pair_keys, "left_semi")
    )
    running_sum = "sum(net) OVER (PARTITION BY provider_id, patient_id ORDER BY step)"
    running_counts = assign(
        union_by_name([pair_deltas, prior_counts]), claims=running_sum
    )
    return running_counts.selectExpr(
        "provider_id",
        "step",
        "int(claims > 0) - int(claims - net > 0) AS unique_patients",
    )


def _recompute_max_billed(
    entries: DataFrame, journal: DataFrame, num_steps: int
) -> DataFrame:
    """Return candidates (``standing``) for the maximum billed amount after each step, for providers with a retraction.

    Each candidate is the largest amount among the claim versions that share a validity interval covering the step.
    """
    corrected_providers = entries.where("sign < 0").select("provider_id").distinct()
    history = lookup_join(
        union_by_name([entries, journal]),
        corrected_providers,
        "provider_id",
        "left_semi",
        row_key="claim_id",
    )
    validity_intervals = history.groupBy("provider_id", "claim_id", "received_at").agg(
        *named_columns(
            amount="max(billed_amount)",
            since="min(step)",
            until=f"min(if(sign < 0, step, {num_steps + 1}))",
        )
    )
    max_per_interval = (
        validity_intervals.where("since < until")
        .groupBy("provider_id", "since", "until")
        .agg(*named_columns(standing="max(amount)"))
    )
    return max_per_interval.selectExpr(
        "provider_id", "explode(sequence(since, until - 1)) AS step", "standing"
    )
