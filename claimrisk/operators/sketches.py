"""Approximate aggregations using fixed-size sketches, for groups too large to count or sort exactly.

Distinct counts use theta sketches. A sketch retains the smallest hashes it has seen, so it is exact for small
groups, is mergeable, and gives the same estimate regardless of row order, partitioning or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimrisk.functions.numbers import total
from claimrisk.functions.sql import assign, double, named_columns
from claimrisk.operators.joins import lookup_join
from claimrisk.runtime.scratch import materialize

# 2^14 hashes per sketch give a standard error of 0.8%, so a 5% error is more than six standard deviations.
SKETCH_SIZE_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def _theta_sketch_expr(column: str) -> str:
    # Theta sketches ignore empty strings as well as nulls; hashing first ensures that empty strings are counted.
    return f"theta_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_SIZE_BITS})"


def estimate_patient_reach(claims: DataFrame) -> DataFrame:
    """Return each provider's claim count, approximate distinct patient count and claims per patient."""
    by_provider = claims.where("provider_id IS NOT NULL").groupBy("provider_id")
    estimate_expr = f"least(theta_sketch_estimate({_theta_sketch_expr('patient_id')}), count(patient_id))"
    counts = by_provider.agg(
        *named_columns(total_claims="count(*)", approx_patients=estimate_expr)
    )
    return assign(
        counts, claims_per_patient="total_claims / greatest(approx_patients, 1)"
    )


def build_practitioner_sketches(lines: DataFrame) -> DataFrame:
    """Return the utilization line count and a theta sketch of practitioners for each procedure code and year."""
    by_code_year = lines.dropna(subset=["rndrng_npi", "hcpcs_cd"]).groupBy(
        "hcpcs_cd", "data_year"
    )
    return by_code_year.agg(
        *named_columns(
            line_count="count(*)", practitioners=_theta_sketch_expr("rndrng_npi")
        )
    )


def merge_practitioner_sketches(sketches: DataFrame) -> DataFrame:
    """Merge ``build_practitioner_sketches`` output per code and year, per code, per year and overall.

    The sketches may come from separate runs. '*' denotes all codes or years. A practitioner who appears in several
    sketches is counted once.
    """
    merged = sketches.cube("hcpcs_cd", "data_year").agg(
        *named_columns(
            scope="elt(int(grouping_id()) + 1, 'code_year', 'code', 'year', 'all')",
            line_count="sum(line_count)",
            approx_providers=f"theta_sketch_estimate(theta_union_agg(practitioners, {SKETCH_SIZE_BITS}))",
        )
    )
    return merged.select(
        "scope", "hcpcs_cd", "data_year", "line_count", "approx_providers"
    ).fillna("*")


def estimate_billed_cutoffs(claims: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Return the approximate ``quantile`` of billed amounts per procedure code, with exact totals of claims above it."""
    billed = claims.selectExpr(
        "hcpcs_code", "billed_amount", "double(billed_amount) AS amount"
    ).dropna()
    estimate_expr = (
        f"percentile_approx(amount, {double(quantile)}, {PERCENTILE_ACCURACY})"
    )
    estimates = materialize(
        billed.groupBy("hcpcs_code").agg(*named_columns(estimate=estimate_expr))
    )
    # The estimate is a double, which loses cent precision on very large amounts, so read the cutoff from the rows.
    by_code = lookup_join(
        billed, estimates, "hcpcs_code", "inner", row_key="billed_amount"
    ).groupBy("hcpcs_code")
    return by_code.agg(
        *named_columns(
            claim_count="count(*)",
            cutoff="max(if(amount <= estimate, billed_amount, NULL))",
            flagged_claims="count_if(amount > estimate)",
            flagged_billed=total("if(amount > estimate, billed_amount, NULL)"),
        )
    )
