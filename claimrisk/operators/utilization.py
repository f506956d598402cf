"""Cast, aggregate and summarize yearly service lines per practitioner and procedure code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.domain import THERAPY_CODES
from claimrisk.functions.numbers import total
from claimrisk.functions.parsing import parse_number_or_zero
from claimrisk.functions.sql import assign, named_columns, is_in, quoted, explode_rows
from claimrisk.functions.text import trim_whitespace
from claimrisk.operators.exclusions import flag_excluded
from claimrisk.operators.joins import combine_summaries, union_by_name
from claimrisk.operators.ordering import top
from claimrisk.runtime.scratch import checkpoint

COUNT_COLUMNS = ("tot_benes", "tot_srvcs", "tot_bene_day_srvcs")
AMOUNT_COLUMNS = (
    "avg_sbmtd_chrg",
    "avg_mdcr_alowd_amt",
    "avg_mdcr_pymt_amt",
    "avg_mdcr_stdzd_amt",
)

_ATTRIBUTE_COLUMNS = {
    "last_org_name": "rndrng_prvdr_last_org_name",
    "first_name": "rndrng_prvdr_first_name",
    "credential": "rndrng_prvdr_crdntls",
    "state": "rndrng_prvdr_state_abrvtn",
    "city": "rndrng_prvdr_city",
    "provider_type": "rndrng_prvdr_type",
    "entity_code": "rndrng_prvdr_ent_cd",
}

# Beneficiaries are summed across lines, so the total is not a distinct count. Averages are not weighted by services.
_VOLUME_AGGREGATES = {
    "total_services": "sum(tot_srvcs)",
    "total_beneficiaries": "sum(tot_benes)",
    "avg_submitted_charge": "avg(avg_sbmtd_chrg)",
    "avg_payment": "avg(avg_mdcr_pymt_amt)",
}

_RISK_LEVEL_EXPR = "if(is_excluded, 'Critical', 'Low')"

PROFILE_INPUTS = (*_VOLUME_AGGREGATES, "num_codes")


def cast_numeric_columns(lines: DataFrame) -> DataFrame:
    """Cast any count and amount columns that are present to numeric types. Unparseable values become 0."""
    count_exprs = {
        column: f"bigint({parse_number_or_zero(column)})" for column in COUNT_COLUMNS
    }
    amount_exprs = {column: parse_number_or_zero(column) for column in AMOUNT_COLUMNS}
    return assign(
        lines,
        **{
            column: expr
            for column, expr in (count_exprs | amount_exprs).items()
            if column in lines.columns
        },
    )


def filter_therapy_lines(
    lines: DataFrame, codes: Sequence[str] = THERAPY_CODES
) -> DataFrame:
    """Filter to exact procedure code matches in ``codes`` and cast numeric columns, as the functions below expect."""
    return cast_numeric_columns(lines.where(is_in("hcpcs_cd", codes)))


def build_practitioner_profiles(
    lines: DataFrame, exclusions: DataFrame | None = None
) -> DataFrame:
    """Build one profile per practitioner, taking each attribute's first non-null value in ``line_id`` order."""
    attributes = {
        name: f"min_by({column}, if({column} IS NULL, NULL, line_id))"
        for name, column in _ATTRIBUTE_COLUMNS.items()
    }
    # The collected set stays small because ``filter_therapy_lines`` keeps only a few codes.
    codes_expr = "array_sort(collect_set(hcpcs_cd))"
    by_practitioner = lines.where("rndrng_npi IS NOT NULL").groupBy(
        *named_columns(provider_id="rndrng_npi")
    )
    profiles = by_practitioner.agg(
        *named_columns(
            **attributes,
            **_VOLUME_AGGREGATES,
            num_codes=f"size({codes_expr})",
            codes_used=f"array_join({codes_expr}, ',')",
        )
    )
    return flag_excluded(profiles, exclusions, "provider_id", row_key=None)


def get_top_providers_by_volume(profiles: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` practitioner profiles by total services, with a display name and risk level."""
    full_name = trim_whitespace("concat_ws(' ', first_name, last_org_name)")
    return top(profiles, limit, [F.desc("total_services"), "provider_id"]).selectExpr(
        "provider_id",
        "item_no",
        f"if(entity_code = 'I', {full_name}, last_org_name) AS provider_name",
        "state",
        "credential",
        "if(entity_code = 'I', 'Individual', 'Organization') AS entity_type",
        "provider_type",
        *_VOLUME_AGGREGATES,
        "codes_used",
        "num_codes",
        "is_excluded",
        f"{_RISK_LEVEL_EXPR} AS risk_level",
    )


def build_screening_results(profiles: DataFrame, is_screened: bool) -> DataFrame:
    """Return each profile's screening result. ``is_screened`` distinguishes 'not excluded' from 'no exclusion list'."""
    result_columns = named_columns(
        is_screened=str(is_screened),
        is_excluded="is_excluded",
        risk_level=_RISK_LEVEL_EXPR,
    )
    return profiles.select("provider_id", "total_services", *result_columns)


def by_code(lines: DataFrame) -> DataFrame:
    """Aggregate providers, services, beneficiaries and average prices per procedure code."""
    per_code = lines.groupBy(*named_columns(hcpcs_code="hcpcs_cd"))
    return per_code.agg(
        *named_columns(
            provider_count="count(DISTINCT rndrng_npi)", **_VOLUME_AGGREGATES
        )
    )


def breakdowns(
    lines: DataFrame, max_states: int = 25, max_provider_types: int = 15
) -> DataFrame:
    """Count providers and services for every year and for the top states and provider types by provider count.

    The yearly section is omitted if ``lines`` has no ``data_year`` column.
    """
    group_keys = {
        "by_year": "data_year",
        "by_state": "rndrng_prvdr_state_abrvtn",
        "by_provider_type": "rndrng_prvdr_type",
    }
    sections = explode_rows(
        *(
            {"section": quoted(section), "group_key": key}
            for section, key in group_keys.items()
        )
    )
    exploded = (
        _ensure_year_column(lines)
        .select(sections, "rndrng_npi", "tot_srvcs")
        .where("group_key IS NOT NULL")
    )
    counts = checkpoint(
        exploded.groupBy("section", "group_key").agg(
            *named_columns(
                provider_count="count(DISTINCT rndrng_npi)",
                total_services="sum(tot_srvcs)",
            )
        )
    )
    order = [F.desc("provider_count"), "group_key"]
    year_rank = F.row_number().over(Window.partitionBy("section").orderBy("group_key"))
    return union_by_name(
        [
            counts.where("section = 'by_year'").withColumn("item_no", year_rank),
            top(counts.where("section = 'by_state'"), max_states, order),
            top(
                counts.where("section = 'by_provider_type'"), max_provider_types, order
            ),
        ]
    )


def summary(lines: DataFrame, exclusions: DataFrame | None = None) -> DataFrame:
    """Return a single row with the counts of lines, practitioners and excluded practitioners, and the years covered."""
    practitioners = flag_excluded(
        lines.groupBy("rndrng_npi").count(), exclusions, "rndrng_npi", row_key=None
    )
    counts = practitioners.agg(
        *named_columns(
            total_records=total("count"),
            unique_providers="count(rndrng_npi)",
            excluded_providers="count_if(is_excluded)",
        )
    )
    years_expr = "array_sort(collect_set(data_year))"
    year_coverage = _ensure_year_column(lines).agg(
        *named_columns(
            years_covered=f"array_join({years_expr}, ',')",
            year_count=f"size({years_expr})",
        )
    )
    return combine_summaries(counts, year_coverage)


def _ensure_year_column(lines: DataFrame) -> DataFrame:
    return (
        lines
        if "data_year" in lines.columns
        else assign(lines, data_year="string(NULL)")
    )
