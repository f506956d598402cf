"""Prepare the exclusion list (parties barred from billing) and screen other tables against it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.domain import (
    EXCLUSION_REASONS,
    OTHER_HEALTHCARE_KEYWORDS,
    THERAPY_KEYWORDS,
)
from claimrisk.functions.numbers import total
from claimrisk.functions.parsing import parse_compact_date
from claimrisk.functions.sql import assign, named_columns, quoted, explode_rows
from claimrisk.functions.text import contains_any, non_blank, map_code, trim_whitespace
from claimrisk.operators.claims import get_latest_claims
from claimrisk.operators.joins import lookup_join, union_by_name
from claimrisk.operators.ordering import top
from claimrisk.runtime.scratch import checkpoint
from claimrisk.schemas import MONEY_TOTAL

MAX_NAME_LENGTH = 50


def with_exclusion_dates(exclusions: DataFrame) -> DataFrame:
    """Add ``excl_date`` and ``excl_year``, which are null where ``excldate`` is not a valid date."""
    return assign(
        assign(exclusions, excl_date=parse_compact_date("excldate")),
        excl_year="year(excl_date)",
    )


def with_specialty_flags(
    exclusions: DataFrame,
    therapy_keywords: Sequence[str] = THERAPY_KEYWORDS,
    other_healthcare_keywords: Sequence[str] = OTHER_HEALTHCARE_KEYWORDS,
) -> DataFrame:
    """Add ``is_therapy_related`` and ``is_healthcare_provider`` from keywords in the specialty and employer type.

    Keywords match as case-insensitive substrings, and a match may span both fields.
    """
    search_text = "upper(concat(coalesce(specialty, ''), ' ', coalesce(general, '')))"
    return assign(
        assign(exclusions, _text=search_text),
        is_therapy_related=contains_any("_text", map(str.upper, therapy_keywords)),
        is_healthcare_provider=contains_any(
            "_text", map(str.upper, (*therapy_keywords, *other_healthcare_keywords))
        ),
    ).drop("_text")


def with_exclusion_reason(
    exclusions: DataFrame, reasons: Mapping[str, str] = EXCLUSION_REASONS
) -> DataFrame:
    """Map the statute code to a ``reason`` column, defaulting to 'Other'."""
    return assign(exclusions, reason=map_code("excltype", reasons, "Other"))


def to_provider_profiles(
    exclusions: DataFrame, keep: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Convert exclusion records to the provider profile schema, so they can be listed alongside scored providers."""
    person_name = (
        "concat_ws(' ', "
        + ", ".join(map(non_blank, ("firstname", "midname", "lastname")))
        + ")"
    )
    business_name = non_blank("busname")
    profile_columns = named_columns(
        provider_id=trim_whitespace("npi"),
        provider_name=f"left(coalesce(nullif({person_name}, ''), {business_name}, 'Unknown'), {MAX_NAME_LENGTH})",
        state=trim_whitespace("state"),
        credential=trim_whitespace("specialty"),
        city=trim_whitespace("city"),
        entity_type=f"if({business_name} IS NULL, 'Individual', 'Organization')",
        exclusion_type="reason",
        exclusion_date="excldate",
        risk_level="'Critical'",
        ensemble_score="1D",
        is_actual_fraud="true",
        total_claims="0L",
        total_billed=f"cast(0 AS {MONEY_TOTAL})",
        unique_patients="0L",
    )
    return with_exclusion_reason(exclusions).select(*keep, *profile_columns)


def get_recent_therapy_exclusions(exclusions: DataFrame, limit: int = 200) -> DataFrame:
    """Return profiles of the most recent therapy-related exclusions; records without a valid date sort last."""
    therapy_exclusions = with_exclusion_dates(
        with_specialty_flags(exclusions).where("is_therapy_related")
    )
    most_recent = top(
        therapy_exclusions, limit, [F.desc_nulls_last("excl_date"), "record_id"]
    )
    return to_provider_profiles(most_recent, keep=("record_id", "item_no"))


def summary(exclusions: DataFrame) -> DataFrame:
    """Return a single row with the total and flagged record counts, the year range and the number of states."""
    return with_exclusion_dates(with_specialty_flags(exclusions)).agg(
        *named_columns(
            total_records="count(*)",
            therapy_related="count_if(is_therapy_related)",
            healthcare_providers="count_if(is_healthcare_provider)",
            date_range="concat(string(min(excl_year)), '-', string(max(excl_year)))",
            states_represented="count(DISTINCT state)",
        )
    )


def breakdowns(
    exclusions: DataFrame,
    start_year: int = 2015,
    max_states: int = 25,
    max_specialties: int = 20,
) -> DataFrame:
    """Count records by year, state, reason and specialty in one scan, as ``(section, group_key, records, item_no)``."""
    year_key = f"if(excl_year >= {start_year}, string(excl_year), NULL)"
    group_keys = {
        "therapy_by_year": f"if(is_therapy_related, {year_key}, NULL)",
        "therapy_by_state": "if(is_therapy_related, state, NULL)",
        "therapy_by_type": "if(is_therapy_related, reason, NULL)",
        "all_by_year": year_key,
        "specialty_dist": f"coalesce({trim_whitespace('specialty')}, 'Unknown')",
    }
    sections = explode_rows(
        *(
            {"section": quoted(section), "group_key": key}
            for section, key in group_keys.items()
        )
    )
    exploded = (
        with_exclusion_reason(with_exclusion_dates(with_specialty_flags(exclusions)))
        .select(sections)
        .where("group_key IS NOT NULL")
    )
    counts = checkpoint(
        exploded.groupBy("section", "group_key").agg(*named_columns(records="count(*)"))
    )

    largest_first = [F.desc("records"), "group_key"]
    # These sections have at most one row per calendar year or known reason, so each window partition stays small.
    small_sections = counts.where(
        "section IN ('therapy_by_year', 'all_by_year', 'therapy_by_type')"
    )
    section_window = Window.partitionBy("section").orderBy(
        F.expr("try_cast(group_key AS int)"), *largest_first
    )
    return union_by_name(
        [
            small_sections.withColumn("item_no", F.row_number().over(section_window)),
            top(
                counts.where("section = 'therapy_by_state'"), max_states, largest_first
            ),
            top(
                counts.where("section = 'specialty_dist'"),
                max_specialties,
                largest_first,
            ),
        ]
    )


def get_excluded_ids(exclusions: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-blank provider id, with its record count and earliest exclusion date."""
    normalized = with_exclusion_dates(exclusions).selectExpr(
        f"{non_blank('npi')} AS excluded_id", "excl_date"
    )
    by_id = normalized.where("excluded_id IS NOT NULL").groupBy("excluded_id")
    return by_id.agg(
        *named_columns(exclusion_records="count(*)", first_excluded="min(excl_date)")
    )


def join_exclusions(
    df: DataFrame,
    excluded_ids: DataFrame,
    provider_id_col: str,
    row_key: str | None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to the result of ``get_excluded_ids`` on the trimmed provider id.

    ``row_key`` spreads a hot provider's rows across partitions to avoid skew. Pass None only when there are few rows
    per provider.
    """
    with_join_key = assign(df, excluded_id=trim_whitespace(provider_id_col))
    if row_key is None:
        return with_join_key.join(excluded_ids, "excluded_id", how).drop("excluded_id")
    return lookup_join(
        with_join_key, excluded_ids, "excluded_id", how, row_key=row_key
    ).drop("excluded_id")


def flag_excluded(
    df: DataFrame,
    exclusions: DataFrame | None,
    provider_id_col: str,
    row_key: str | None,
) -> DataFrame:
    """Add ``is_excluded``: whether the provider is excluded, for any date or reason. False if ``exclusions`` is None."""
    if exclusions is None:
        return assign(df, is_excluded="false")
    excluded_ids = (
        exclusions.selectExpr(f"{non_blank('npi')} AS excluded_id").dropna().distinct()
    )
    flagged = join_exclusions(
        df, assign(excluded_ids, is_excluded="true"), provider_id_col, row_key, "left"
    )
    return flagged.fillna(False, "is_excluded")


def aggregate_excluded_billing(claims: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Aggregate each excluded provider's deduplicated claims, both overall and since its first exclusion date."""
    latest_claims = get_latest_claims(
        claims, ["provider_id", "service_date", "billed_amount", "payment_amount"]
    )
    # Pre-aggregate to one row per provider and day to limit join skew from high-volume providers.
    daily_totals = latest_claims.groupBy("provider_id", "service_date").agg(
        *named_columns(
            claims="count(*)", billed="sum(billed_amount)", paid="sum(payment_amount)"
        )
    )
    matched = join_exclusions(
        daily_totals, get_excluded_ids(exclusions), "provider_id", row_key=None
    )
    since_exclusion = "service_date >= first_excluded"
    return matched.groupBy("provider_id", "exclusion_records", "first_excluded").agg(
        *named_columns(
            claim_count="sum(claims)",
            total_billed=f"cast({total('billed')} AS {MONEY_TOTAL})",
            claims_since=f"sum(if({since_exclusion}, claims, 0))",
            paid_since=f"cast({total(f'if({since_exclusion}, paid, NULL)')} AS {MONEY_TOTAL})",
        )
    )
