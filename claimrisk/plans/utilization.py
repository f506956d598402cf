"""Jobs on the yearly utilization files, and the curation run that publishes them with the exclusion list."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.numbers import round_columns
from claimrisk.functions.sql import assign, named_columns, quoted, explode_rows
from claimrisk.operators import exclusions, sketches, utilization
from claimrisk.operators.joins import union_by_name
from claimrisk.plans.exclusions import publish_exclusions
from claimrisk.runtime.scratch import (
    TemporaryTables,
    checkpoint,
    new_scratch_folder,
    resolve_output_folder,
)
from claimrisk.runtime.sessions import run_concurrently
from claimrisk.sources.reports import publish_bundle, read_part
from claimrisk.sources.tables import load, load_if_present
from claimrisk.sources.utilization_files import extract_utilization
from claimrisk.sources.versions import Version

log = logging.getLogger(__name__)

_LINE = ("line_id", "data_year", "rndrng_npi", "hcpcs_cd")


def utilization_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each line's counts and amounts to numeric types; unparseable values become 0."""
    typed_df = utilization.cast_numeric_columns(load(spark, data_dir, "utilization"))
    numeric_columns = (*utilization.COUNT_COLUMNS, *utilization.AMOUNT_COLUMNS)
    return typed_df.select(
        *_LINE, *(column for column in numeric_columns if column in typed_df.columns)
    )


def flag_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each line whose practitioner is on the exclusion list, if the data folder has one."""
    lines = load(spark, data_dir, "utilization").select(*_LINE)
    return exclusions.flag_excluded(
        lines, load_if_present(spark, data_dir, "exclusions"), "rndrng_npi", "line_id"
    )


def utilization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate therapy utilization across all years into one profile per practitioner."""
    return utilization.build_practitioner_profiles(
        _load_therapy_lines(spark, data_dir),
        load_if_present(spark, data_dir, "exclusions"),
    )


def utilization_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider, service and beneficiary counts and mean prices per therapy code."""
    return utilization.by_code(_load_therapy_lines(spark, data_dir))


def utilization_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return therapy provider and service counts by year, and for the top states and provider types."""
    return utilization.breakdowns(_load_therapy_lines(spark, data_dir))


def utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of therapy lines, practitioners and excluded practitioners, plus the years covered."""
    exclusions_df = load_if_present(spark, data_dir, "exclusions")
    return utilization.summary(
        _load_therapy_lines(spark, data_dir), exclusions_df
    ).drop("year_count")


def approx_utilization_providers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch per code and year in ``practitioner_sketches``, and estimate distinct practitioners from them."""
    sketches_df = sketches.build_practitioner_sketches(
        load(spark, data_dir, "utilization")
    )
    bundle = publish_bundle(
        resolve_output_folder(spark, out_dir, "practitioner_sketches"),
        {"summaries": sketches_df},
        "parquet",
    )
    return sketches.merge_practitioner_sketches(read_part(spark, bundle, "summaries"))


def utilization_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[str] | None = None,
) -> DataFrame:
    """The therapy lines of the raw yearly files, saved in ``utilization_extract`` so that these are scanned once."""
    folder = resolve_output_folder(spark, out_dir, "utilization_extract")
    extract = extract_utilization(
        load(spark, data_dir, "utilization_csv"), folder, years
    )
    for year, scanned_count in extract.scanned.items():
        log.info(
            "utilization of %s: %d lines scanned, %d kept",
            year,
            scanned_count,
            extract.kept[year],
        )
    return extract.lines


def utilization_curation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish curated therapy utilization in ``utilization``, and return the top providers by service volume."""
    lines = _load_therapy_lines(spark, data_dir)
    exclusions_df = load_if_present(spark, data_dir, "exclusions")
    _, top_providers_df = publish_utilization(
        lines, exclusions_df, resolve_output_folder(spark, out_dir, "utilization")
    )
    return top_providers_df


def curation_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    years: Sequence[str] | None = None,
) -> DataFrame:
    """Publish ``exclusions``, ``utilization`` and their ``index`` from the raw inputs, and return the totals.

    The index is written last and references only complete bundles. A rerun reuses a completed utilization extract. If
    ``years`` are given, only those are processed, and the run fails if one is missing. Without an exclusion list in
    the data folder, utilization is published unscreened and the exclusion totals are 0.
    """
    bundles = _publish_curated_bundles(
        spark,
        data_dir,
        load_if_present(spark, data_dir, "exclusions"),
        out_dir,
        run_date,
        years,
    )

    def read_totals(dataset: str, *metrics: str, **aliased_metrics: str) -> DataFrame:
        if dataset in bundles:
            summary_df = read_part(spark, bundles[dataset], "summary")
        else:
            summary_df = spark.range(1, numPartitions=1).select(
                *named_columns(**dict.fromkeys(metrics, "0L"))
            )
        metrics_df = summary_df.select(
            *metrics, *named_columns(dataset=quoted(dataset), **aliased_metrics)
        )
        return metrics_df.unpivot("dataset", None, "metric", "amount")

    exclusion_totals = read_totals(
        "exclusions", "total_records", "therapy_related", "healthcare_providers"
    )
    utilization_totals = read_totals(
        "utilization",
        "total_records",
        "unique_providers",
        "excluded_providers",
        years_covered="year_count",
    )
    return union_by_name([exclusion_totals, utilization_totals])


def curation_late_exclusions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish utilization before the exclusion list is available, then rescreen the saved extract against the list.

    Returns each practitioner's published screening result from both runs, along with each run's count of excluded
    practitioners. The second run does not rescan the raw yearly files.
    """
    out_dir = out_dir or new_scratch_folder(spark, "curation")

    def run_curation(run_number: int, barred: DataFrame | None) -> DataFrame:
        bundle = _publish_curated_bundles(
            spark, data_dir, barred, out_dir, run_date, None
        )["utilization"]
        excluded_count = read_part(spark, bundle, "summary").first().excluded_providers
        screening_df = read_part(spark, bundle, "screening")
        return screening_df.select(
            *named_columns(run_no=str(run_number)),
            "*",
            *named_columns(excluded_providers=f"{excluded_count}L"),
        )

    return union_by_name(
        [run_curation(1, None), run_curation(2, load(spark, data_dir, "exclusions"))]
    )


def publish_utilization(
    lines: DataFrame, barred: DataFrame | None, folder: str
) -> tuple[Version, DataFrame]:
    """Publish the utilization bundle from typed therapy lines, and return it with the unrounded top providers."""
    spark = lines.sparkSession
    with TemporaryTables(spark) as temp_tables:
        lines = temp_tables.store(lines)
        profiles_df, breakdowns_df = run_concurrently(
            spark,
            lambda: temp_tables.store(
                utilization.build_practitioner_profiles(lines, barred)
            ),
            lambda: utilization.breakdowns(lines),
        )
        top_providers_df = checkpoint(
            utilization.get_top_providers_by_volume(profiles_df)
        )
        rounded_amounts = round_columns(2, "avg_submitted_charge", "avg_payment")
        parts = {
            "summary": utilization.summary(lines, barred),
            "providers": assign(top_providers_df, **rounded_amounts),
            "by_code": assign(utilization.by_code(lines), **rounded_amounts),
            "breakdowns": breakdowns_df,
            "screening": utilization.build_screening_results(
                profiles_df, is_screened=barred is not None
            ),
        }
        return publish_bundle(folder, parts), top_providers_df


def _publish_curated_bundles(
    spark: SparkSession,
    data_dir: str,
    barred: DataFrame | None,
    out_dir: str | None,
    run_date: date | None,
    years: Sequence[str] | None,
) -> dict[str, Version]:
    """Publish utilization, the exclusion list if there is one, and then their index. Return the bundles by name."""
    run_date = run_date or date.today()

    def curate_utilization() -> Version:
        lines = utilization.filter_therapy_lines(
            utilization_extract(spark, data_dir, out_dir, years)
        )
        bundle, _ = publish_utilization(
            lines, barred, resolve_output_folder(spark, out_dir, "utilization")
        )
        return bundle

    def curate_exclusions() -> Version:
        return publish_exclusions(
            barred, resolve_output_folder(spark, out_dir, "exclusions"), run_date
        )

    steps = {"utilization": curate_utilization} | (
        {} if barred is None else {"exclusions": curate_exclusions}
    )
    bundles = dict(zip(steps, run_concurrently(spark, *steps.values()), strict=True))
    publish_bundle(
        resolve_output_folder(spark, out_dir, "index"),
        {"datasets": _build_bundle_index(spark, bundles, run_date)},
    )
    return bundles


def _load_therapy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.filter_therapy_lines(load(spark, data_dir, "utilization"))


def _build_bundle_index(
    spark: SparkSession, bundles: dict[str, Version], run_date: date
) -> DataFrame:
    """Return one row per part of each bundle, with the path to its files."""
    index_rows = (
        {
            "dataset": quoted(name),
            "part": quoted(part),
            "path": quoted(bundle.path(part)),
        }
        for name, bundle in bundles.items()
        for part in bundle.details["parts"]
    )
    return spark.range(1, numPartitions=1).select(
        explode_rows(*index_rows), *named_columns(run_date=f"DATE '{run_date}'")
    )
