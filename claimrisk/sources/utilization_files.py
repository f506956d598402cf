"""Extract the therapy lines from raw yearly utilization files and save them for reuse."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimrisk.domain import THERAPY_CODES
from claimrisk.functions.records import get_field, split_fields
from claimrisk.functions.sql import assign, named_columns, is_in, quoted
from claimrisk.functions.text import contains_any
from claimrisk.operators.joins import union_by_name
from claimrisk.runtime import files
from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.schemas import UTILIZATION, UTILIZATION_FIELDS, to_ddl
from claimrisk.sources.csv_files import (
    ORIGIN_COLUMN,
    add_file_order_row_number,
    with_origin,
)
from claimrisk.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class Extract:
    """The extracted lines, with per-year counts of the lines scanned and kept."""

    lines: DataFrame
    scanned: dict[str, int]
    kept: dict[str, int]
    reused: bool


def read_yearly_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read raw lines from one file or folder per year, adding ``data_year`` and origin. Raises on a missing path."""
    return union_by_name(
        [
            with_origin(
                spark.read.text(path).selectExpr(
                    f"{quoted(year)} AS data_year", "value AS raw_line"
                )
            )
            for year, path in sorted(paths.items())
        ]
    )


def read_year_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``<year>.csv`` in ``folder`` with ``read_yearly_files``."""
    file_names = [
        name for name in files.list_folder(spark, folder) if name.endswith(".csv")
    ]
    if not file_names:
        raise FileNotFoundError(f"{folder} holds no yearly files")
    return read_yearly_files(
        spark, {name.removesuffix(".csv"): f"{folder}/{name}" for name in file_names}
    )


def parse_utilization_lines(
    lines: DataFrame, codes: Sequence[str] = THERAPY_CODES
) -> DataFrame:
    """Parse each line into ``(data_year, record)``.

    ``record`` is null unless the line is well-formed and its HCPCS code exactly matches one of ``codes``. It contains
    the line's fields as strings, plus its ``line_id`` or, for lines from ``read_yearly_files``, its origin.
    """
    # Most lines in a national file contain none of the codes, and this prefilter is far cheaper than splitting them.
    fields_expr = (
        f"if({contains_any('raw_line', codes)}, {split_fields('raw_line')}, NULL)"
    )
    # Wrapping the split in a generator stops Spark from re-evaluating it for every field.
    split_df = assign(lines, fields=f"explode(array({fields_expr}))")
    field_exprs = {
        name: get_field("fields", position)
        for name, position in UTILIZATION_FIELDS.items()
    }
    order_column = "line_id" if "line_id" in lines.columns else ORIGIN_COLUMN
    record_expr = f"struct({order_column}, {', '.join(f'{expr} AS {name}' for name, expr in field_exprs.items())})"
    return split_df.select(
        "data_year",
        *named_columns(
            record=f"if({is_in(field_exprs['hcpcs_cd'], codes)}, {record_expr}, NULL)"
        ),
    )


def extract_utilization(
    lines: DataFrame,
    folder: str,
    years: Iterable[str] | None = None,
    codes: Sequence[str] = THERAPY_CODES,
) -> Extract:
    """Save the lines matching ``codes`` as a table partitioned by year, or reuse the previous extract.

    An extract is reused only if it was committed for the same years, codes and input files. If a requested year
    has no input lines, the job fails and nothing is published.
    """
    spark = lines.sparkSession
    years = None if years is None else sorted(years)
    request = {
        "years": years,
        "codes": sorted(codes),
        "input": files.fingerprint(lines),
    }
    output = VersionedFolder(spark, folder)
    version = output.latest()
    reused = (
        version is not None
        and request["input"] is not None
        and version.details["request"] == request
    )
    if not reused:
        requested_lines = (
            lines if years is None else lines.where(is_in("data_year", years))
        )
        draft = output.draft_after(version)
        with TemporaryTables(spark) as temp_tables:
            # This is the only scan of the raw lines. For rejected lines, only the year is materialized.
            parsed = temp_tables.store(parse_utilization_lines(requested_lines, codes))
            counts = parsed.groupBy("data_year").agg(
                *named_columns(scanned="count(*)", kept="count(record.hcpcs_cd)")
            )
            yearly_counts = sorted(counts.collect())
            scanned_counts, kept_counts = (
                {row.data_year: row[metric] for row in yearly_counts}
                for metric in ("scanned", "kept")
            )
            if missing_years := [
                year for year in years or () if year not in scanned_counts
            ]:
                raise FileNotFoundError(
                    f"no utilization lines could be read for {', '.join(missing_years)}"
                )
            _assign_line_ids(parsed).write.parquet(
                draft.path("lines"), partitionBy="data_year"
            )
        version = output.commit(
            draft, request=request, scanned=scanned_counts, kept=kept_counts
        )
    return Extract(
        _read_extract_lines(spark, version),
        version.details["scanned"],
        version.details["kept"],
        reused,
    )


def _read_extract_lines(spark: SparkSession, version: Version) -> DataFrame:
    return (
        spark.read.schema(to_ddl(UTILIZATION))
        .parquet(version.path("lines"))
        .select(*UTILIZATION)
    )


def _assign_line_ids(parsed: DataFrame) -> DataFrame:
    """Flatten the non-null records. If they have no ``line_id``, number them by year and origin."""
    records = parsed.where("record IS NOT NULL").select("data_year", "record.*")
    return (
        add_file_order_row_number(records, "line_id", first_by=["data_year"])
        if ORIGIN_COLUMN in records.columns
        else records
    )
