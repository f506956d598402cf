"""Load the input tables from a data folder and export them as CSV."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimrisk.runtime import files
from claimrisk.runtime.sessions import run_concurrently
from claimrisk.schemas import TABLES, cast_to_schema, require_columns
from claimrisk.sources import csv_files
from claimrisk.sources.utilization_files import read_year_folder
from claimrisk.sources.versions import Version, VersionedFolder

SOURCE_TABLES = ("providers", "patients", "claims", "network_edges")

# Session config listing the tables with one record per line, whose CSV files can be split across tasks.
# The others contain names and addresses that may span lines, so each of their files is read by a single task.
SPLIT_CSV_TABLES_KEY = "spark.claimrisk.splitCsvTables"
DEFAULT_SPLIT_CSV_TABLES = (
    "claims,new_claims,submissions,patients,network_edges,utilization"
)

# The ordering column of each table whose row order matters. If a CSV file lacks it, rows are numbered in file order.
_ORDER_COLUMNS = {
    "network_edges": "edge_id",
    "exclusions": "record_id",
    "utilization": "line_id",
}
# Accepted header aliases, mapped to their canonical column names.
_HEADER_SYNONYMS = {"network_edges": {"source": "source_id", "target": "target_id"}}
# Readers for tables of raw lines, which may also be supplied as a folder of raw files.
_RAW_FILE_READERS = {
    "claims_csv": csv_files.read_lines,
    "utilization_csv": read_year_folder,
}

REQUIRED_EXCLUSION_FIELDS = (
    "lastname",
    "firstname",
    "midname",
    "busname",
    "general",
    "specialty",
    "npi",
    "city",
    "state",
    "excltype",
    "excldate",
)


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an input table from CSV. Columns are matched by name, and undeclared ones pass through as strings."""
    multiline = table not in spark.conf.get(
        SPLIT_CSV_TABLES_KEY, DEFAULT_SPLIT_CSV_TABLES
    ).split(",")
    raw_df = csv_files.read_text_columns(spark, path, multiline).withColumnsRenamed(
        _HEADER_SYNONYMS.get(table, {})
    )
    order_column = _ORDER_COLUMNS.get(table)
    if order_column and order_column not in raw_df.columns:
        raw_df = csv_files.add_file_order_row_number(
            csv_files.with_origin(raw_df), order_column
        )
    return cast_to_schema(raw_df, TABLES[table])


def read_exclusion_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an exclusion list from CSV with all fields as strings. Raises if a field needed for curation is missing."""
    exclusions = read_csv_table(spark, path, "exclusions")
    require_columns(exclusions, REQUIRED_EXCLUSION_FIELDS, path)
    return exclusions


def load_if_present(spark: SparkSession, data_dir: str, table: str) -> DataFrame | None:
    """Load a table with its declared types from ``<table>.parquet``, ``<table>.csv`` or raw files; None if absent."""
    base_path = f"{data_dir}/{table}"
    if files.exists(spark, f"{base_path}.parquet"):
        return cast_to_schema(spark.read.parquet(f"{base_path}.parquet"), TABLES[table])
    if files.exists(spark, f"{base_path}.csv"):
        return read_csv_table(spark, f"{base_path}.csv", table)
    if table in _RAW_FILE_READERS and files.exists(spark, base_path):
        return _RAW_FILE_READERS[table](spark, base_path)
    return None


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table like ``load_if_present``, but raise if it is missing."""
    df = load_if_present(spark, data_dir, table)
    if df is None:
        raise FileNotFoundError(
            f"{data_dir} holds neither {table}.parquet nor {table}.csv"
        )
    return df


def load_all(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Load several tables, inspecting their files concurrently, and return them in the order given."""
    return run_concurrently(
        spark, *(partial(load, spark, data_dir, table) for table in tables)
    )


def export_tables(
    tables: Mapping[str, DataFrame], profile: DataFrame, folder: str, run_time: datetime
) -> Version:
    """Publish tables as CSV folders, with a small ``(table_name, metric, amount)`` profile as metadata.

    The published version is itself a data folder that any job can read.
    """
    spark = profile.sparkSession
    output = VersionedFolder(spark, folder)
    draft = output.draft()
    projected = {name: df.select(*TABLES[name]) for name, df in tables.items()}
    write_tasks = (
        partial(csv_files.write_csv, df, draft.path(f"{name}.csv"))
        for name, df in projected.items()
    )
    profile_rows, *_ = run_concurrently(spark, profile.collect, *write_tasks)
    metadata = {
        name: {row.metric: row.amount for row in profile_rows if row.table_name == name}
        for name in tables
    }
    files.create_json(
        spark,
        draft.path("metadata.json"),
        {"run_time": run_time.isoformat(), "tables": metadata},
    )
    return output.commit(draft, tables=list(tables))


def read_export(spark: SparkSession, export: Version) -> dict[str, DataFrame]:
    """Read the exported tables with their declared schemas. Fails if a header does not match."""
    table_names = export.details["tables"]
    read_tasks = (
        partial(csv_files.read_csv, spark, export.path(f"{name}.csv"), TABLES[name])
        for name in table_names
    )
    return dict(zip(table_names, run_concurrently(spark, *read_tasks)))
