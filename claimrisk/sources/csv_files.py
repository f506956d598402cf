"""Read and write CSV files (RFC 4180, UTF-8, with a header), preserving every character of every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import identifier, named_columns
from claimrisk.operators.ordering import with_position
from claimrisk.schemas import TEXT_LIST, Schema, SchemaError, cast_to_schema

ORIGIN_COLUMN = "_origin"
# Multiline CSV files are not splittable and are read by a single task, so cap the records written per file.
MAX_FILE_RECORDS = 250_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _to_csv_field_sql(column: str, dtype: str) -> str:
    if dtype == "boolean":
        return f"CASE WHEN {column} THEN 'True' WHEN NOT {column} THEN 'False' END"
    return f"to_json({column})" if dtype == TEXT_LIST else f"string({column})"


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a new CSV folder, with nulls as empty fields, booleans as True and False, and string arrays as JSON."""
    formatted_df = frame.select(
        *named_columns(
            **{
                name: _to_csv_field_sql(identifier(name), dtype)
                for name, dtype in frame.dtypes
            }
        )
    )
    formatted_df.write.option("maxRecordsPerFile", MAX_FILE_RECORDS).csv(
        path, **_CSV_OPTIONS
    )


def read_text_columns(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read all columns as strings, with trimmed, lowercase header names. Empty fields are null.

    Spark can split a file across tasks only if ``multiline`` is false, which requires values without line breaks. The
    read fails if a file's header differs from the first file's, or if a record has the wrong number of fields.
    """
    raw_df = spark.read.csv(
        path, multiLine=multiline, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    return raw_df.toDF(*(name.strip().lower() for name in raw_df.columns))


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files whose header must list exactly the columns of ``schema``."""
    raw_df = read_text_columns(spark, path)
    if raw_df.columns != list(schema):
        raise SchemaError(
            f"the header of {path} is {raw_df.columns}, but {list(schema)} was declared"
        )
    return cast_to_schema(raw_df, schema)


def with_origin(scan_df: DataFrame) -> DataFrame:
    """Add ``ORIGIN_COLUMN`` to a file scan. Sorting by it orders rows by file path and position within the file."""
    origin_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS row)"
    return scan_df.selectExpr("*", f"{origin_expr} AS {ORIGIN_COLUMN}")


def add_file_order_row_number(
    df: DataFrame, output_column: str, first_by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``ORIGIN_COLUMN`` with a leading 1-based row number, ordered by ``first_by`` and then file order."""
    sort_columns = [*first_by, ORIGIN_COLUMN]
    indexed_df = with_position(
        df.selectExpr(f"struct(* EXCEPT ({ORIGIN_COLUMN})) AS record", *sort_columns),
        sort_columns,
    )
    return indexed_df.selectExpr(f"position + 1 AS {output_column}", "record.*")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of text files as ``(line_id, file_name, raw_line)``."""
    lines = spark.read.text(path).selectExpr("_metadata.file_name", "value AS raw_line")
    return add_file_order_row_number(with_origin(lines), "line_id")
