"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import json
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from claimrisk.schemas import MONEY, TABLES, TEXT_LIST
from claimrisk.sources.versions import VersionedFolder

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
    TEXT_LIST: pa.list_(pa.string()),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY: Decimal,
}

Rows = Iterable[Mapping[str, Any]]


def arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an input table from partial rows. Omitted columns are null; dates and amounts may be strings."""
    rows, schema = list(rows), TABLES[name]
    assert all(row.keys() <= schema.keys() for row in rows)

    def parse_value(value: Any, data_type: str) -> Any:
        return (
            _STRING_PARSERS[data_type](str(value))
            if value is not None and data_type in _STRING_PARSERS
            else value
        )

    return pa.table(
        {
            column: pa.array(
                [parse_value(row.get(column), data_type) for row in rows],
                _ARROW_TYPES[data_type],
            )
            for column, data_type in schema.items()
        }
    )


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Build an input table with ``arrow_table`` and return it as a DataFrame."""
    return spark.createDataFrame(
        arrow_table(name, rows), ", ".join(map(" ".join, TABLES[name].items()))
    )


def make_dataframe(spark: SparkSession, **columns: Iterable[Any]) -> DataFrame:
    """Create a DataFrame from one sequence of values per column."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def write_data_folder(folder: Path, **tables: Rows) -> str:
    """Write the given input tables to ``folder`` as Parquet files and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def collect_by_key(df: DataFrame, *key_columns: str) -> dict[Any, Row]:
    """Collect rows into a dict by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[column] for column in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "a key occurs twice"
    return rows_by_key


def values(
    df: DataFrame, column: str, key_column: str = "provider_id"
) -> dict[Any, Any]:
    """Collect one column into a dict keyed by ``key_column``, which must be unique."""
    return {key: row[column] for key, row in collect_by_key(df, key_column).items()}


def read_published_records(
    spark: SparkSession, folder: Path, dataset: str
) -> list[dict[str, Any]]:
    """Read a published JSON dataset in file order, parsing it without Spark as a downstream consumer would."""
    files = sorted(
        Path(VersionedFolder(spark, str(folder)).current().path(dataset)).glob("*.json")
    )
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_fields = [
        field for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in exact_fields
        if not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if field in exact_fields:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
        else:
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def reference_roc_auc(scores: Iterable[float], labels: Iterable[bool]) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    scores = np.array(list(scores))
    labels = np.array(list(labels))
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
