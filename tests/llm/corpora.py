"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "zü", "pa", "de", "fi")
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id",
    "version",
    "label",
    "score",
    "path",
    "bucket",
    "marks",
    "length",
    "piece",
    "class_id",
    "a.b",
)
EDGE_CASE_TEXTS = (None, "", " \n\t", "x", "\U0001f600\u00a0İß\x00", "y" * 1_200_000)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` pseudo-random words. Different seeds produce different sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def text(seed: int, count: int) -> str:
    """Return the output of ``generate_words`` as a space-separated string."""
    return " ".join(generate_words(seed, count))


def replace_words(words: list[str], *positions: int) -> list[str]:
    """Return a copy of ``words`` with placeholder words at the given positions."""
    return [
        f"other{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, rows: Mapping | Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with at most three partitions.

    If ``clashing`` is set, add ``CLASHING_COLUMNS`` to test for column name collisions.
    """
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CLASHING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def run_duckdb_query(query: str, **tables: pa.Table) -> pa.Table:
    """Run a SQL query in DuckDB against the given Arrow tables and return the result."""
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    return connection.sql(query).to_arrow_table()
