"""Tests for Grace hash deduplication, using an in-memory dict keyed by normalized text as the reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimrisk.llm import queries, queries_sql
from claimrisk.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    find_first_occurrences,
)
from claimrisk.runtime.scratch import TemporaryTables
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, run_duckdb_query, text
from tests.support import assert_same_rows


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, content in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", content or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), position == 0, content)
        for content, ids in groups.items()
        for position, doc_id in enumerate(ids)
    )


class SpillCounter(TemporaryTables):
    """Tracks the number of records spilled at each partitioning level."""

    def __init__(self, spark):
        super().__init__(spark)
        self.spilled = []

    def store(self, df):
        stored_df = super().store(df)
        if "hash" in df.columns:
            self.spilled.append(stored_df.count())
        return stored_df


@pytest.mark.parametrize("different_hashes", [1, 7, 1_000])
def test_hash_table_compares_contents_on_collision(different_hashes):
    rng = np.random.default_rng(1)
    values = rng.integers(0, 200, 500)
    order = rng.permutation(500)
    first_row_by_value = {values[row]: row for row in order[::-1]}
    actual = find_first_occurrences(
        pa.array([f"text {value}" for value in values]),
        values % different_hashes,
        order,
    )
    assert actual.tolist() == [first_row_by_value[value] for value in values]


@pytest.mark.overlapped
def test_sample_corpus_matches_duckdb(spark, sample_dir):
    expected = run_duckdb_query(
        queries_sql.EXACT_DUPLICATES,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.exact_duplicates(spark, sample_dir).toArrow(), expected)


@pytest.mark.overlapped
def test_overflowing_buckets_are_repartitioned_until_hot_key_fits(crowded):
    rng = random.Random(2)
    texts = [
        *[text(0, 10)] * 1_500,
        *(text(rng.randint(1, 900), 10) for _ in range(1_500)),
        *[text(0, 900)] * 5,
    ]
    rows = list(zip(rng.sample(range(-9_000, 9_000), len(texts)), texts))
    with SpillCounter(crowded) as temp_tables:
        actual = find_duplicate_groups(
            documents(crowded, rows), temp_tables, table_bytes=2_000
        ).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows)
    assert len(temp_tables.spilled) >= 2 and temp_tables.spilled[1] < len(rows) / 4


@pytest.mark.overlapped
def test_handles_edge_case_rows(spark):
    whitespace_variants = [
        "a b",
        "a \t\r\n\v\f b",
        " a b",
        "\na b",
        "a b ",
        "a b",
        "a\x1cb",
        "A b",
        " ",
        "\t\t",
    ]
    rows = [
        *enumerate([*whitespace_variants, *EDGE_CASE_TEXTS * 2]),
        (None, "a b"),
        (None, "alone"),
        *[(-1, "twice")] * 2,
        (0, "new"),
    ]
    docs = documents(spark, rows, clashing=True)
    with TemporaryTables(spark) as temp_tables:
        assert Counter(
            map(tuple, find_duplicate_groups(docs, temp_tables).collect())
        ) == brute_force(rows)
        assert find_duplicate_groups(documents(spark, []), temp_tables).count() == 0


@pytest.mark.overlapped
def test_deduplication_keeps_one_unmodified_row_per_text(spark):
    rows = [
        (2, "a b"),
        (1, "a\n\nb"),
        (1, "a\n\nb"),
        (2, "c"),
        (None, "d"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(1, "a\n\nb"), (2, "c"), (None, "d"), (3, None)]
    )
