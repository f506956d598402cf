"""Tests for residue-arithmetic inner products and hard-negative mining.

Inner products are checked against Python integer arithmetic, and mining against brute-force scoring of all pairs.
"""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimrisk.llm import queries, queries_sql
from claimrisk.llm.hard_negatives import MiningConfig, mine_hard_negatives
from claimrisk.llm.residues import SCORE_LIMIT, exact_inner_products, select_moduli
from tests.llm.corpora import run_duckdb_query
from tests.support import assert_same_rows, make_dataframe


def dot_product(a, b):
    return sum(int(x) * int(y) for x, y in zip(a, b))


def brute_force(rows, anchor_ids):
    triplets = []
    for anchor_id, anchor_label, anchor_vector in {
        row[0]: row for row in rows if row[0] in anchor_ids
    }.values():
        ranked = sorted(
            (-dot_product(anchor_vector, vector), vec_id, label)
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        for positive_score, positive_id in [
            (-sort_key, vec_id)
            for sort_key, vec_id, label in ranked
            if label == anchor_label
        ][:5]:
            negatives = [
                (-sort_key, vec_id)
                for sort_key, vec_id, label in ranked
                if label != anchor_label
                and 50 * positive_score <= -100 * sort_key <= 95 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (score, vec_id) in enumerate(negatives[:3], 1)
            ]
    return sorted(triplets)


def embeddings(spark, rows):
    ids, labels, vectors = zip(*rows)
    return make_dataframe(
        spark,
        vec_id=ids,
        label=labels,
        embedding=vectors,
        id=ids,
        windows=ids,
        pool=ids,
        _x=ids,
    )


@pytest.mark.parametrize(
    ("size", "width"),
    [(1, 1), (255, 256), (300, 700), (2**26, 9), (2**31, 3), (2**52, 4)],
)
def test_inner_products_are_exact_and_saturate_on_overflow(size, width):
    left, right = np.random.default_rng(3).integers(-size, size + 1, (2, 30, width))
    left[0], right[0], right[1] = size, size, -size
    expected = [
        [max(-SCORE_LIMIT, min(dot_product(a, b), SCORE_LIMIT)) for b in right]
        for a in left
    ]
    assert (
        exact_inner_products(left.astype(float), right.astype(float)).tolist()
        == expected
    )


def test_large_terms_cancel_exactly():
    left = np.array([[2.0**130, 2.0**130, 3]])
    right = np.array([[2.0**120, -(2.0**120), -7]])
    assert exact_inner_products(left, right).tolist() == [[-21]]


def test_selects_fewest_moduli_for_score_bound():
    assert [len(select_moduli(bound)) for bound in (0, 254, 255, 100_000, 2**62)] == [
        1,
        1,
        2,
        2,
        8,
    ]
    with pytest.raises(OverflowError):
        select_moduli(math.inf)


@pytest.mark.overlapped
def test_sample_embeddings_match_duckdb(spark, sample_dir):
    expected = run_duckdb_query(
        queries_sql.HARD_NEGATIVES,
        embeddings=pq.read_table(f"{sample_dir}/embeddings.parquet"),
    )
    assert len(expected)
    assert_same_rows(queries.hard_negatives(spark, sample_dir).toArrow(), expected)


@pytest.mark.overlapped
def test_tiled_mining_handles_ties_duplicates_and_label_skew(crowded):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (200, 3))
    labels = rng.choice([0, 0, 0, 1, 2], 200)
    vectors[::3], vectors[5], labels[10] = vectors[0], 0, 9
    rows = list(zip(range(-100, 100), labels.tolist(), vectors.tolist()))
    embeddings_df = embeddings(crowded, rows)
    actual = mine_hard_negatives(
        embeddings_df.where("vec_id % 5 = 0"),
        embeddings_df,
        MiningConfig(block_rows=9, shard_rows=30),
    )
    assert sorted(map(tuple, actual.collect())) == brute_force(
        rows, range(-100, 100, 5)
    )


@pytest.mark.overlapped
def test_score_bounds_are_inclusive_and_edge_cases_are_handled(spark):
    boundary_rows = [(n, 2, [score, 0]) for n, score in enumerate([96, 95, 50, 49], 10)]
    large_value_rows = [
        (50, 3, [0, 2**31]),
        (51, 3, [0, 2**31]),
        (52, 4, [2**100, 2**30]),
        (53, 4, [0, 2**30 - 1]),
    ]
    valid_rows = [
        *[(0, 1, [1])] * 2,
        *[(1, 1, [100, 0])] * 2,
        (2, 1, []),
        (3, 1, [-8, 0]),
        (4, 2, [-6]),
        *boundary_rows,
        *large_value_rows,
    ]
    scaled_rows = [
        (n, label, [x / 256 for x in vector]) for n, label, vector in valid_rows
    ]
    invalid_rows = [
        (20, None, [0.3]),
        (21, 2, None),
        (22, 2, [0.3, None]),
        (23, 2, [0.3, math.nan]),
        (None, 2, [0.3]),
    ]
    embeddings_df = embeddings(
        spark, [*scaled_rows, *invalid_rows, (100, 1, [math.inf])]
    )
    actual = sorted(map(tuple, queries.training_triplets(embeddings_df).collect()))
    assert actual == brute_force(valid_rows, [0, 50])
    assert {row[3:] for row in actual if row[4]} == {
        (11, 100, 95),
        (12, 100, 50),
        (52, 2**62, 2**61),
    }
    assert queries.training_triplets(embeddings_df.limit(0)).count() == 0


@pytest.mark.overlapped
def test_raises_when_positive_score_overflows_long(spark):
    with pytest.raises(Exception, match="too large for a long"):
        queries.training_triplets(embeddings(spark, [(0, 1, [1e30]), (1, 1, [1e30])]))
