"""M-tree vector search tests, checked against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from claimrisk.llm import queries, queries_sql
from claimrisk.llm.metric_shards import ShardLayout
from claimrisk.llm.mtree import MTree
from claimrisk.llm.residues import SCORE_LIMIT
from claimrisk.llm.vector_search import VectorIndex, top_inner_products
from claimrisk.llm.vectors import quantize_embeddings
from claimrisk.runtime.scratch import TemporaryTables
from tests.llm.corpora import run_duckdb_query
from tests.support import assert_same_rows, make_dataframe

SMALL_LAYOUT = ShardLayout(shard_rows=20, block_rows=10, page_rows=4, fanout=4)


def brute_force(vectors, query_ids, k):
    ranked = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            neighbor_id
            for neighbor_id in np.argsort(-scores, kind="stable")[: k + 1]
            if neighbor_id != query_id
        ][:k]
        ranked += [
            (query_id, rank, neighbor_id, scores[neighbor_id])
            for rank, neighbor_id in enumerate(top_ids, 1)
        ]
    return ranked


def run_search(vectors, query_ids, k, **tree_options):
    tree = MTree.build(np.arange(len(vectors)), vectors.astype(float), **tree_options)
    top_k = tree.search(
        query_ids,
        vectors[query_ids].astype(float),
        np.full(len(query_ids), -SCORE_LIMIT),
        k,
    )
    return top_k.computed, [
        (query_id, rank, neighbor_id, score)
        for query_id, entries, scores in zip(query_ids, top_k.entries, top_k.scores)
        for rank, (neighbor_id, score) in enumerate(
            zip(tree.vec_id[entries], scores), 1
        )
    ]


def generate_clustered_vectors(num_clusters, num_vectors):
    rng = np.random.default_rng(7)
    centres = rng.integers(-1000, 1000, (num_clusters, 8))
    return centres[rng.integers(0, num_clusters, num_vectors)] + rng.integers(
        -9, 9, (num_vectors, 8)
    )


def embeddings(spark, vectors):
    return make_dataframe(
        spark, vec_id=range(len(vectors)), embedding=vectors.astype(float).tolist()
    )


def in_order(result_df):
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize(
    ("dimensions", "spread"),
    [(1, 3), (2, 1), (3, 50), (32, 9), (3, 10**9), (2, 0), (0, 1)],
)
def test_tree_is_exact_with_ties_duplicates_and_large_scores(dimensions, spread):
    vectors = np.random.default_rng(6).integers(-spread, spread + 1, (600, dimensions))
    vectors[::3] = vectors[0]
    query_ids = np.arange(0, 600, 7)
    assert run_search(vectors, query_ids, 5, page_rows=8, fanout=4)[1] == brute_force(
        vectors, query_ids, 5
    )


def test_bounds_prune_most_computations_on_clustered_vectors():
    vectors = generate_clustered_vectors(40, 3_000)
    query_ids = np.arange(50)
    num_computations, actual = run_search(vectors, query_ids, 3, page_rows=16)
    assert actual == brute_force(vectors, query_ids, 3)
    assert num_computations < 0.2 * 50 * 3_000


@pytest.mark.overlapped
def test_sample_embeddings_match_sql(spark, sample_dir):
    expected = run_duckdb_query(
        queries_sql.NEAREST_EMBEDDINGS,
        embeddings=pq.read_table(f"{sample_dir}/embeddings.parquet"),
    )
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir).toArrow(), expected)


@pytest.mark.overlapped
def test_search_prunes_shards_with_default_layout(spark):
    vectors = generate_clustered_vectors(12, 100_000)
    embeddings_df = embeddings(spark, vectors)
    with TemporaryTables(spark) as temp_tables:
        index = VectorIndex.build(embeddings_df, temp_tables)
        result_df = index.search(
            embeddings_df.where("vec_id < 200"), 20, whole_numbers=True
        )
        num_shards = index.entries.select("shard").distinct().count()
    assert in_order(result_df) == brute_force(vectors, range(200), 20)
    assert num_shards >= 7 and index.visits.value < 0.25 * 200 * num_shards
    assert index.products.value < 0.2 * 200 * 100_000


@pytest.mark.overlapped
@pytest.mark.parametrize("broadcasts", [True, False])
def test_multilevel_sharding_with_one_third_duplicate_vectors(
    spark, crowded, broadcasts
):
    vectors = np.random.default_rng(8).integers(-2, 3, (150, 3)) / 4
    vectors[::3] = vectors[1]
    embeddings_df = embeddings(spark if broadcasts else crowded, vectors)
    with TemporaryTables(spark) as temp_tables:
        index = VectorIndex.build(embeddings_df, temp_tables, SMALL_LAYOUT)
        assert in_order(
            index.search(embeddings_df.where("vec_id < 60"), 4)
        ) == brute_force(vectors, range(60), 4)
        shard_sizes = [
            row[1]
            for row in index.entries.where("child < 0")
            .groupBy("shard")
            .count()
            .collect()
        ]
    assert (
        len(index.shards.levels) > 1
        and sum(shard_sizes) == 150
        and max(shard_sizes) < 1.5 * SMALL_LAYOUT.shard_rows
    )


@pytest.mark.overlapped
def test_large_finite_vectors_are_included(spark, tmp_path):
    embedding = pa.array([[1, 0], [4e7, 0], [0.5, 0], [0, 4e7]], pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": [0, 1, 2, 20], "embedding": embedding}),
        tmp_path / "embeddings.parquet",
    )
    assert in_order(queries.nearest_embeddings(spark, str(tmp_path))) == [
        *[(0, 1, 1, 163_840_000_000), (0, 2, 2, 2_048), (0, 3, 20, 0)],
        *[(20, 1, 0, 0), (20, 2, 1, 0), (20, 3, 2, 0)],
    ]


@pytest.mark.overlapped
def test_scores_are_exact_when_large_components_cancel(spark):
    vectors = np.array(
        [[2**70, 2**70, 3], *([2**70 * n, -(2**70) * n, n % 7] for n in range(1, 50))],
        object,
    )
    embeddings_df = embeddings(spark, np.vstack([vectors, [-(2**70), 0, 0]]))
    query_df = embeddings_df.where("vec_id = 0")
    assert in_order(
        top_inner_products(query_df, embeddings_df, 30, True, SMALL_LAYOUT)
    ) == brute_force(vectors, [0], 30)
    with pytest.raises(SparkRuntimeException, match="too large for a long"):
        top_inner_products(query_df, embeddings_df, 50, True)


@pytest.mark.overlapped
def test_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0]),
        (9, [0, 0, 1e30]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [math.inf, 1.0]),
        (None, [1.0]),
    ]
    ids, embedding = zip(*valid_rows, *invalid_rows)
    vectors_df = quantize_embeddings(
        make_dataframe(
            spark, vec_id=ids, embedding=embedding, id=ids, x=ids, shard=ids, floor=ids
        ),
        64,
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id % 4 = 0"), vectors_df, 20, whole_numbers=True
    )
    assert in_order(result_df) == [
        (0, 1, 1, 2048),
        (0, 2, 1, 2048),
        (0, 3, 2, 0),
        (0, 4, 9, 0),
        (0, 5, 3, -64),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 20).count() == 0
    assert top_inner_products(vectors_df.limit(0), vectors_df, 20).count() == 0
