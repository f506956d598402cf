"""Tests for training data shards and tree traversal."""

import pickle

import numpy as np
import pytest

from claimrisk.operators.learning import classifiers
from claimrisk.operators.learning.classifiers import (
    GradientBoostingLearner,
    RandomForestLearner,
)
from claimrisk.operators.learning.trees import NUM_BINS, Tree, build_shards
from claimrisk.runtime.shipping import ship_library
from tests.support import make_dataframe, values


@pytest.mark.parametrize(("fits", "bytes_per_input"), [(6, 1), (10, 2)])
def test_fits_with_different_bin_edges_share_one_copy_of_the_data(
    spark, fits, bytes_per_input
):
    rng = np.random.default_rng(1)
    feature_matrix = rng.random((2_000, 16))
    fit_mask = rng.random((2_000, fits)) < 0.8
    bin_edges = np.sort(rng.random((fits, 16, NUM_BINS)))
    bin_edges[..., -1] = np.inf
    training_df = make_dataframe(
        spark,
        _inputs=feature_matrix.tolist(),
        _positive=[True, False] * 1_000,
        _in_fit=fit_mask.tolist(),
    )
    ship_library(spark)
    (shard,) = build_shards(training_df.coalesce(1), bin_edges).collect()
    assert len(pickle.dumps(shard)) < 1.5 * bytes_per_input * feature_matrix.size
    for fit_index in range(fits):
        np.testing.assert_array_equal(
            shard.bins(fit_index),
            list(
                map(
                    np.searchsorted,
                    bin_edges[fit_index],
                    feature_matrix[fit_mask[:, fit_index]].T,
                )
            ),
        )


@pytest.mark.parametrize(
    "learner",
    [GradientBoostingLearner(trees=6, depth=2), RandomForestLearner(trees=4, depth=3)],
    ids=lambda learner: learner.name,
)
@pytest.mark.overlapped
def test_out_of_fold_scores_match_standalone_fit(spark, learner):
    x, noise = np.random.default_rng(2).random((2, 2_400))
    df = make_dataframe(
        spark,
        provider_id=range(2_400),
        x=x,
        label=x + noise > 1.3,
        fold=np.arange(2_400) % 12,
    )
    out_of_fold_df = classifiers.compute_out_of_fold_scores(
        [learner], df, ["x"], "label"
    ).where("fold = 11")
    standalone_df = classifiers.fit(
        learner, df.where("fold <> 11"), ["x"], "label"
    ).score(df.where("fold = 11"))
    assert values(out_of_fold_df, "score") == values(standalone_df, "score")


@pytest.mark.parametrize("kind", [np.uint8, float])
@pytest.mark.parametrize("step", [1, 9, 100])
def test_leaf_assignment_is_independent_of_batch_size(kind, step):
    rng = np.random.default_rng(3)
    nodes = np.arange(2**9 - 1)
    is_split = (nodes < 2**8 - 1) & (nodes % 7 != 5)
    feature = rng.integers(5, size=len(nodes))
    threshold = np.where(is_split, rng.integers(NUM_BINS, size=len(nodes)), np.inf)
    tree = Tree(
        8,
        feature,
        threshold,
        np.where(is_split, 2 * nodes + 1, nodes),
        np.zeros(len(nodes)),
        np.zeros(len(nodes)),
    )
    columns = rng.integers(NUM_BINS, size=(5, 40_000)).astype(kind)
    row_indices = np.arange(0, 40_000, step)
    expected = np.zeros_like(row_indices)
    for _ in range(tree.depth):
        expected = tree.left[expected] + (
            columns[feature[expected], row_indices] > threshold[expected]
        )
    np.testing.assert_array_equal(tree.leaves(columns, row_indices), expected)
