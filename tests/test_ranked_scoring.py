"""Tests for scoring inputs that are binned by an ensemble's split thresholds."""

import numpy as np
import pytest

from claimrisk.operators.learning.trees import Tree, bin_values, to_binned_trees


@pytest.mark.parametrize(("count", "bytes_per_input"), [(31, 1), (255, 1), (300, 2)])
def test_binned_and_raw_values_reach_the_same_leaves(count, bytes_per_input):
    def make_stump(threshold):
        return Tree(
            1,
            np.array([1, 0, 0]),
            np.array([threshold, np.inf, np.inf]),
            np.array([1, 1, 2]),
            *np.zeros((2, 3))
        )

    trees = [Tree.root(), *(make_stump(i / 10) for i in range(count))]
    values = np.array(
        [[*np.arange(-2, 2 * count + 2) / 20, np.nan, np.inf, -np.inf]] * 2, np.float32
    )
    (binned_trees, thresholds), row_indices = to_binned_trees(trees, 2), np.arange(
        values.shape[1]
    )
    bins = bin_values(values, thresholds)
    assert bins.itemsize == bytes_per_input
    for raw_tree, binned_tree in zip(trees, binned_trees, strict=True):
        np.testing.assert_array_equal(
            binned_tree.leaves(bins, row_indices),
            raw_tree.leaves(values.astype(float), row_indices),
        )
