"""Tests for the per-shard histograms computed at each tree level in gradient boosting."""

import numpy as np
import pytest

from claimrisk.operators.learning import boosting
from claimrisk.operators.learning.trees import NUM_BINS, Shard, Tree


@pytest.mark.parametrize(
    ("rows", "bytes_per_count"), [(255, 1), (256, 2), (65_535, 2), (65_536, 4)]
)
def test_counts_use_smallest_dtype_and_merge_without_overflow(rows, bytes_per_count):
    bin_edges = np.arange(NUM_BINS, dtype=np.uint8).reshape(1, 1, NUM_BINS)
    train_mask = np.packbits(np.ones((1, rows), bool), axis=1)
    shard = Shard(
        np.zeros((1, rows), np.uint8), np.ones(rows, np.uint8), train_mask, bin_edges
    )
    request = boosting._HistogramRequest(Tree.root(), np.zeros(1, int), [], True, 2.0)
    counts, sums = boosting._count({0: request}, (shard, np.zeros((1, rows))))[0]
    assert counts.itemsize == bytes_per_count
    assert boosting._merge_histograms([(counts, sums)] * 3)[:, 0, 0, 0].tolist() == [
        0,
        3 * rows,
        6 * rows,
    ]
