"""Tests for splitting random forest training across tasks."""

import pytest

from claimrisk.operators.learning.bagging import choose_tree_group_count


@pytest.mark.parametrize(
    ("least", "shards", "cores"),
    [(2, 3, 8), (2, 3, 12), (2, 5, 12), (2, 7, 12), (12, 18, 12)],
)
def test_last_task_wave_leaves_few_cores_idle(least, shards, cores):
    num_groups = choose_tree_group_count(least, shards, cores)
    num_tasks = num_groups * shards
    assert num_groups >= least and -num_tasks % cores <= num_tasks / 5
