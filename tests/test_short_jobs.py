"""Tests for avoiding extra Spark jobs and partial task waves in iterative algorithms."""

from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.runtime.sessions import round_to_full_waves


def test_rdd_is_cached_lazily_on_first_action(spark):
    evaluation_count = spark.sparkContext.accumulator(0)
    with TemporaryTables(spark) as temp_tables:
        cached_rdd = temp_tables.cache(
            spark.sparkContext.parallelize(range(4), 2).map(
                lambda x: evaluation_count.add(1) or x
            )
        )
        assert evaluation_count.value == 0
        assert cached_rdd.collect() == cached_rdd.collect() == [0, 1, 2, 3]
        assert evaluation_count.value == 4


def test_task_counts_above_one_wave_round_down_to_full_waves(spark):
    cores = spark.sparkContext.defaultParallelism
    task_counts = [1, cores, 2 * cores - 1, 2 * cores, 3 * cores - 1]
    assert [round_to_full_waves(spark, num_tasks) for num_tasks in task_counts] == [
        1,
        cores,
        cores,
        2 * cores,
        2 * cores,
    ]
