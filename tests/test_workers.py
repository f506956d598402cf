"""Tests for excluding loaded modules from garbage collection in Python workers."""

import gc

from claimrisk.runtime.shipping import ship_library
from claimrisk.runtime.workers import freeze_modules


def test_freeze_modules_excludes_worker_modules_from_gc(spark):
    def freeze_and_count_objects(_):
        freeze_modules()
        return len(gc.get_objects()), gc.get_freeze_count()

    ship_library(spark)
    ((tracked_count, frozen_count),) = (
        spark.sparkContext.parallelize([0], 1).map(freeze_and_count_objects).collect()
    )
    assert tracked_count < frozen_count / 10


def test_freeze_modules_is_noop_on_driver():
    initial_freeze_count = gc.get_freeze_count()
    freeze_modules()
    assert gc.get_freeze_count() == initial_freeze_count
