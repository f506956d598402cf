"""Create Spark sessions and run independent actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import named_columns
from claimrisk.schemas import Schema

# Target range of rows per task. Below the minimum, a task is not worth its startup overhead.
MIN_TASK_ROWS = 40_000
MAX_TASK_ROWS = 2_000_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "claimrisk", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Master, memory and scratch folder are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with some SQL settings overridden; the caller and its other threads are unaffected."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if initial_conf.get(key) != value:
            # A builder can leave application-level configs on a session; they cannot be set and need not be copied.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with ``schema``, which Spark optimizes out of any plan that uses it."""
    empty_df = spark.range(0).where("false")
    return empty_df.select(
        *named_columns(
            **{name: f"cast(NULL AS {dtype})" for name, dtype in schema.items()}
        )
    )


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``session``, so that downstream operations run under that session's settings."""
    return empty_dataframe(session, dict(df.dtypes)).unionByName(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for ``row_count``: one per core given enough rows, and more as the data grows."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_TASK_ROWS)
    )
    return max(2, usable_cores, math.ceil(row_count / MAX_TASK_ROWS))


def round_to_full_waves(spark: SparkSession, num_tasks: int) -> int:
    """Round ``num_tasks`` down to a multiple of the core count, if larger, so the last wave leaves no cores idle."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_tasks - num_tasks % num_cores if num_tasks > num_cores else num_tasks


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Iterative algorithms and small writes leave most cores idle, so overlapping them costs little. The threads
    inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
