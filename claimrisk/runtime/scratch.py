"""Persist intermediate results to shared storage, so that completed work survives executor loss.

Everything is written under ``spark.checkpoint.dir``, inside the subfolder that Spark creates for the running
application.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Sequence

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from claimrisk.runtime import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_lock = threading.Lock()


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if not checkpoint_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(checkpoint_dir or _create_local_temp_folder())
        return sc.getCheckpointDir()


def _create_local_temp_folder() -> str:
    """Create a temporary folder for a local-mode session; it is deleted on process exit."""
    temp_folder = tempfile.mkdtemp(prefix="claimrisk-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused scratch folder path."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for the job output ``name``: under ``out_dir`` if given, otherwise a new scratch folder."""
    return f"{out_dir}/{name}" if out_dir else new_scratch_folder(spark, name)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it to a scratch Parquet table, and return that table.

    Downstream steps get column pruning and accurate size statistics, which Spark uses to choose join strategies. If
    ``target_session`` is given, the table is read back in that session.
    """
    return _write_and_read_back(
        df, new_scratch_folder(df.sparkSession, "table"), target_session
    )


class TemporaryTables:
    """Scratch tables scoped to a ``with`` block, so that loops and long-running streams do not fill the disk.

    Cleanup only deletes data written by this instance.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folder = new_scratch_folder(spark, "temporary")
        self._own_paths: dict[DataFrame | RDD, str] = {}
        self._pinned: list[DataFrame | RDD] = []

    def __enter__(self) -> TemporaryTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in self._pinned:
            table.unpersist()
        for path in (*self._own_paths.values(), self._own_folder):
            self._remove(path)

    def store(
        self,
        df: DataFrame,
        target_session: SparkSession | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Like ``materialize``, but the table is deleted when the block exits."""
        path = f"{self._own_folder}/{uuid.uuid4().hex}"
        table = _write_and_read_back(df, path, target_session, partition_by)
        self._own_paths[table] = path
        return table

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Like the module-level ``checkpoint``, but the files are deleted when the block exits."""
        table = checkpoint(df)
        self._own_paths[table] = (
            table._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        return table

    def pin(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Store ``df`` and cache it partitioned by ``join_keys`` for repeated joins, until the block exits.

        Lost cache blocks are recomputed from the stored table. Caching a checkpoint would not work: when a plan
        references it several times, only the first reference hits the cache and the others reread the files.
        """
        self._pinned.append(self.store(df).repartition(*join_keys).persist())
        return self._pinned[-1]

    def pin_numbered(
        self, df: DataFrame, num_partitions: int, partition_id_column: str
    ) -> DataFrame:
        """Like ``pin``, but assign each row to the partition given by ``partition_id_column``."""
        self._pinned.append(
            self.store(df)
            .repartitionById(num_partitions, partition_id_column)
            .persist()
        )
        return self._pinned[-1]

    def cache[T](self, rdd: RDD[T], reliably: bool = False) -> RDD[T]:
        """Lazily cache ``rdd`` until the block exits; if ``reliably`` is set, also checkpoint it eagerly."""
        self._pinned.append(rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if reliably:
            rdd.checkpoint()
            rdd.count()
            self._own_paths[rdd] = rdd.getCheckpointFile()
        return rdd

    def discard(self, table: DataFrame) -> None:
        """Delete one of this block's tables or checkpoints early, once it is no longer needed."""
        self._remove(self._own_paths.pop(table))

    def replace(self, old_table: DataFrame, df: DataFrame) -> DataFrame:
        """Store ``df``, then discard ``old_table``."""
        new_table = self.store(df)
        self.discard(old_table)
        return new_table

    def _remove(self, path: str) -> None:
        fs, hadoop_path = files.resolve(self._spark, path)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint. Unlike ``materialize``, this preserves partitioning and row order."""
    _get_application_folder(df.sparkSession)
    return df.checkpoint()


def _write_and_read_back(
    df: DataFrame,
    path: str,
    target_session: SparkSession | None,
    partition_by: str | None = None,
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)
