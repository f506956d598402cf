"""Read claims as a stream and write micro-batches to a keyed table exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimrisk.runtime import files
from claimrisk.runtime.sessions import (
    derive_session,
    bind_to_session,
    get_shuffle_partitions,
)
from claimrisk.schemas import CLAIMS, to_ddl
from claimrisk.sources.keyed_table import KeyedTable, Progress

# A larger backlog is split into several micro-batches, which limits the work lost on an interruption.
MAX_BATCH_BYTES = 8 * 2**30

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark sets this local property during each batch. The id is stable as long as the query keeps its checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def claim_stream(
    spark: SparkSession,
    path: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream claims with the declared schema from a Parquet file, or from files arriving in a folder.

    State grows with the number of providers and patients, so it is kept on disk in RocksDB rather than on the heap,
    unless the session configures a state store. ``state_partitions`` defaults to the number of shuffle partitions.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or get_shuffle_partitions(spark)
        )
    }
    spark = derive_session(
        spark,
        (
            settings
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else settings | _ROCKSDB_SETTINGS
        ),
    )
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder or '.'}/{{{file_name}}}"
    return (
        spark.readStream.schema(to_ddl(CLAIMS))
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that polls for files every ``trigger_interval`` or, if None, processes available data and stops."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def make_idempotent_batch_writer(
    table: KeyedTable,
    merge: Callable[[KeyedTable, DataFrame, Progress], None] = KeyedTable.upsert,
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that upserts each batch, or rows derived from it, exactly once via ``merge``.

    The batch id is committed with the rows, so a batch that Spark replays after a restart is not merged again.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        progress = {
            "query": table.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
            "batch": batch_id,
        }
        if table.exists and table.progress.get("query") != progress["query"]:
            raise RuntimeError(
                "the table was filled under another checkpoint; going on would count rows twice"
            )
        if table.progress == progress:
            # A replayed batch must still be computed, or the stream's state store will not advance.
            batch.write.format("noop").mode("append").save()
        else:
            merge(table, bind_to_session(batch, table.spark), progress)

    return write_batch
