"""Run Arrow functions in Spark tasks on chunks small enough to bound worker memory.

Each chunk holds about ``PORTION_BYTES`` of input. A text or group is never split across chunks, except by
``map_group_chunks`` and ``map_with_side_input``, which split large groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimrisk.functions.sql import assign, named_columns
from claimrisk.llm.arrays import slice_by_weight, run_offsets
from claimrisk.operators.joins import fits_broadcast, join_groups
from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.runtime.sessions import (
    derive_session,
    bind_to_session,
    get_shuffle_partitions,
)
from claimrisk.runtime.shipping import ship_library
from claimrisk.runtime.workers import release_memory

PORTION_BYTES = 1 << 20
SMALL_BATCH_BYTES = 2 * PORTION_BYTES
_ROW_OVERHEAD_BYTES = 64

Columns = dict[str, np.ndarray | pa.Array]


def sanitized_text(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(docs["text"].cast("string")), F.lit(""))


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select ``(id, version, text)``, where ``version`` is a hash that distinguishes texts with the same id."""
    text = sanitized_text(docs)
    return docs.select(
        docs["doc_id"].cast("long").alias("id"),
        F.hash(text).alias("version"),
        text.alias("text"),
    )


def with_small_batches(
    df: DataFrame,
    extra_conf: Mapping[str, str] | None = None,
    batch_bytes: int = SMALL_BATCH_BYTES,
) -> DataFrame:
    """Bind ``df`` to a session with small Arrow batches, reducing memory use in both the JVM and the Python worker."""
    conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes),
        **(extra_conf or {}),
    }
    return bind_to_session(df, derive_session(df.sparkSession, conf))


def with_shuffle_cleanup(
    df: DataFrame,
    extra_conf: Mapping[str, str] | None = None,
    batch_bytes: int = 8 * PORTION_BYTES,
) -> DataFrame:
    """Like ``with_small_batches``, but delete shuffle files after each step. For steps that materialize their output."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return with_small_batches(df, {**cleanup_conf, **(extra_conf or {})}, batch_bytes)


@contextmanager
def shared[T](spark: SparkSession, value: T) -> Iterator[Broadcast[T]]:
    """Broadcast a value of bounded size and destroy the broadcast when the ``with`` block exits."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF that returns one value per document."""
    ship_library(docs.sparkSession)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk_slice]) for chunk_slice in _slice_texts(texts)]
            or [func(texts)]
        )

    return F.arrow_udf(apply, return_type)(sanitized_text(docs))


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each chunk of ``rows`` to any number of output rows. The ``text`` column must not contain nulls."""
    ship_library(rows.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_and_release_memory(batches):
            for chunk_slice in _slice_texts(batch["text"]):
                yield pa.record_batch(func(batch[chunk_slice]))

    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Repartition ``rows`` by non-null ``keys`` and call ``func`` with batches of complete groups and their offsets.

    The caller must bound the group size. Unlike ``applyInArrow``, this has no per-group overhead.
    """
    ship_library(rows.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_offsets in _iter_complete_groups(
            _iter_and_release_memory(batches), keys
        ):
            row_bytes = batch.nbytes // len(batch) + 1
            for group_slice in slice_by_weight(
                np.diff(group_offsets) * row_bytes, PORTION_BYTES
            ):
                offsets = group_offsets[group_slice.start : group_slice.stop + 1]
                yield pa.record_batch(
                    func(batch[offsets[0] : offsets[-1]], offsets - offsets[0])
                )

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)


def map_group_chunks(
    rows: DataFrame,
    side_input: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str | StructType,
    *,
    weight: str,
    limit: int,
    tables: TemporaryTables,
) -> DataFrame:
    """Group ``rows`` by ``key`` and call ``func`` with each chunk of a group and all ``side_input`` rows for that key.

    Groups may be any size. Each is salted by a hash of ``id`` into chunks in which the ``weight`` expression sums to
    roughly ``limit`` at most. The caller must bound the side input rows per key, as they are replicated to every chunk.
    """
    ship_library(rows.sparkSession)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    group_stats = tables.store(
        rows.groupBy(key).agg(*named_columns(_rows="count(*)", _load=f"sum({weight})"))
    )
    (total_weight,) = group_stats.selectExpr("zeroifnull(sum(_load))").first()
    # Use smaller chunks when the limit would leave tasks idle.
    max_salt = (
        f"_load div {min(limit, max(limit // 16, total_weight // num_partitions, 1))}"
    )

    def group_by_salted_key(
        df: DataFrame, df_with_stats: DataFrame, salt: str
    ) -> GroupedData:
        salted_df = assign(df_with_stats, _part=salt).select(
            *df.columns, *named_columns(_group=f"struct({key}, _part)")
        )
        return salted_df.repartition(num_partitions, "_group").groupBy("_group")

    def apply(chunk: pa.Table, side_rows: pa.Table) -> pa.Table:
        if not len(chunk) or not len(side_rows):
            return pa.table({})
        return pa.table(
            func(
                *(
                    _to_record_batch(table.drop_columns("_group"))
                    for table in (chunk, side_rows)
                )
            )
        )

    rows_with_stats = join_groups(
        rows, group_stats, key, "inner", size="_rows", row_key="id"
    )
    chunks = group_by_salted_key(
        rows, rows_with_stats, f"pmod(xxhash64(id), {max_salt} + 1)"
    )
    replicated = group_by_salted_key(
        side_input,
        side_input.join(group_stats, key),
        f"explode(sequence(0L, {max_salt}))",
    )
    return chunks.cogroup(replicated).applyInArrow(apply, schema)


def map_with_side_input(
    rows: DataFrame,
    side_input: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str | StructType,
    *,
    limit: int,
    tables: TemporaryTables,
) -> DataFrame:
    """Apply ``func`` as in ``map_group_chunks``, to about ``limit`` rows at a time, and materialize the result.

    If the materialized ``side_input`` is within the broadcast threshold, it is broadcast to avoid shuffling ``rows``.
    """
    if not fits_broadcast(side_input):
        return tables.store(
            map_group_chunks(
                rows,
                side_input,
                key,
                func,
                schema,
                weight="1",
                limit=limit,
                tables=tables,
            )
        )
    ship_library(rows.sparkSession)
    with shared(
        rows.sparkSession, dict(_group_by_key(collect_batch(side_input), key))
    ) as side_input_by_key:

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[start : start + limit]
                for batch in batches
                for start in range(0, len(batch), limit)
            )
            for chunk in chunks:
                for key_value, group in _group_by_key(chunk, key):
                    if key_value in side_input_by_key.value:
                        yield pa.record_batch(
                            func(group, side_input_by_key.value[key_value])
                        )

        return tables.store(rows.mapInArrow(apply, schema))


def collect_batch(rows: DataFrame) -> pa.RecordBatch:
    """Collect ``rows`` to the driver as a single record batch. The caller must bound the input size."""
    return _to_record_batch(rows.toArrow())


def to_numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def _group_by_key(
    batch: pa.RecordBatch, key: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    keys = batch[key].dictionary_encode()
    order = np.argsort(keys.indices.to_numpy(), kind="stable")
    for key_value, row_indices in zip(
        keys.dictionary.to_pylist(),
        np.split(order, np.cumsum(np.bincount(keys.indices))),
    ):
        yield key_value, batch.take(row_indices)


def _iter_and_release_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's batches, then release worker memory unless the input was too small to increase memory use."""
    total_bytes = 0
    for batch in batches:
        total_bytes += batch.nbytes
        yield batch
    if total_bytes >= PORTION_BYTES:
        release_memory()


def _slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, PORTION_BYTES
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted batches with the offsets of their complete groups, carrying each last group into the next batch."""
    pending_group = None
    for batch in filter(len, batches):
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_offsets = run_offsets(*to_numpy_columns(combined, *keys))
        pending_group = combined[group_offsets[-2] :]
        yield combined, group_offsets[:-1]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
