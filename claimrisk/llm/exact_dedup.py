"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-Oka, 1983).

Records are spilled to shared storage and partitioned by content hash, so identical texts share a bucket. A bucket
that fits in memory is loaded into an open-addressing hash table. The table compares full contents, so hash
collisions never produce false duplicates.

Oversized buckets are spilled and recursively repartitioned with a new hash seed until all fit. Rehashing cannot
separate copies of the same text, so an oversized bucket is first salted into sub-buckets that fit, and each is
deduplicated locally before the next level. This handles skew: even a text that makes up a third of the corpus never
ends up in a single task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import assign, named_columns
from claimrisk.llm.arrays import mix64
from claimrisk.llm.batches import (
    Columns,
    with_shuffle_cleanup,
    map_groups,
    to_numpy_columns,
    sanitized_text,
)
from claimrisk.operators.joins import join_groups, union_by_name
from claimrisk.runtime.scratch import TemporaryTables, materialize
from claimrisk.runtime.sessions import get_shuffle_partitions

HASH_TABLE_BYTES = 32 << 20
# Bucket capacity is also capped at one shuffle partition's share of the data; this is the lower bound on that cap.
_MIN_BUCKET_BYTES = 1 << 18
# Target fraction of bucket capacity, low enough that random variation rarely causes an overflow.
_FILL_FACTOR = 0.25
_RECORD_OVERHEAD_BYTES = 64
# Matches runs of ASCII whitespace other than a single space.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
_MATCHED_SCHEMA = (
    "serial long, doc_id long, text string, keeper long, keep_id long, group_size long"
)


def normalized_text(docs: DataFrame) -> Column:
    """Return the full text with each run of ASCII whitespace collapsed to one space; null is treated as empty."""
    return F.regexp_replace(sanitized_text(docs), _WHITESPACE_PATTERN, " ")


def find_duplicate_groups(
    docs: DataFrame, tables: TemporaryTables, table_bytes: int = HASH_TABLE_BYTES
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text)`` for every row, where ``text`` is the ``normalized_text``.

    Among rows with the same normalized text, the one with the smallest id is kept; null ids sort last. Null and empty
    texts are equal, and texts are compared in full regardless of length. Identical rows each count toward the group
    size, and only one is kept. Extra columns are ignored, and empty input returns no rows.

    Each hash table is limited to roughly ``table_bytes``. The result is backed by spill files in ``tables``, so it
    must be consumed before that context exits.
    """
    records = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        normalized_text(docs).alias("text"),
        *named_columns(serial="monotonically_increasing_id()", copies="1L"),
    )
    matched_df = _match_duplicates(
        with_shuffle_cleanup(records), 0, table_bytes, tables
    )
    return matched_df.selectExpr(
        "doc_id", "keep_id", "group_size", "serial = keeper AS kept", "text"
    )


def drop_exact_duplicates(
    docs: DataFrame, table_bytes: int = HASH_TABLE_BYTES
) -> DataFrame:
    """Return the rows kept by ``find_duplicate_groups``, with all their columns and their original text."""
    with TemporaryTables(docs.sparkSession) as tables:
        canonical_df = find_duplicate_groups(docs, tables, table_bytes).where("kept")
        keys_df = materialize(
            canonical_df.select(F.struct("doc_id", F.sha2("text", 256)).alias("key")),
            docs.sparkSession,
        )
    join_key = F.struct(
        docs["doc_id"].cast("long").alias("doc_id"), F.sha2(normalized_text(docs), 256)
    )
    keyed_df = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
    return (
        keyed_df.join(keys_df, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def find_first_occurrences(
    contents: pa.Array, hashes: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return, for each row, the index of the first row in ``order`` with the same content.

    Uses vectorized linear probing at a load factor of about 0.5. Equal contents have equal ``hashes``, so they follow
    the same probe sequence and the earliest row claims the slot.
    """
    num_rows = len(order)
    num_slots = 2 * len(order) + 1
    slots = np.full(num_slots, num_rows)
    first_indices = np.empty(num_rows, np.int64)
    pending = np.arange(num_rows)
    positions = (mix64(hashes[order]) % num_slots).view(np.int64)
    while len(pending):
        is_free = slots[positions] == num_rows
        np.minimum.at(slots, positions[is_free], pending[is_free])
        rows = order[pending]
        slot_rows = order[slots[positions]]
        is_match = rows == slot_rows
        hash_matches = np.flatnonzero(~is_match & (hashes[rows] == hashes[slot_rows]))
        is_match[hash_matches] = pc.equal(
            contents.take(rows[hash_matches]), contents.take(slot_rows[hash_matches])
        )
        first_indices[rows[is_match]] = slot_rows[is_match]
        pending = pending[~is_match]
        positions = (positions[~is_match] + 1) % num_slots
    return first_indices


def _match_duplicates(
    records: DataFrame, level: int, table_bytes: int, tables: TemporaryTables
) -> DataFrame:
    """Annotate each record with its group's canonical record and size. A record represents ``copies`` input rows."""
    derived_columns = {
        "hash": f"xxhash64({level}, text)",
        "bytes": f"octet_length(text) + {_RECORD_OVERHEAD_BYTES}L",
    }
    spilled_df = tables.store(assign(records, **derived_columns))
    (total_bytes,) = spilled_df.selectExpr("zeroifnull(sum(bytes))").first()
    capacity = min(
        table_bytes,
        max(
            _MIN_BUCKET_BYTES,
            total_bytes // get_shuffle_partitions(spilled_df.sparkSession),
        ),
    )
    target_bytes = math.ceil(capacity * _FILL_FACTOR)
    bucketed_df = assign(
        spilled_df, bucket=f"pmod(hash, {total_bytes // target_bytes + 1})"
    )
    sizes_df = bucketed_df.groupBy("bucket").agg(
        *named_columns(records="count(*)", load="sum(bytes)")
    )
    # Buckets with very few records are never split, however large: a sub-bucket needs two records to remove any.
    splits_df = sizes_df.where(f"load > {capacity}").selectExpr(
        "*", f"least(load div {target_bytes}, records div 2) AS pieces"
    )
    oversized_df = tables.store(splits_df.where("pieces > 1"))
    if oversized_df.isEmpty():
        return map_groups(bucketed_df, ["bucket"], _match_buckets, _MATCHED_SCHEMA)

    flagged_df = join_groups(
        bucketed_df, oversized_df, "bucket", "left", size="records", row_key="serial"
    )
    resolved_df = map_groups(
        flagged_df.where("pieces IS NULL"), ["bucket"], _match_buckets, _MATCHED_SCHEMA
    )
    salted_df = assign(
        flagged_df.where("pieces IS NOT NULL"),
        piece=f"pmod(xxhash64({level}, serial), pieces)",
    )
    local_matches = tables.store(
        map_groups(salted_df, ["bucket", "piece"], _match_buckets, _MATCHED_SCHEMA)
    )
    deduplicated_df = local_matches.where("serial = keeper").selectExpr(
        "doc_id", "text", "serial", "group_size AS copies"
    )
    global_matches = _match_duplicates(deduplicated_df, level + 1, table_bytes, tables)
    global_matches = global_matches.selectExpr(
        "serial AS survivor", "keeper", "keep_id", "group_size"
    )
    members_df = local_matches.selectExpr(
        "serial", "doc_id", "text", "keeper AS survivor"
    )
    return union_by_name(
        [resolved_df, members_df.join(global_matches, "survivor").drop("survivor")]
    )


def _match_buckets(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
    serials, hashes, copies = to_numpy_columns(batch, "serial", "hash", "copies")
    sort_order = pc.sort_indices(
        batch, [("doc_id", "ascending"), ("serial", "ascending")]
    ).to_numpy()
    canonical_indices = find_first_occurrences(
        batch["text"], hashes, sort_order.astype(np.int64)
    )
    group_sizes = np.zeros(len(batch), np.int64)
    np.add.at(group_sizes, canonical_indices, copies)
    return {
        "serial": serials,
        "doc_id": batch["doc_id"],
        "text": batch["text"],
        "keeper": serials[canonical_indices],
        "keep_id": batch["doc_id"].take(canonical_indices),
        "group_size": group_sizes[canonical_indices],
    }
