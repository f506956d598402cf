"""Detect benchmark contamination in training text, tolerating word substitutions.

A document overlaps a benchmark item where 13 consecutive words match with at most 2 substitutions. A shorter item must
match in full: with at most one substitution if it has 7 or more words, and exactly otherwise. Case and punctuation are
ignored. The ``spaced_seeds`` of the documents are joined to those of the benchmark, and every hit is verified.

The corpus is hashed in one pass, regardless of benchmark size. A small benchmark is broadcast for a map-side join.
For a larger one, only a Bloom filter of its seeds is broadcast. The short excerpts that pass the filter are joined on
their seeds to the benchmark blocks that contain those seeds, and are verified against each block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import assign, named_columns
from claimrisk.llm.arrays import (
    RaggedArray,
    breaks_to_offsets,
    mix64,
    to_struct_list_array,
)
from claimrisk.llm.batches import (
    Columns,
    collect_batch,
    map_group_chunks,
    map_texts,
    apply_text_udf,
    shared,
    sanitized_text,
)
from claimrisk.llm.spaced_seeds import SeedMask, SeedIndex, SeedConfig
from claimrisk.llm.words import split_normalized_words
from claimrisk.operators.joins import lookup_join
from claimrisk.runtime.scratch import TemporaryTables, materialize

_OVERLAP_SCHEMA = "item_id long, start long, end long, words long, substitutions long"
_FILTER_BITS_PER_SEED = 64
_FILTER_PROBES = 5


@dataclass(frozen=True)
class DecontaminationLimits:
    """The broadcast threshold for benchmark text, and the block size and Bloom filter size used above it.

    None of these affects the result. The Bloom filter should have a few bytes per benchmark word; otherwise false
    positives send more excerpts into the join.
    """

    broadcast_bytes: int = 4 << 20
    block_bytes: int = 1 << 20
    filter_bytes: int = 128 << 20


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SeedConfig = SeedConfig(),
    limits: DecontaminationLimits = DecontaminationLimits(),
) -> DataFrame:
    """Return ``(doc_id, item_id, start, end, words, substitutions)`` for overlaps with ``(item_id, text)`` items.

    Each row is a maximal document span covered by overlaps with one item, with the minimum substitution count among
    those overlaps. ``start`` and ``end`` are code point offsets, with ``end`` exclusive. Every item with at least one
    word is searched for, so an item that is a single common word matches most documents.

    Null and empty texts produce no overlaps, nor does an empty benchmark. Ids may be null. Duplicate documents each
    produce their own rows, while duplicate items count once. Texts are never truncated, extra columns are ignored,
    and empty input returns no rows.
    """
    texts = docs.select(
        docs["doc_id"].cast("long").alias("owner"), sanitized_text(docs).alias("text")
    )
    items, size_bytes = _prepare_items(
        benchmark, benchmark["item_id"].cast("long"), "xxhash64(item_id, text)"
    )
    if size_bytes > limits.broadcast_bytes:
        with TemporaryTables(docs.sparkSession) as tables:
            overlaps = _find_overlaps_by_join(
                texts, items, size_bytes, seeds, limits, tables
            )
            return materialize(overlaps.withColumnRenamed("owner", "doc_id"))
    with shared(docs.sparkSession, SeedIndex(collect_batch(items), seeds)) as index:
        return materialize(
            texts.select(
                *named_columns(doc_id="owner"), F.inline(_overlaps_column(texts, index))
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SeedConfig = SeedConfig(),
    limits: DecontaminationLimits = DecontaminationLimits(),
) -> DataFrame:
    """Return the rows whose ``text`` has no overlap according to ``find_overlaps``, with all columns unchanged.

    Item ids are ignored here, so a passage shared by many items is verified only once.
    """
    items, size_bytes = _prepare_items(benchmark, F.lit(None).cast("long"), "0L")
    if size_bytes <= limits.broadcast_bytes:
        # Spark releases this broadcast together with the last plan that uses it.
        index = docs.sparkSession.sparkContext.broadcast(
            SeedIndex(collect_batch(items), seeds)
        )
        return docs.where(F.size(_overlaps_column(docs, index)) == 0)
    # Include the id in the join key so that duplicate texts do not skew the final join.
    join_key = F.struct(
        F.xxhash64(docs["doc_id"]).alias("id"),
        F.xxhash64(sanitized_text(docs)).alias("version"),
    )
    texts = docs.select(join_key.alias("owner"), sanitized_text(docs).alias("text"))
    with TemporaryTables(docs.sparkSession) as tables:
        contaminated = materialize(
            _find_overlaps_by_join(texts, items, size_bytes, seeds, limits, tables)
            .select("owner")
            .distinct()
        )
    return docs.join(contaminated, join_key == contaminated["owner"], "left_anti")


@dataclass(frozen=True)
class SeedBloomFilter:
    """A blocked Bloom filter: all bits of a seed lie in one of the 64-bit ``words``, so a lookup reads memory once."""

    words: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, most_bytes: int) -> SeedBloomFilter:
        """Build a filter from the materialized, uniformly distributed hashes in column ``seed``."""
        num_words = max(
            1, min(seeds.count() * _FILTER_BITS_PER_SEED // 64, most_bytes // 8)
        )
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {6 * probe}) & 63))"
            for probe in range(_FILTER_PROBES)
        )
        by_word = seeds.groupBy(
            *named_columns(
                place=f"int(shiftright(shiftrightunsigned(seed, 32) * {num_words}, 32))"
            )
        )
        nonzero_words = by_word.agg(*named_columns(bits=f"bit_or({bitmask})")).toArrow()
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the ``seeds`` that pass the filter, including a few false positives."""
        words = self.words[((seeds >> 32) * len(self.words) >> 32).view(np.int64)]
        indices = np.flatnonzero(words >> (seeds & 63) & 1)
        for probe in range(1, _FILTER_PROBES):
            indices = indices[
                words[indices] >> (seeds[indices] >> 6 * probe & 63) & 1 == 1
            ]
        return indices


def _prepare_items(
    benchmark: DataFrame, item_id: Column, item_key_expr: str
) -> tuple[DataFrame, int]:
    """Return the ``(item, item_id, text)`` rows for a ``SeedIndex``, and their size in bytes."""
    items = assign(
        benchmark.select(
            item_id.alias("item_id"), sanitized_text(benchmark).alias("text")
        ),
        item=item_key_expr,
    )
    return (
        items,
        items.selectExpr("zeroifnull(sum(octet_length(text) + 16))").first()[0],
    )


def _overlaps_column(docs: DataFrame, index: Broadcast[SeedIndex]) -> Column:
    def overlaps(texts: pa.Array) -> pa.Array:
        rows, columns = index.value.overlaps(texts)
        return to_struct_list_array(rows, len(texts), **columns)

    return apply_text_udf(docs, overlaps, f"array<struct<{_OVERLAP_SCHEMA}>>")


def _find_overlaps_by_join(
    texts: DataFrame,
    items: DataFrame,
    size_bytes: int,
    seeds: SeedConfig,
    limits: DecontaminationLimits,
    tables: TemporaryTables,
) -> DataFrame:
    """Find the overlaps of ``(owner, text)`` rows, keyed by ``owner``, using a distributed join on the seeds."""
    num_blocks = math.ceil(size_bytes / limits.block_bytes)
    items = tables.store(
        assign(items.distinct(), block=f"pmod(xxhash64(item, text), {num_blocks})")
    )
    item_seeds = tables.store(
        map_texts(
            items,
            partial(_extract_item_seeds, seeds),
            "seed long, block long, window long",
        )
    )
    masks = seeds.masks(
        row.window for row in item_seeds.select("window").distinct().collect()
    )
    blocks_by_seed = tables.store(
        item_seeds.groupBy("seed").agg(*named_columns(blocks="collect_set(block)"))
    )
    owner_field = f"owner {texts.schema['owner'].dataType.simpleString()}"
    with shared(
        texts.sparkSession, SeedBloomFilter.of(blocks_by_seed, limits.filter_bytes)
    ) as seed_filter:
        extract, schema = (
            partial(_extract_excerpts, masks, seed_filter),
            f"{owner_field}, skipped long, text string, seeds array<long>",
        )
        excerpts = tables.store(
            assign(
                map_texts(texts, extract, schema), id="monotonically_increasing_id()"
            )
        )

    hits = lookup_join(
        excerpts.selectExpr("id", "explode(seeds) AS seed"),
        blocks_by_seed,
        "seed",
        "inner",
        row_key="id",
    )
    blocks_by_excerpt = (
        hits.selectExpr("id", "explode(blocks) AS block")
        .groupBy("id")
        .agg(*named_columns(blocks="collect_set(block)"))
    )
    candidates = assign(
        excerpts.join(tables.store(blocks_by_excerpt), "id"), block="explode(blocks)"
    ).drop("seeds", "blocks")
    verify = partial(_verify_overlaps, seeds)
    schema = f"{owner_field}, {_OVERLAP_SCHEMA}"
    weight = "octet_length(text) + 64"
    limit = 4 * limits.block_bytes
    return map_group_chunks(
        candidates,
        items,
        "block",
        verify,
        schema,
        weight=weight,
        limit=limit,
        tables=tables,
    )


def _extract_item_seeds(seeds: SeedConfig, items: pa.RecordBatch) -> Columns:
    words = split_normalized_words(items["text"])
    blocks = items["block"].to_numpy()
    hashes = words.hashes()
    results = [np.zeros((3, 0), np.int64)]
    for mask, positions in seeds.places(words):
        seed_hashes = mix64(mask.seeds(hashes)[positions]).view(np.int64)
        results.append(
            np.broadcast_arrays(
                seed_hashes, blocks[words.row_at(positions)], mask.window
            )
        )
    return dict(zip(("seed", "block", "window"), np.concatenate(results, axis=1)))


def _extract_excerpts(
    masks: list[SeedMask], known: Broadcast[SeedBloomFilter], batch: pa.RecordBatch
) -> Columns:
    """Return the merged context spans around all seeds that pass the Bloom filter, each with its seeds."""
    words = split_normalized_words(batch["text"])
    hashes = words.hashes()
    hits = [np.zeros((3, 0), np.int64)]
    for mask in masks:
        seeds = mix64(mask.seeds(hashes))
        positions = known.value.passing(seeds)
        rows = words.row_at(positions)
        first = np.maximum(positions - mask.margin, words.offsets[rows])
        hits.append(
            [
                first,
                np.minimum(positions + mask.window, words.offsets[rows + 1]),
                seeds[positions].view(np.int64),
            ]
        )
    hits = np.concatenate(hits, axis=1)
    first, stop, seeds = hits[:, np.argsort(hits[0])]
    max_stop = np.maximum.accumulate(stop)
    offsets = breaks_to_offsets(first[1:] >= max_stop[:-1], len(first))
    starts = words.starts[first[offsets[:-1]]]
    ends = words.ends[max_stop[offsets[1:] - 1] - 1]
    return {
        "owner": batch["owner"].take(words.texts.row_at(starts)),
        "skipped": words.texts.characters_before(starts),
        "text": words.texts.slices(starts, ends),
        "seeds": RaggedArray(seeds, offsets).distinct().to_arrow(),
    }


def _verify_overlaps(
    seeds: SeedConfig, excerpts: pa.RecordBatch, items: pa.RecordBatch
) -> Columns:
    rows, columns = SeedIndex(items, seeds).overlaps(excerpts["text"])
    doc_offsets = {
        name: columns[name] + excerpts["skipped"].to_numpy()[rows]
        for name in ("start", "end")
    }
    return {"owner": excerpts["owner"].take(rows), **columns, **doc_offsets}
