"""Deduplicate passages across documents using a sparse suffix array.

Every window of ``min_words`` words is anchored at its minimizer: the position of its smallest ``anchor_words``-gram
hash. The anchor depends only on the window's content, so all copies of a window have the same anchor, and adjacent
windows usually share one. Only suffixes that start at an anchor are kept, about one in eighteen.

Spark groups the suffixes by anchor and filters out anchors that occur in only one document. Each task sorts the
remaining suffixes and compares neighbors to extend matches to the right. It then extends them to the left one word at
a time, keeping the suffixes sorted, so no match is hidden by a third suffix that sorts between two copies. Skewed
anchors from very common passages are salted across tasks, and a final aggregation finds the first occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimrisk.functions.sql import assign, named_columns
from claimrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    RaggedArray,
    breaks_to_offsets,
    ngram_hashes,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_list_array,
    run_offsets,
    sliding_reduce,
)
from claimrisk.llm.batches import (
    Columns,
    with_shuffle_cleanup,
    select_versioned_texts,
    map_groups,
    map_texts,
    to_numpy_columns,
)
from claimrisk.llm.words import WordSpans, split_on_whitespace
from claimrisk.operators.joins import join_groups, union_by_name, with_group_aggregates
from claimrisk.runtime.scratch import TemporaryTables, materialize

_LOW_32_BITS_MASK = (1 << 32) - 1
_UNSEEN, _ALONE, _FIRST, _LATER = range(4)
_SUFFIX_SCHEMA = "anchor long, pieces int, id long, version int, start int, before int, context binary"
_MATCH_SCHEMA = "id long, version int, start int, windows int, is_shared boolean, is_later boolean, passage binary"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, repeated_words long, removed_words long,"
    " removed_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class SparseSuffixConfig:
    """Settings for passage deduplication.

    ``min_words`` is the minimum passage length. Anchors found in more than ``task_documents`` documents are salted.
    """

    min_words: int = 50
    anchor_words: int = 16
    task_documents: int = 2_000

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must lie between 1 and min_words")

    @property
    def reach(self) -> int:
        """Maximum number of words between the start of a window and its anchor."""
        return self.min_words - self.anchor_words


def remove_repeated_passages(
    docs: DataFrame, method: SparseSuffixConfig = SparseSuffixConfig()
) -> DataFrame:
    """Remove from each text every passage that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``repeated_words`` (words in passages shared with any other
    document), ``removed_words`` and ``removed_spans`` (code point offsets into the original text, end-exclusive). Words
    are whitespace-delimited and must match exactly. Passages repeated only within a single document are kept.

    Each input row produces one output row regardless of text length, and empty input gives empty output. Null text is
    treated as empty. Rows with a null id pass through unchanged, and rows with the same id are never considered
    duplicates of each other. Other columns are ignored.
    """
    texts = select_versioned_texts(docs)
    texts_with_id = texts.where("id IS NOT NULL")
    repeated_runs = _find_repeated_runs(texts_with_id, method)
    annotated = union_by_name(
        [
            texts_with_id.join(repeated_runs, ["id", "version"], "left"),
            texts.where("id IS NULL"),
        ]
    )
    return map_texts(
        assign(annotated, marks="coalesce(marks, array())"),
        partial(_remove_spans, method),
        _RESULT_SCHEMA,
    )


def _find_repeated_runs(
    texts_with_id: DataFrame, method: SparseSuffixConfig
) -> DataFrame:
    """Return each text's runs of windows shared with other documents, flagging those found in an earlier document."""
    texts = with_shuffle_cleanup(texts_with_id)
    with TemporaryTables(texts_with_id.sparkSession) as tables:
        anchors = tables.store(
            map_texts(texts, partial(_distinct_anchors, method), "id long, anchor long")
        )
        shared_anchors = tables.store(
            anchors.groupBy("anchor").count().where("count > 1")
        )
        candidates = join_groups(
            anchors, shared_anchors, "anchor", "inner", size="count", row_key="id"
        ).groupBy("id")
        candidates = candidates.agg(
            *named_columns(
                wanted=f"collect_list(struct(anchor, int(ceil(count / {method.task_documents})) AS pieces))"
            )
        )
        suffixes = map_texts(
            texts.join(tables.replace(anchors, candidates), "id"),
            partial(_extract_suffixes, method),
            _SUFFIX_SCHEMA,
        )
        salted = assign(suffixes, piece="int(pmod(xxhash64(id), pieces))")
        matches = tables.store(
            map_groups(
                salted,
                ["anchor", "piece"],
                partial(_match_windows, method),
                _MATCH_SCHEMA,
            )
        )

        aggregates = {"first_id": "min(id)", "last_id": "max(id)"}
        unresolved = with_group_aggregates(
            matches.where("passage IS NOT NULL"), "passage", "id", **aggregates
        )
        resolved = assign(
            unresolved,
            is_shared="is_shared OR first_id < last_id",
            is_later="id > first_id",
        )
        shared_runs = union_by_name([matches.where("passage IS NULL"), resolved]).where(
            "is_shared"
        )
        runs_per_text = shared_runs.groupBy("id", "version").agg(
            *named_columns(marks="collect_list(struct(start, windows, is_later))")
        )
        return materialize(runs_per_text, texts_with_id.sparkSession)


@dataclass(frozen=True)
class _Anchors:
    """The anchors of a batch of texts. Each covers ``windows`` consecutive windows, beginning at word ``starts``."""

    rows: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(
        cls, words: WordSpans, hashes: np.ndarray, method: SparseSuffixConfig
    ) -> _Anchors:
        ngrams = ngram_hashes(hashes, method.anchor_words)
        # Pack the position into the low bits so that the minimum also gives the argmin, with ties going to the leftmost.
        packed = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
        windows = words.windows(method.min_words)
        minimizers = (
            sliding_reduce(packed, method.reach + 1, np.minimum)[windows]
            & _LOW_32_BITS_MASK
        ).view(np.int64)
        bounds = run_offsets(minimizers)
        positions = minimizers[bounds[:-1]]
        return cls(
            words.row_at(positions),
            ngrams[positions].view(np.int64),
            positions,
            windows[bounds[:-1]],
            np.diff(bounds),
        )


def _row_scoped_hashes(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine each hash with its row index so that hashes only match within the same row."""
    return hashes.view(np.uint64) + rows.view(np.uint64) * GOLDEN_RATIO_64


def _distinct_anchors(method: SparseSuffixConfig, batch: pa.RecordBatch) -> Columns:
    words = split_on_whitespace(batch["text"])
    anchors = _Anchors.of(words, words.hashes(), method)
    keys = RaggedArray(
        anchors.keys, np.searchsorted(anchors.places, words.offsets)
    ).distinct()
    return {"id": batch["id"].take(keys.owners), "anchor": keys.values}


def _extract_suffixes(method: SparseSuffixConfig, batch: pa.RecordBatch) -> Columns:
    """Return the candidate suffixes, deduplicated per text, with 32-bit hashes of the words in their windows."""
    words = split_on_whitespace(batch["text"])
    hashes = words.hashes()
    anchors = _Anchors.of(words, hashes, method)
    candidate_keys, salt_counts = (
        field.to_numpy() for field in batch["wanted"].flatten().flatten()
    )
    candidate_index = HashIndex(
        _row_scoped_hashes(
            batch["wanted"].value_parent_indices().to_numpy(), candidate_keys
        )
    )
    selected, entries, _ = candidate_index.find(
        _row_scoped_hashes(anchors.rows, anchors.keys)
    )
    prefix_sums = np.cumsum(
        np.append(np.uint64(0), ngram_hashes(hashes, method.min_words))
    )
    digests = (
        prefix_sums[anchors.starts + anchors.windows] - prefix_sums[anchors.starts]
    )
    unique_indices = np.unique(
        _row_scoped_hashes(anchors.rows, digests)[selected], return_index=True
    )[1]
    selected = selected[unique_indices]
    rows = anchors.rows[selected]
    lengths = anchors.windows[selected] + method.min_words - 1
    contexts = RaggedArray(
        hashes[concat_ranges(anchors.starts[selected], lengths)].astype(np.uint32),
        lengths_to_offsets(lengths),
    )
    return {
        "anchor": anchors.keys[selected],
        "pieces": salt_counts[candidate_index.order[entries[unique_indices]]],
        "id": batch["id"].take(rows),
        "version": batch["version"].take(rows),
        "start": (anchors.starts[selected] - words.offsets[rows]).astype(np.int32),
        "before": (anchors.places - anchors.starts)[selected].astype(np.int32),
        "context": contexts.to_binary(),
    }


def _classify_windows(
    contexts: np.ndarray, is_window: np.ndarray, ids: np.ndarray, width: int
) -> np.ndarray:
    """Classify each window as unique to one document, a first occurrence or a later duplicate.

    The rows of ``contexts`` are aligned so that their last ``width`` columns begin at the anchor.
    """
    states = np.full(is_window.shape, _UNSEEN, np.int8)
    order = np.argsort(
        np.ascontiguousarray(contexts[:, -width:]).view(f"V{4 * width}").ravel()
    )
    for column in reversed(range(is_window.shape[1])):
        # As in LSD radix sort, a stable sort on the next word to the left keeps the extended suffixes sorted.
        order = order[np.argsort(contexts[order, column], kind="stable")]
        rows = order[is_window[order, column]]
        windows = contexts[rows, column : column + width]
        bounds = breaks_to_offsets((windows[1:] != windows[:-1]).any(axis=1), len(rows))
        min_ids = np.repeat(
            np.minimum.reduceat(ids[rows], bounds[:-1]), np.diff(bounds)
        )
        max_ids = np.repeat(
            np.maximum.reduceat(ids[rows], bounds[:-1]), np.diff(bounds)
        )
        states[rows, column] = np.select(
            [ids[rows] > min_ids, max_ids > min_ids], [_LATER, _FIRST], _ALONE
        )
    return states


def _match_windows(
    method: SparseSuffixConfig, batch: pa.RecordBatch, _: np.ndarray
) -> Columns:
    """Return the runs of windows that have duplicates.

    For a salted anchor, a window with no earlier duplicate in this task may still have one in another. It is emitted
    as its own row, with its word hashes in ``passage``, to be resolved across tasks.
    """
    ids, starts, anchor_offsets, salt_counts = to_numpy_columns(
        batch, "id", "start", "before", "pieces"
    )
    context_bytes = batch["context"].to_pylist()
    width, max_offset = method.min_words, method.reach
    columns = np.arange(max_offset + width)
    start_column = (max_offset - anchor_offsets)[:, None]
    end_column = (
        start_column + np.fromiter(map(len, context_bytes), np.int64)[:, None] // 4
    )
    contexts = np.zeros((len(batch), max_offset + width), np.uint32)
    contexts[(start_column <= columns) & (columns < end_column)] = np.frombuffer(
        b"".join(context_bytes), np.uint32
    )
    is_window = ((start_column <= columns) & (columns + width <= end_column))[
        :, : max_offset + 1
    ]
    states = _classify_windows(contexts, is_window, ids, width)

    row, column = np.nonzero(
        (states > _ALONE) | (is_window & (salt_counts > 1)[:, None])
    )
    state = states[row, column]
    is_unresolved = (salt_counts[row] > 1) & (state != _LATER)
    bounds = breaks_to_offsets(
        (np.diff(row) != 0)
        | (np.diff(column) != 1)
        | (np.diff(state) != 0)
        | is_unresolved[1:],
        len(row),
    )
    row, column, state, is_unresolved = (
        values[bounds[:-1]] for values in (row, column, state, is_unresolved)
    )
    passages = to_binary_array(
        contexts[
            row[is_unresolved, None], column[is_unresolved, None] + np.arange(width)
        ]
    )
    return {
        "id": ids[row],
        "version": batch["version"].take(row),
        "start": (starts[row] + column - start_column[row, 0]).astype(np.int32),
        "windows": np.diff(bounds).astype(np.int32),
        "is_shared": state > _ALONE,
        "is_later": state == _LATER,
        "passage": passages.take(
            pa.array(np.cumsum(is_unresolved) - 1, mask=~is_unresolved)
        ),
    }


def _remove_spans(method: SparseSuffixConfig, batch: pa.RecordBatch) -> Columns:
    words = split_on_whitespace(batch["text"])
    starts, counts, is_later = (
        field.to_numpy(zero_copy_only=False)
        for field in batch["marks"].flatten().flatten()
    )
    repeated_windows = concat_ranges(
        words.offsets[batch["marks"].value_parent_indices().to_numpy()] + starts, counts
    )
    hashes = ngram_hashes(words.hashes(), method.min_words)
    hashes = _row_scoped_hashes(
        np.repeat(np.arange(len(batch)), words.counts)[: len(hashes)], hashes
    )

    def find_passages(
        window_starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the given windows and their duplicates in the same text into ``(row, start, end)`` word spans."""
        windows = HashIndex(hashes[window_starts]).find(hashes)[0]
        rows = words.row_at(windows)
        in_bounds = windows + method.min_words <= words.offsets[rows + 1]
        windows = windows[in_bounds]
        rows = rows[in_bounds]
        bounds = breaks_to_offsets(
            (np.diff(rows) != 0) | (np.diff(windows) > method.min_words), len(rows)
        )
        return (
            rows[bounds[:-1]],
            windows[bounds[:-1]],
            windows[bounds[1:] - 1] + method.min_words,
        )

    def count_words(
        rows: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        return np.bincount(rows, span_ends - span_starts, len(batch)).astype(np.int64)

    rows, span_starts, span_ends = find_passages(
        repeated_windows[np.repeat(is_later, counts)]
    )
    byte_spans = {"start": words.starts[span_starts], "end": words.ends[span_ends - 1]}
    char_spans = {
        name: words.texts.characters_before(offsets)
        for name, offsets in byte_spans.items()
    }
    return {
        "doc_id": batch["id"],
        "text": words.texts.replaced(*byte_spans.values()),
        "n_words": words.counts,
        "repeated_words": count_words(*find_passages(repeated_windows)),
        "removed_words": count_words(rows, span_starts, span_ends),
        "removed_spans": to_struct_list_array(rows, len(batch), **char_spans),
    }
