"""Tokenization and sequence packing tests, checked against the reference tokenizer's exact token ids."""

import math
import random
import zlib
from collections import defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from claimrisk.llm import queries, tables
from claimrisk.llm.packing import (
    PackingConfig,
    best_fit_decreasing,
    merge_bins,
    pack_pieces,
    build_sequences,
)
from claimrisk.llm.tokens import Encoder, tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpora import documents, text
from tests.support import make_dataframe

EDGE_CASE_TEXTS = [
    "",
    " ",
    "ΟΔΟΣ Σ it's 's",
    "e \u0301 a\u00a0b\u2003c\x1cd",
    "a<|endoftext|>b <|endof text|>",
    "z" * 3_000,
]


def assert_gapless(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def reference_best_fit(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in loads if load + size <= capacity), default=None
        )
        if best_load is not None:
            loads.remove(best_load)
        loads.append((best_load or 0) + size)
    return sorted(loads)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    small_cache_encoder = Encoder(tokenizer_json, slots=64, capacity=2_000)
    for texts in ([text(seed % 3, 100 * seed), *EDGE_CASE_TEXTS] for seed in range(8)):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert (
            small_cache_encoder.encode(pa.array(texts)).to_arrow().to_pylist()
            == expected
        )


def test_best_fit_selects_fullest_bin_that_fits():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 4, 5, 7]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 2, 2, 3], [9, 5, 0, 0])


@pytest.mark.overlapped
def test_single_group_matches_reference_best_fit(spark):
    lengths = random.Random(2).choices(range(1, 80), k=600)
    loads_df = (
        pack_pieces(make_dataframe(spark, length=lengths), PackingConfig(capacity=100))
        .groupBy("sequence_id")
        .sum("length")
    )
    assert sorted(row[1] for row in loads_df.collect()) == reference_best_fit(
        lengths, 100
    )


@pytest.mark.overlapped
def test_merge_bins_repacks_all_underfull_bins_at_every_level(crowded):
    rng = random.Random(4)
    config = PackingConfig(capacity=100, fan_in=3, slack=0.02)
    # Only every fifth node has bins that can fit the half-empty ones, so most of those merge at a higher tree level.
    large_loads = [
        rng.choices([57, 58, 62] if node % 5 == 0 else [80, 95], k=60)
        for node in range(20)
    ]
    nodes = [[*loads, rng.randint(101 - min(loads), 50)] for loads in large_loads]
    node_ids, lengths = zip(
        *((node, load) for node, loads in enumerate(nodes) for load in loads)
    )
    moves_df = merge_bins(
        make_dataframe(
            crowded, node=node_ids, item=range(len(lengths)), length=lengths
        ),
        len(nodes),
        config,
    )
    loads = dict(enumerate(lengths))
    for source_bin, target_bin, offset in sorted(
        moves_df.collect(), key=lambda move: move.offset
    ):
        assert offset == loads[target_bin]
        loads[target_bin] += loads.pop(source_bin)

    full_loads = []
    while len(nodes) > 1:
        merged_nodes = [
            reference_best_fit(chain(*nodes[start : start + 3]), 100)
            for start in range(0, len(nodes), 3)
        ]
        full_loads += [
            load for node_loads in merged_nodes for load in node_loads if load >= 98
        ]
        nodes = [
            [load for load in node_loads if load < 98] for node_loads in merged_nodes
        ]
    assert (
        sorted(loads.values()) == sorted(full_loads + nodes[0])
        and len(loads) < len(lengths) - 10
    )


@pytest.mark.overlapped
def test_long_document_is_split_into_full_sequences(spark):
    long_text = text(5, 250_000)
    ids = (
        Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
        .encode(long_text, add_special_tokens=False)
        .ids
    )
    pieces = np.split(np.array([*ids, 0], "<u4"), range(2048, len(ids) + 1, 2048))
    rows = sorted(
        queries.packing_manifest(
            documents(spark, {1: long_text}), settings=PackingConfig(group_rows=100)
        ).collect()
    )
    assert [row[1:5] for row in rows] == [
        (n, 2048 * n, len(piece), zlib.crc32(piece)) for n, piece in enumerate(pieces)
    ]
    assert assert_gapless(rows, 2048) == len(pieces)


@pytest.mark.overlapped
def test_manifest_matches_the_tokenizer_and_is_nearly_optimal(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc in tables.read_table(spark, sample_dir, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (doc.doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
            )
    rows = queries.packed_documents(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert assert_gapless(rows, 2048) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 2048
    )


@pytest.mark.overlapped
def test_sequences_preserve_all_token_ids_of_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, "a b"),
        (5, "a b"),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows, clashing=True),
        resolve_tokenizer_path(queries.TOKENIZER),
        16,
        0,
    )
    unpacked = [
        (
            piece.doc_id,
            piece.piece,
            np.frombuffer(row.ids, "<u4")[piece.offset :][: piece.length].tolist(),
        )
        for row in build_sequences(
            pack_pieces(pieces_df, PackingConfig(capacity=16))
        ).collect()
        for piece in row.pieces
    ]
    a_id, b_id = 320, 321
    expected = [
        (1, 0, [0]),
        (2, 0, [0]),
        (None, 0, [a_id, 0]),
        (3, 0, [a_id] * 15 + [0]),
        (4, 0, [a_id] * 16),
        (4, 1, [0]),
    ]
    assert sorted(unpacked, key=str) == sorted(
        [*expected, (5, 0, [a_id, b_id, 0]), (5, 0, [a_id, b_id, 0])], key=str
    )


@pytest.mark.overlapped
def test_tree_merge_combines_underfull_bins_across_groups(spark):
    lengths = [*random.Random(1).choices(range(1, 8), k=320), None, 0]
    items_df = make_dataframe(
        spark, length=lengths, node=range(322), offset=["replaced"] * 322
    )
    rows = pack_pieces(
        items_df, PackingConfig(capacity=400, group_rows=40, fan_in=3)
    ).collect()
    assert sorted(row.node for row in rows) == list(range(322))
    # Each of the nine groups fills less than half a bin.
    assert assert_gapless(rows, 400) <= 5


@pytest.mark.overlapped
def test_accepts_empty_input_and_rejects_oversized_piece(spark):
    assert queries.packing_manifest(documents(spark, [])).count() == 0
    with pytest.raises(PythonException, match="capacity"):
        pack_pieces(make_dataframe(spark, length=[11]), PackingConfig(capacity=10))
