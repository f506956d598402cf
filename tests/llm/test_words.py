"""Word splitting and array helper tests, checked against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.llm.arrays import (
    HashIndex,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    slice_by_weight,
    sliding_reduce,
)
from claimrisk.llm.words import TextBuffer, split_normalized_words, split_on_whitespace

TEXTS = st.lists(
    st.text(st.sampled_from("ab \n\x00é\u2003\U0001f600"), max_size=40), max_size=5
)
NUMBERS = st.lists(st.integers(0, 9), max_size=12)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXTS)
def test_word_spans_and_counts_match_regex_split(texts):
    words = split_on_whitespace(pa.array(texts, pa.string()))
    char_offsets = (
        words.texts.characters_before(byte_offsets).tolist()
        for byte_offsets in (words.starts, words.ends)
    )
    assert list(zip(*char_offsets)) == [
        match.span() for text in texts for match in re.finditer(r"\S+", text)
    ]
    assert words.counts.tolist() == [len(text.split()) for text in texts]


@no_deadline
@given(TEXTS)
def test_only_equal_words_have_equal_hashes(texts):
    words = [word for text in texts for word in text.split()]
    hashes = split_on_whitespace(pa.array(texts, pa.string())).hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_normalized_words_ignore_case_and_punctuation():
    first, second = (
        split_normalized_words(pa.array(["«Été», it's—42!", "été it s 42"]))
        .hashes()
        .reshape(2, 4)
    )
    assert first.tolist() == second.tolist()


def test_overlapping_ranges_are_merged_on_replace():
    texts = TextBuffer(pa.array(["abcdef", "", "gh"]))
    assert texts.replaced(
        np.array([2, 3, 9]), np.array([5, 4, 11]), "*"
    ).to_pylist() == ["a*ef", "", "*"]


@no_deadline
@given(st.lists(NUMBERS, max_size=5))
def test_distinct_deduplicates_each_list(rows):
    ragged_array = RaggedArray(
        np.array(sum(rows, []), np.int64),
        lengths_to_offsets([len(row) for row in rows]),
    )
    assert ragged_array.distinct().to_arrow().to_pylist() == [
        sorted(set(row)) for row in rows
    ]


@no_deadline
@given(NUMBERS, st.integers(1, 8))
def test_sliding_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_reduce(np.array(values), width, np.minimum).tolist() == expected


@no_deadline
@given(NUMBERS)
def test_slice_by_weight_covers_all_items_within_limit(weights):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in slice_by_weight(np.array(weights, np.int64), 10)
    ]
    assert sum(chunks, []) == weights
    assert all(sum(chunk[:-1]) < 10 for chunk in chunks)


@no_deadline
@given(NUMBERS, NUMBERS)
def test_hash_index_counts_entries_per_hash(indexed_keys, lookup_keys):
    positions, _, counts = HashIndex(mix64(np.array(indexed_keys))).find(
        mix64(np.array(lookup_keys))
    )
    assert list(zip(positions, counts)) == [
        (position, indexed_keys.count(key))
        for position, key in enumerate(lookup_keys)
        if key in indexed_keys
    ]
