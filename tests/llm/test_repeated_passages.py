"""Sparse suffix array deduplication tests, checked against a brute-force scan of every word window."""

import random
from collections import defaultdict

import pytest

from claimrisk.llm import queries, tables
from claimrisk.llm.repeated_passages import SparseSuffixConfig, remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, text

pytestmark = pytest.mark.overlapped


def brute_force(texts, window_size):
    words_by_doc = {doc_id: (text or "").split() for doc_id, text in texts.items()}
    windows = {
        doc_id: list(zip(*(words[shift:] for shift in range(window_size))))
        for doc_id, words in words_by_doc.items()
    }
    doc_ids_by_window = defaultdict(set)
    for doc_id, doc_windows in windows.items():
        for window in doc_windows:
            doc_ids_by_window[window].add(doc_id)

    def get_covered_positions(doc_id, predicate):
        starts = (
            start
            for start, window in enumerate(windows[doc_id])
            if predicate(doc_ids_by_window[window], doc_id)
        )
        return {start + shift for start in starts for shift in range(window_size)}

    def compute_outcome(doc_id, words):
        removed_positions = get_covered_positions(
            doc_id, lambda ids, current_id: min(ids) < current_id
        )
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        return (
            remaining_words,
            len(words),
            len(get_covered_positions(doc_id, lambda ids, _: len(ids) > 1)),
            len(removed_positions),
        )

    return {
        doc_id: compute_outcome(doc_id, words) for doc_id, words in words_by_doc.items()
    }


def collect_outcomes(result_df):
    return {row.doc_id: (row.text.split(), *row[2:5]) for row in result_df.collect()}


def test_sample_corpus_matches_brute_force(spark, tiny_dir):
    texts = dict(
        tables.read_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_outcomes(
        queries.deduplicated_passages(spark, tiny_dir)
    ) == brute_force(texts, 50)


@pytest.mark.parametrize("task_documents", [3, 1_000])
def test_overlapping_repeats_match_brute_force_with_and_without_anchor_splitting(
    crowded, task_documents
):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(120)]
    texts += [
        "a " * 300,
        "a b " * 90,
        *(f"{text(n, 9)} {text(0, 30)} {text(-n, 9)}" for n in range(1, 60)),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    config = SparseSuffixConfig(
        min_words=13, anchor_words=4, task_documents=task_documents
    )
    assert collect_outcomes(
        remove_repeated_passages(documents(crowded, texts), config)
    ) == brute_force(texts, 13)


def test_removed_spans_min_length_and_edge_case_rows(spark):
    passage = text(1, 50)
    short_passage = text(2, 49)
    long_prefix = text(3, 200_000)
    unchanged_rows = [
        *[(1, f"{passage} and {short_passage}")] * 2,
        (1, "another text"),
        (4, short_passage),
        (5, f"{text(5, 60)} {text(5, 60)}"),
        (None, passage),
        *enumerate(EDGE_CASE_TEXTS * 2, 6),
    ]
    docs_df = documents(
        spark,
        [(2, f"é\n{passage} end"), (3, f"{long_prefix} {passage}"), *unchanged_rows],
        clashing=True,
    )
    rows = remove_repeated_passages(docs_df).collect()
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.removed_spans))) for row in rows
    ]
    expected = [
        (2, "é\n end", [(2, 2 + len(passage))]),
        (
            3,
            f"{long_prefix} ",
            [(len(long_prefix) + 1, len(long_prefix) + 1 + len(passage))],
        ),
        *((doc_id, text or "", []) for doc_id, text in unchanged_rows),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_single_word_repeated_a_million_times(spark):
    actual = collect_outcomes(
        remove_repeated_passages(
            documents(spark, {1: "a " * 50, 2: "a " * 1_000_000 + "end"})
        )
    )
    assert actual == {
        1: (["a"] * 50, 50, 50, 0),
        2: (["end"], 1_000_001, 1_000_000, 1_000_000),
    }


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
