"""Tests for spaced-seed decontamination, using brute-force comparison of all window pairs as the reference."""

import random
import re
import time
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimrisk.llm import queries
from claimrisk.llm.arrays import mix64
from claimrisk.llm.decontamination import (
    DecontaminationLimits,
    SeedBloomFilter,
    drop_contaminated,
    find_overlaps,
)
from claimrisk.llm.spaced_seeds import SeedIndex, SeedConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_words,
    text,
)
from tests.support import make_dataframe

JOIN_LIMITS = DecontaminationLimits(broadcast_bytes=0, block_bytes=200)
# An 8-byte Bloom filter saturates, so nearly every seed reaches the join.
LIMIT_VARIANTS = [
    DecontaminationLimits(),
    JOIN_LIMITS,
    DecontaminationLimits(broadcast_bytes=0, block_bytes=2_000, filter_bytes=8),
]


def build_seed_index(*items):
    item_ids = range(len(items))
    return SeedIndex(
        pa.record_batch(
            {"item": item_ids, "item_id": item_ids, "text": [*map(" ".join, items)]}
        ),
        SeedConfig(),
    )


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def merge_overlapping_windows(windows):
    """Merge overlapping ``(start, end, substitutions)`` windows, keeping the minimum substitution count."""
    merged = []
    for start, end, substitutions in sorted(windows):
        if merged and start < merged[-1][1]:
            start, _, min_substitutions = merged.pop()
            substitutions = min(substitutions, min_substitutions)
        merged.append((start, end, substitutions))
    return merged


def brute_force(doc, item):
    width = min(len(item), 13)
    windows = (
        (
            doc_start,
            doc_start + width,
            sum(
                a != b
                for a, b in zip(doc[doc_start : doc_start + width], item[item_start:])
            ),
        )
        for doc_start in range(len(doc) - width + 1)
        for item_start in range(len(item) - width + 1)
    )
    return merge_overlapping_windows(
        window for window in windows if window[2] <= {13: 2}.get(width, width // 7)
    )


@pytest.mark.parametrize(
    ("length", "allowed"),
    [(13, 2), (12, 1), (11, 1), (8, 1), (7, 1), (6, 0), (2, 0), (1, 0)],
)
def test_seed_masks_match_allowed_substitutions_at_any_position(length, allowed):
    item = generate_words(1, length)
    for num_substitutions, should_match in ((allowed, True), (allowed + 1, False)):
        texts = [
            " ".join(replace_words(item, *positions))
            for positions in combinations(range(length), num_substitutions)
        ]
        assert (
            build_seed_index(item).overlaps(pa.array(texts))[0].tolist()
            == [*range(len(texts))] * should_match
        )


def test_repetitive_text_is_verified_once_per_context():
    start_time = time.thread_time()
    rows, overlaps = build_seed_index(["0"] * 100, ["0", "1"] * 5_000).overlaps(
        pa.array(["0 " * 10_000, "1 0 " * 100_000])
    )
    assert time.thread_time() - start_time < 1
    assert (
        rows.tolist(),
        overlaps["item_id"].tolist(),
        overlaps["words"].tolist(),
    ) == ([0, 1], [0, 1], [10_000, 200_000])


@pytest.mark.overlapped
@pytest.mark.parametrize("limits", LIMIT_VARIANTS)
def test_overlaps_match_brute_force(spark, crowded, limits):
    rng = random.Random(2)
    items = [
        rng.choices("ab", k=length) for length in (5, 6, 7, 9, 12, 13, 14, 20, 30, 40)
    ]
    docs = [rng.choices("abc", [9, 9, 1], k=rng.randint(0, 90)) for _ in range(25)]
    session = crowded if limits == JOIN_LIMITS else spark
    input_dfs = (
        make_df(session, enumerate(map(" ".join, word_lists)))
        for make_df, word_lists in ((documents, docs), (benchmark, items))
    )
    assert sorted(find_overlaps(*input_dfs, limits=limits).collect()) == [
        (doc_id, item_id, 2 * start, 2 * end - 1, end - start, substitutions)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        for start, end, substitutions in brute_force(doc, item)
    ]


@pytest.mark.overlapped
def test_sample_corpus_matches_exact_search(spark, sample_dir):
    def read_words_by_id(table_name, id_column):
        rows = pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
        return {
            row[id_column]: re.findall(r"[^\W_]+", row["text"].lower()) for row in rows
        }

    def iter_four_grams(words):
        return zip(words, words[1:], words[2:], words[3:])

    # A 13-word window with two substitutions still has an intact 4-gram, so only items sharing one need comparing.
    items = read_words_by_id("benchmark", "item_id")
    item_ids_by_ngram = defaultdict(set)
    expected = []
    for item_id, item in items.items():
        for ngram in iter_four_grams(item):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, doc in read_words_by_id("documents", "doc_id").items():
        candidate_ids = set().union(
            *(item_ids_by_ngram.get(ngram, ()) for ngram in iter_four_grams(doc))
        )
        matches = [
            windows
            for item_id in candidate_ids
            if (windows := brute_force(doc, items[item_id]))
        ]
        longest_overlap = max(
            (end - start for windows in matches for start, end, _ in windows), default=0
        )
        expected.append((doc_id, bool(matches), len(matches), longest_overlap))
    assert any(row[1] for row in expected)
    assert sorted(queries.benchmark_overlaps(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.overlapped
@pytest.mark.parametrize("limits", LIMIT_VARIANTS)
def test_detects_injected_passages_among_edge_case_rows(spark, limits):
    first_item = generate_words(1, 30)
    second_item = generate_words(2, 20)
    question = "What is the capital of Burkina Faso?"
    wordless_items = [(3, None), (5, "?")]
    items = benchmark(
        spark,
        [
            *[(1, " ".join(first_item))] * 2,
            (None, " ".join(second_item)),
            (4, question),
            *wordless_items,
        ],
    )
    perturbed_text = ", ".join(replace_words(first_item, 7, 19)).upper()
    long_prefix = text(3, 100_000)
    contaminated_rows = [
        (1, f"é! {perturbed_text}."),
        (2, f"{long_prefix} {' '.join(second_item)}"),
        (None, " ".join(first_item[5:18])),
    ]
    contaminated_rows += [(3, f"Quiz: {question} Nobody knew.")] * 2
    clean_rows = [
        (3, text(4, 500)),
        (4, " ".join(first_item[:9])),
        (5, " ".join(first_item[9:18])),
        *enumerate(EDGE_CASE_TEXTS, 6),
    ]
    clean_rows += [(6, ""), (None, "")]
    docs = documents(
        spark, [*contaminated_rows, *clean_rows], clashing=True
    ).withColumn("owner", F.lit(1))
    assert sorted(
        map(tuple, find_overlaps(docs, items, limits=limits).collect()), key=str
    ) == [
        (1, 1, 3, 3 + len(perturbed_text), 30, 1),
        (2, None, len(long_prefix) + 1, len(contaminated_rows[1][1]), 20, 0),
        *[(3, 4, 6, 5 + len(question), 7, 0)] * 2,
        (None, 1, 0, len(contaminated_rows[2][1]), 13, 0),
    ]
    decontaminated_df = drop_contaminated(docs, items, limits=limits)
    assert decontaminated_df.columns == docs.columns
    assert sorted((row[:2] for row in decontaminated_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )


@pytest.mark.overlapped
def test_reads_each_document_once_with_multi_block_benchmark(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(
        spark, {n: f"{text(1_000 + n, 200)} {text(n, 20)}" for n in range(0, 600, 6)}
    )
    items = benchmark(spark, {n: text(n, 20) for n in range(300)})
    overlaps = find_overlaps(
        docs.mapInArrow(count_rows, docs.schema), items, limits=JOIN_LIMITS
    )
    assert sorted(row[:2] for row in overlaps.collect()) == [
        (n, n) for n in range(0, 300, 6)
    ]
    assert rows_read.value == 100


@pytest.mark.overlapped
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(200_000))
    bloom_filter = SeedBloomFilter.of(
        make_dataframe(spark, seed=hashes[:5_000].view(np.int64)), most_bytes=16_000
    )
    hit_indices = bloom_filter.passing(hashes)
    assert (
        bloom_filter.words.nbytes == 16_000
        and hit_indices[:5_000].tolist() == [*range(5_000)]
        and len(hit_indices) < 5_500
    )


@pytest.mark.overlapped
@pytest.mark.parametrize("limits", LIMIT_VARIANTS[:2])
def test_empty_tables(spark, limits):
    for items in (benchmark(spark, []), benchmark(spark, {1: None})):
        assert (
            drop_contaminated(
                documents(spark, {1: text(1, 50)}), items, limits=limits
            ).count()
            == 1
        )
    assert (
        find_overlaps(
            documents(spark, []), benchmark(spark, {1: text(1, 50)}), limits=limits
        ).count()
        == 0
    )
