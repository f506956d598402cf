"""Chosen Path similarity join tests, checked against a brute-force all-pairs comparison."""

import random

import pytest

from claimrisk.llm import dense_groups, queries, similarity_join, tables
from claimrisk.llm.chosen_paths import ChosenPathConfig
from claimrisk.llm.set_tiles import links_in_tiles
from claimrisk.llm.similarity_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_words,
    text,
)


def brute_force(texts):
    def build_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    shingle_sets = {
        doc_id: build_shingles((text or "").lower().split())
        for doc_id, text in texts.items()
    }

    def is_similar(a, b):
        return min(len(a), len(b)) >= 0.79 * max(len(a), len(b), 1) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b))

    neighbors = {
        a: [
            b
            for b in shingle_sets
            if a != b and is_similar(shingle_sets[a], shingle_sets[b])
        ]
        for a in shingle_sets
    }
    cluster_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (member := stack.pop()) not in cluster_ids:
                cluster_ids[member] = root_id
                stack += neighbors[member]
    return sorted(
        (doc_id, cluster_ids[doc_id], len(neighbors[doc_id])) for doc_id in shingle_sets
    )


def as_tuples(result_df):
    return sorted(map(tuple, result_df.collect()))


def test_run_count_increases_with_higher_recall_or_lower_threshold():
    assert (
        ChosenPathConfig(recall=0.9).runs
        < ChosenPathConfig().runs
        < ChosenPathConfig(threshold=0.7).runs
    )
    assert ChosenPathConfig(threshold=1).runs == 1
    with pytest.raises(ValueError, match="recall"):
        assert ChosenPathConfig(threshold=0.1).runs


@pytest.mark.overlapped
def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(
        tables.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert as_tuples(queries.near_duplicate_classes(spark, sample_dir)) == brute_force(
        texts
    )


@pytest.mark.overlapped
def test_skewed_groups_are_split_and_tiled_without_missing_or_duplicate_pairs(crowded):
    rng = random.Random(3)
    base_words = generate_words(1, 120)
    sliding_words = generate_words(2, 400)
    texts = [
        *[text(3, 40)] * 50,
        *(
            " ".join(
                replace_words(base_words, *rng.sample(range(120), rng.randint(0, 3)))
            )
            for _ in range(70)
        ),
        *(f"{text(4, 60)} {text(100 + n, 50)}" for n in range(250)),
        *(" ".join(sliding_words[start : start + 100]) for start in range(0, 300, 10)),
    ]
    texts = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    config = ChosenPathConfig(small_bucket=12, block_sets=12, block_tokens=1_000)
    assert as_tuples(
        cluster_near_duplicates(documents(crowded, texts), config)
    ) == brute_force(texts)


def generate_near_duplicates(words, edit_counts, seed):
    """Return one text per entry in ``edit_counts``, with that many words replaced. Texts often share the same edit."""
    rng = random.Random(seed)
    return [
        " ".join(replace_words(words, *rng.sample(range(len(words)), count)))
        for count in edit_counts
    ]


@pytest.mark.overlapped
@pytest.mark.parametrize(
    "method",
    [ChosenPathConfig(), ChosenPathConfig(small_bucket=40, block_sets=30)],
    ids=["usual", "small"],
)
def test_core_border_and_cross_group_pairs_match_brute_force(spark, method):
    template = generate_words(1, 200)
    texts = [
        *generate_near_duplicates(
            template, [1] * 80 + [2, 3, 4, 5] * 25 + [7, 9, 12] * 10, 1
        ),
        *generate_near_duplicates(
            template[:180] + generate_words(2, 20), [0, 0, 1, 1, 2] * 12, 2
        ),
        *generate_near_duplicates(
            template[:150] + generate_words(2, 50), [0, 1, 2] * 15, 3
        ),
        *(
            " ".join(template + generate_words(3, extra_count))
            for extra_count in range(10, 200, 6)
        ),
        *(" ".join(template[:130] + generate_words(100 + n, 60)) for n in range(90)),
        *generate_near_duplicates(generate_words(4, 90), [1] * 9, 4),
    ]
    texts = dict(zip(random.Random(5).sample(range(1000), len(texts)), texts))
    assert as_tuples(
        cluster_near_duplicates(documents(spark, texts), method)
    ) == brute_force(texts)


def test_large_near_duplicate_cluster_skips_tiled_comparison(spark, monkeypatch):
    words = generate_words(1, 400)
    doc_count = 3_000
    tiled_row_counts = []
    texts = {
        10**9 + n: " ".join([*words[: n % 400], f"own{n}", *words[n % 400 + 1 :]])
        for n in range(doc_count)
    }

    def spy_links_in_tiles(df, start, stop, *args):
        tiled_row_counts.append(df.where(f"id >= {10**9} AND {start} < {stop}").count())
        return links_in_tiles(df, start, stop, *args)

    for module in (similarity_join, dense_groups):
        monkeypatch.setattr(module, "links_in_tiles", spy_links_in_tiles)
    assert as_tuples(cluster_near_duplicates(documents(spark, texts))) == [
        (doc_id, 10**9, doc_count - 1) for doc_id in texts
    ]
    assert set(tiled_row_counts) == {0}


@pytest.mark.overlapped
def test_threshold_is_inclusive_and_edge_case_texts_are_handled(spark):
    long_doc_words = generate_words(5, 150_000)
    texts = [
        text(1, 14),
        text(1, 12),
        text(2, 13),
        text(2, 11),
        "Two  words",
        "two\nWORDS",
        "two",
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                " ".join(long_doc_words),
                " ".join(replace_words(long_doc_words, 5)),
                " ".join(long_doc_words[:100_000]),
            ]
        )
    )
    actual = as_tuples(cluster_near_duplicates(documents(spark, texts, clashing=True)))
    assert actual == brute_force(texts)
    assert [cluster_id for _, cluster_id, _ in actual[:7]] == [0, 0, 2, 3, 4, 4, 6]


@pytest.mark.overlapped
def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    duplicate_text = text(1, 50)
    rows = [
        (7, duplicate_text),
        (3, duplicate_text),
        (3, duplicate_text),
        (9, f"{duplicate_text} more"),
        (None, duplicate_text),
        (4, None),
        (5, "a"),
        (5, "b"),
    ]
    docs_df = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        3,
        4,
        5,
        None,
    ]


@pytest.mark.overlapped
def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
