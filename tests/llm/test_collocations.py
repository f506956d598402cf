"""Tests for branch-and-bound collocation mining, using brute-force counting and scoring as the reference."""

import logging
import random
import re
from collections import Counter, defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from claimrisk.llm import collocations, queries, queries_sql
from claimrisk.llm.collocations import Search, mine_collocations
from claimrisk.llm.tallies import Tally, count_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    run_duckdb_query,
)
from tests.support import assert_same_rows, make_dataframe


def candidates(rows, config):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = re.findall("[^ \t]+", segment)
            for length in range(config.max_words + 1):
                phrases = (
                    tuple(words[start : start + length])
                    for start in range(len(words) - max(length, 1) + 1)
                )
                counts_by_lang["und" if lang is None else lang].update(phrases)
    return {
        lang: {
            words: count for words, count in counts.items() if count >= config.min_count
        }
        for lang, counts in counts_by_lang.items()
    }


def brute_force(rows, config):
    result = []
    for lang, counts in candidates(rows, config).items():
        subphrases = (
            (phrase[i:j], count)
            for phrase, count in counts.items()
            for j in range(len(phrase) + 1)
            for i in range(j)
            if j - i < len(phrase)
        )
        fragments = {
            words
            for words, parent_count in subphrases
            if 100 * parent_count >= config.fragment_percent * counts[words]
        }
        scored = []
        for words, count in counts.items():
            if len(words) > 1 and words not in fragments:
                splits = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                weakest_split = min(
                    splits, key=lambda split: 2_000_000 * count // sum(split)
                )
                scored.append(
                    (
                        " ".join(words),
                        count,
                        *weakest_split,
                        counts[()],
                        2_000_000 * count // sum(weakest_split),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return sorted(result)


def collect_collocations(spark, rows, config):
    langs, texts = zip(*rows)
    docs = make_dataframe(spark, lang=langs, text=texts, phrase=langs, a=langs, f=langs)
    return sorted(map(tuple, mine_collocations(docs, config).collect()))


def generate_texts_with_phrases(seed):
    """Generate texts that mix Zipf-distributed words with fixed phrases, some starting or ending with a common word."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(25)]
    phrases = [
        " ".join(rng.choice([f"i{n}x{k}", f"i{n}x{k}", "w0"]) for k in range(2 + n % 4))
        for n in range(16)
    ]
    vocabulary = [*words, *phrases, "."]
    weights = [*(30 / (n + 1) for n in range(25)), *[1] * 16, 8]
    return [
        (lang, " ".join(rng.choices(vocabulary, weights, k=60)))
        for lang in rng.choices(["en", "en", "de"], k=120)
    ]


@pytest.mark.overlapped
@pytest.mark.parametrize("tally", [Tally(1), Tally(50), Tally(50, fanout=4)])
def test_bucketed_counts_are_exact_for_any_number_of_stages(crowded, tally):
    texts = [[*generate_words(seed, 2_000), "", "hot", "hot"] for seed in range(200)]
    docs = documents(crowded, enumerate(map(" ".join, texts)))
    actual = tally.frequent(
        docs,
        lambda batch: count_values(pc.split_pattern(batch["text"], " ").flatten()),
        least=3,
    )
    expected = Counter(word for words in texts for word in words)
    assert sorted(actual.collect()) == sorted(
        (word, count) for word, count in expected.items() if count >= 3
    )


@pytest.mark.overlapped
def test_sample_corpus_matches_duckdb(spark, sample_dir):
    expected = run_duckdb_query(
        queries_sql.COLLOCATIONS,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert len(expected)
    assert_same_rows(queries.collocations(spark, sample_dir).toArrow(), expected)


@pytest.mark.overlapped
@pytest.mark.parametrize(("top", "max_words"), [(3, 4), (25, 5), (10, 2)])
def test_small_search_rounds_match_brute_force(crowded, top, max_words):
    rows = generate_texts_with_phrases(top)
    config = Search(top, max_words, min_count=4, first_round=40)
    assert collect_collocations(crowded, rows, config) == brute_force(rows, config)


def test_bounds_prune_most_expansions(spark, caplog):
    rows = generate_texts_with_phrases(1)
    config = Search(top=8, min_count=3, first_round=37)
    with caplog.at_level(logging.INFO, collocations.__name__):
        assert collect_collocations(spark, rows, config) == brute_force(rows, config)
    expansions_per_round = [
        record.args[0] for record in caplog.records if record.threadName == "MainThread"
    ]
    num_expandable = sum(
        len(words) in (2, 3)
        for counts in candidates(rows, config).values()
        for words in counts
    )
    assert (
        expansions_per_round[0] == 37 and sum(expansions_per_round) < num_expandable / 3
    )


@pytest.mark.overlapped
def test_handles_edge_case_rows_ties_and_fragment_threshold(spark):
    rows = [
        *[
            (None, "New\tYORK, É é;É é\rnew  york"),
            ("und", "new york"),
            ("", "￿ x.\U0001f600 x.x y z"),
        ]
        * 4,
        ("edge", "a b c. " * 8 + "a b. " * 2 + "d e f. " * 7 + "d e. " * 2),
        ("long", "la " * 200_000),
        *(("odd", text) for text in EDGE_CASE_TEXTS),
    ]
    config = Search(min_count=4)
    actual = collect_collocations(spark, rows, config)
    assert actual == brute_force(rows, config)
    assert [row[2] for row in actual if row[0] == "edge"] == ["d e", "a b c", "d e f"]


@pytest.mark.overlapped
def test_empty_table(spark):
    assert (
        mine_collocations(
            make_dataframe(spark, lang=["en"], text=["x"]).limit(0)
        ).count()
        == 0
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 2**62 - 1
    left_count = 2**62 + 5
    right_count = 2**63 - 1
    (score,) = spark.sql(
        f"SELECT {collocations.dice_score(f'{phrase_count}L', f'{left_count}L', f'{right_count}L')}"
    ).first()
    assert score == 2_000_000 * phrase_count // (left_count + right_count)
