"""Tests for the quality and toxicity classifiers: held-out accuracy, reference formulas and edge cases.

The spam and insults are synthetic.
"""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from claimrisk.llm import queries, tables
from claimrisk.llm.dictionaries import DictionarySamples, make_compressor
from claimrisk.llm.factorization import FactorizationMachine
from claimrisk.llm.quality import Calibration, fit_quality_model
from claimrisk.llm.toxicity import (
    SHARD_BYTES,
    ToxicityModel,
    fit_toxicity_model,
    term_slots,
)
from claimrisk.llm.training import TrainingExamples
from claimrisk.runtime.scratch import TemporaryTables
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, text
from tests.support import make_dataframe, reference_roc_auc

pytestmark = pytest.mark.overlapped


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int").coalesce(1)


def scores(model, docs):
    return [
        row[1] for row in sorted(docs.select("doc_id", model.score(docs)).collect())
    ]


def generate_spam_text(seed, count):
    return "$$$ BUY!! ".join(generate_words(seed, count))


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy(spark, large_dir, query, label, threshold):
    scored = query(spark, large_dir).toPandas()
    assert len(scored) == tables.read_table(spark, large_dir, "documents").count()
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= threshold)).all()
    )
    held_out = scored[scored.held_out].merge(
        tables.read_table(spark, large_dir, "labels").toPandas()
    )
    assert reference_roc_auc(held_out.score, held_out[label] == 1) > 0.95
    assert (held_out.predicted == held_out[label]).mean() > 0.97
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.85


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    training_labels = tables.read_training_labels(spark, sample_dir, "toxic").collect()
    assert training_labels and all(
        zlib.crc32(str(row.doc_id).encode()) % 5 for row in training_labels
    )


def test_quality_scores_full_text_and_handles_edge_cases(spark):
    docs = documents(
        spark,
        {n: text(n, 150) if n % 4 else generate_spam_text(n, 100) for n in range(120)},
        clashing=True,
    )
    model = fit_quality_model(
        docs, labels(spark, ((n, int(n % 4 > 0)) for n in range(120)))
    )
    trailing_spam_text = text(500, 400) + generate_spam_text(501, 20_000)
    (
        good_score,
        spam_score,
        trailing_spam_score,
        null_score,
        empty_score,
        *other_scores,
    ) = scores(
        model,
        documents(
            spark,
            enumerate(
                [
                    text(502, 30_000),
                    generate_spam_text(503, 100),
                    trailing_spam_text,
                    *EDGE_CASE_TEXTS,
                ]
            ),
        ),
    )
    assert good_score > 0.9 and max(spam_score, trailing_spam_score) < 0.3
    assert null_score == empty_score > 0.3 and all(
        0 <= score <= 1 for score in other_scores
    )

    mixed_df = documents(
        spark,
        [(None, text(1, 99)), (2, None), (2, None), (3, generate_spam_text(3, 99))],
        clashing=True,
    )
    filtered_df = model.keep_good(mixed_df)
    assert filtered_df.columns == mixed_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [None, 2, 2]
    assert model.keep_good(documents(spark, [])).count() == 0


def test_quality_scores_match_reference_implementation(spark):
    docs = documents(
        spark,
        {n: text(n, 150) if n % 2 else generate_spam_text(n, 100) for n in range(60)},
    )
    model = fit_quality_model(docs, labels(spark, ((n, n % 2) for n in range(60))))

    def compression_ratio(content, dictionary, prior_ratio):
        frame_options = {"write_content_size": False, "write_dict_id": False}
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **frame_options
        )
        num_blocks = -(-len(content) // 1024)
        blocks = [
            content[
                len(content) * n // num_blocks : len(content) * (n + 1) // num_blocks
            ]
            for n in range(num_blocks)
        ]
        return (
            sum(len(compressor.compress(block)) for block in blocks) + 256 * prior_ratio
        ) / (len(content) + 256)

    def reference_score(content):
        dictionaries = (model.dictionaries.bad, model.dictionaries.good)
        bad_ratio, good_ratio = (
            compression_ratio(content.encode(), *args)
            for args in zip(dictionaries, model.calibration.typical_ratios)
        )
        return 1 / (
            1
            + np.exp(
                -model.calibration.coefficients
                @ [bad_ratio - good_ratio, (bad_ratio + good_ratio) / 2, 1]
            )
        )

    texts = [
        "",
        text(70, 5),
        text(71, 2_000),
        generate_spam_text(72, 300),
        text(73, 90) + generate_spam_text(73, 40),
    ]
    assert scores(model, documents(spark, enumerate(texts))) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_calibrated_scores_match_true_probabilities():
    rng = np.random.default_rng(1)
    sizes = np.column_stack([rng.normal(5e5, 2e4, (20_000, 2)), np.full(20_000, 1e6)])
    probabilities = 1 / (1 + np.exp(-1 - 50 * (sizes[:, 0] - sizes[:, 1]) / 1e6))
    calibration = Calibration.fit(
        sizes, (rng.random(20_000) < probabilities).astype(int), np.ones(20_000)
    )
    assert calibration.scores(sizes) == pytest.approx(probabilities, abs=0.04)


def test_dictionary_training_uses_more_data_than_fits_in_one_task(spark):
    # Each phrase occurs in only 1% of the blocks, so training on a single task's blocks would miss most phrases.
    rng = random.Random(2)
    phrases = [rng.randbytes(20).hex().encode() for _ in range(20)]
    blocks = [
        (phrases[n % 100] if n % 100 < 20 else b"filler " * 6) * 20 + b"%d" % n
        for n in range(1_000)
    ]
    with TemporaryTables(spark) as temp_tables:
        samples = DictionarySamples.of(
            make_dataframe(
                spark, dictionary=[0] * 1_000 + [1], block=[*blocks, b"a single block"]
            ),
            temp_tables,
        )
        dictionaries = samples.train({0: 8_000, 1: 8}, group_bytes=40_000)
    assert dictionaries[1] == b"a single" and len(dictionaries[0]) <= 8_000
    assert all(
        len(make_compressor(dictionaries[0]).compress(phrase)) < 25
        for phrase in phrases
    )


def test_toxicity_scores_match_explicit_pairwise_sum(spark):
    weights = np.random.default_rng(3).normal(0, 0.1, (4, 64)).astype(np.float32)

    def reference_score(content):
        term_weights = weights.T[term_slots(pa.array([content]), 64).values].astype(
            float
        )
        interaction_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(term_weights, 2)
        )
        return 1 / (1 + np.exp(0.5 - term_weights[:, 0].sum() - interaction_sum))

    texts = ["", "x", text(1, 5), text(2, 30)]
    model = ToxicityModel(0.5, FactorizationMachine(-0.5, weights))
    assert scores(model, documents(spark, enumerate(texts))) == pytest.approx(
        list(map(reference_score, texts)), rel=1e-4
    )


def test_toxicity_predicts_base_rate_when_training_texts_have_no_words(spark):
    docs = documents(spark, {1: None, 2: "", 3: "?!", 4: " "})
    model = fit_toxicity_model(docs, labels(spark, [(1, 1), (2, 0), (3, 0), (4, 0)]))
    assert scores(model, docs) == pytest.approx([0.25] * 4)


def test_toxicity_learns_large_vocabulary(spark):
    # Odd-indexed synthetic words are toxic, and each text samples words from only one class.
    rng = random.Random(4)
    words = [np.base_repr(n, 36) for n in range(8_000)]
    docs = documents(
        spark, {n: " ".join(rng.sample(words[n % 2 :: 2], 6)) for n in range(12_000)}
    )
    model = fit_toxicity_model(docs, labels(spark, ((n, n % 2) for n in range(12_000))))
    baseline_score, *word_scores = scores(
        model, documents(spark, enumerate(["", *words]))
    )
    assert (
        np.mean(
            [
                (score - baseline_score) * (n % 2 - 0.5) > 0
                for n, score in enumerate(word_scores)
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize(
    ("examples", "shard_bytes"), [(500, SHARD_BYTES), (2_000, 30_000)]
)
def test_toxicity_learns_nonlinear_term_interaction(spark, examples, shard_bytes):
    # Each synthetic word is toxic with one group and harmless with the other (XOR), so linear weights cannot fit this.
    rng = random.Random(1)
    pairs = [
        (rng.choice(["grub", "wisp"]), rng.choice(["elves", "trolls"]))
        for _ in range(examples + 100)
    ]
    toxic_labels = [
        int(pair in [("grub", "elves"), ("wisp", "trolls")]) for pair in pairs
    ]
    docs = documents(
        spark,
        enumerate(
            f"{word} {text(n, 6)} {group}" for n, (word, group) in enumerate(pairs)
        ),
        True,
    )
    model = fit_toxicity_model(
        docs, labels(spark, enumerate(toxic_labels[:examples])), shard_bytes=shard_bytes
    )
    predictions = [int(score >= 0.5) for score in scores(model, docs)]
    assert (
        sum(
            prediction == label
            for prediction, label in zip(
                predictions[examples:], toxic_labels[examples:]
            )
        )
        >= 95
    )

    trailing_insult_text = "x " * 200_000 + "Grub, ELVES!"
    trailing_insult_score, null_score, empty_score, *other_scores = scores(
        model, documents(spark, enumerate([trailing_insult_text, *EDGE_CASE_TEXTS]))
    )
    assert (
        trailing_insult_score > 0.9
        and null_score == empty_score
        and all(0 <= score <= 1 for score in other_scores)
    )
    assert scores(model, documents(spark, [])) == []


def test_toxicity_distinguishes_words_sharing_a_stem_from_one_repeated_word(spark):
    # Toxic texts contain three distinct words with the stem "grub"; harmless texts repeat a single such word.
    def generate_text(n):
        suffixes = [f"x{n}y{k if n % 2 else 0}" for k in range(3)]
        return " ".join([*(f"grub{suffix}" for suffix in suffixes), text(n, 8)])

    docs = documents(spark, {n: generate_text(n) for n in range(400)})
    model = fit_toxicity_model(docs, labels(spark, ((n, n % 2) for n in range(300))))
    assert [int(score >= 0.5) for score in scores(model, docs)[300:]] == [0, 1] * 50


@pytest.mark.parametrize(
    ("fit", "known", "expected"),
    [
        (fit_quality_model, [], 1.0),
        (fit_quality_model, [(1, 0), (2, None), (None, 1)], 0.0),
        (fit_toxicity_model, [], 0.0),
        (fit_toxicity_model, [(1, 1), (99, 0)], 1.0),
    ],
)
def test_predicts_base_rate_when_a_class_is_missing(spark, fit, known, expected):
    docs = documents(spark, {1: "one", 2: None})
    assert scores(fit(docs, labels(spark, known)), docs) == [expected, expected]


def test_training_sample_is_bounded_and_deduplicates_ids(spark):
    docs = documents(spark, [(n % 30, f"text {n}") for n in range(60)])
    with TemporaryTables(spark) as temp_tables:
        examples = TrainingExamples.draw(
            docs,
            labels(spark, [(n % 30, int(n < 4)) for n in range(60)]),
            5,
            temp_tables,
        )
        assert examples.class_sizes == (26, 4)
        assert sorted(row.label for row in examples.rows.collect()) == [0] * 5 + [1] * 4


def test_training_sample_ignores_labels_without_matching_document(spark):
    docs = documents(spark, {n: "text" for n in range(0, 1_000, 5)})
    with TemporaryTables(spark) as temp_tables:
        labels_df = spark.range(400_000).selectExpr(
            "id AS doc_id", "int(id % 4 = 0) AS label"
        )
        examples = TrainingExamples.draw(docs, labels_df, 200, temp_tables)
        assert examples.class_sizes == (150, 50) and examples.rows.count() == 200
