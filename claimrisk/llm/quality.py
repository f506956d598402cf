"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad text. A text compresses better with the dictionary of
the class it resembles, so the difference between its two compression ratios measures its quality. A logistic
regression fitted on labelled texts converts the difference into a probability. The mean of the two ratios is a second
feature, because repetitive text compresses well without either dictionary and shows no difference.

Texts are compressed in full, one block at a time; otherwise a long text's own history would outweigh the dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import assign, named_columns
from claimrisk.llm.batches import apply_text_udf
from claimrisk.llm.dictionaries import (
    DictionarySamples,
    split_into_blocks,
    make_compressor,
)
from claimrisk.llm.training import TrainingExamples, probability, sample_weights
from claimrisk.operators.joins import union_by_name
from claimrisk.runtime.scratch import TemporaryTables

THRESHOLD = 0.3
# Smooth compression ratios with this many bytes of average text, so that very short texts are not strong evidence.
PRIOR_BYTES = 256
_NEWTON_STEPS = 50
# Fold index for the union of folds 0 and 1.
_BOTH_FOLDS = 2


@dataclass(frozen=True)
class ClassDictionaries:
    """Compression dictionaries for bad and good text."""

    bad: bytes
    good: bytes

    def sizes(self, texts: pa.Array) -> np.ndarray:
        """Return each text's size in bytes: compressed with the bad dictionary, with the good one, and uncompressed."""
        compress_bad, compress_good = (
            make_compressor(dictionary).compress for dictionary in (self.bad, self.good)
        )
        rows = [
            [
                sum(len(encode(block)) for block in blocks)
                for encode in (compress_bad, compress_good, bytes)
            ]
            for blocks in _split_texts_into_blocks(texts)
        ]
        return np.array(rows, float).reshape(-1, 3)


@dataclass(frozen=True)
class Calibration:
    """Logistic model that maps compressed sizes to the probability of good quality."""

    typical_ratios: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, sizes: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> Calibration:
        """Fit with Platt scaling, whose smoothed targets keep the coefficients finite on perfectly separable classes."""
        mean_ratios = np.average(
            sizes[:, :2] / np.maximum(sizes[:, 2:], 1), axis=0, weights=weights
        )
        features = _build_features(sizes, mean_ratios)
        num_bad, num_good = np.bincount(labels)
        targets = np.where(
            labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2)
        )
        coefficients = np.zeros(features.shape[1])
        ridge = 1e-6 * np.eye(len(coefficients))
        for _ in range(_NEWTON_STEPS):
            predictions = probability(features @ coefficients)
            gradient = (
                features.T @ (weights * (predictions - targets)) + ridge @ coefficients
            )
            coefficients -= np.linalg.solve(
                (features.T * weights * predictions * (1 - predictions)) @ features
                + ridge,
                gradient,
            )
        return cls(mean_ratios, coefficients)

    def scores(self, sizes: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each row of ``ClassDictionaries.sizes``."""
        return probability(
            _build_features(sizes, self.typical_ratios) @ self.coefficients
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Falls back to ``base_rate`` if either class had too few training examples."""

    base_rate: float
    dictionaries: ClassDictionaries | None = None
    calibration: Calibration | None = None

    def score(self, docs: DataFrame) -> Column:
        """Return the probability that each row's ``text``, of any length, is good quality.

        Null and empty texts are scored as average text. Only ``text`` is read, so null ids and extra columns have no
        effect, and duplicate rows get the same score. Empty input produces no scores.
        """
        if self.calibration is None:
            return F.lit(self.base_rate)
        return apply_text_udf(
            docs,
            lambda texts: pa.array(
                self.calibration.scores(self.dictionaries.sizes(texts))
            ),
            "double",
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged. A row's score depends only on its own text."""
        return docs.where(self.score(docs) >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 4_000,
    dictionary_bytes: int = 1 << 16,
) -> QualityModel:
    """Fit a quality model from ``(doc_id, label)`` rows in ``labels``, where 1 is good and 0 is bad.

    At most ``examples_per_class`` documents are sampled per class; see ``TrainingExamples.draw``. This is the only
    limit: every distinct block of their full texts is used to train the dictionaries. Calibration needs out-of-fold
    texts, so the examples are split into two folds and each is compressed with the other's dictionaries. If a fold is
    missing a class, the model scores every text as the fraction of good labels, or 1 if there are no labels.
    """
    with TemporaryTables(docs.sparkSession) as tables:
        examples = TrainingExamples.draw(docs, labels, examples_per_class, tables)
        base_rate = examples.share_of_ones(default=1.0)
        # Split on the text hash so that duplicate texts land in the same fold.
        with_folds = assign(examples.rows, half="int(pmod(xxhash64(text), 2))")
        if not (
            dictionaries := _train_fold_dictionaries(
                with_folds, dictionary_bytes, tables
            )
        ):
            return QualityModel(base_rate)
        out_of_fold_sizes = [
            _measure_compressed_sizes(
                with_folds.where(f"half = {fold}"), dictionaries[1 - fold]
            )
            for fold in (0, 1)
        ]
        class_labels, sizes = map(
            np.array, zip(*sorted(union_by_name(out_of_fold_sizes).collect()))
        )
    calibration = Calibration.fit(
        sizes, class_labels, sample_weights(class_labels, examples.class_sizes)
    )
    return QualityModel(base_rate, dictionaries[_BOTH_FOLDS], calibration)


def _train_fold_dictionaries(
    examples: DataFrame, max_bytes: int, tables: TemporaryTables
) -> list[ClassDictionaries]:
    """Train dictionaries for fold 0, fold 1 and both combined. Return an empty list if a fold has no text for a class."""
    blocks_col = apply_text_udf(
        examples,
        lambda texts: pa.array(_split_texts_into_blocks(texts), pa.list_(pa.binary())),
        "array<binary>",
    )
    blocks = examples.select("label", "half", F.explode(blocks_col).alias("block"))
    keyed_blocks = blocks.select(
        "block",
        *named_columns(
            dictionary=f"explode(array(2 * half + label, 2 * {_BOTH_FOLDS} + label))"
        ),
    )
    samples = DictionarySamples.of(keyed_blocks, tables)
    id_pairs = [(2 * fold, 2 * fold + 1) for fold in (0, 1, _BOTH_FOLDS)]
    if len(samples.sizes) < 2 * len(id_pairs):
        return []
    # Use the same size for both dictionaries in a pair to avoid favouring the majority class.
    pair_sizes = (
        min(max_bytes, *(samples.sizes[dictionary_id] // 2 for dictionary_id in pair))
        for pair in id_pairs
    )
    trained = samples.train(
        {
            dictionary_id: size
            for pair, size in zip(id_pairs, pair_sizes)
            for dictionary_id in pair
        }
    )
    return [
        ClassDictionaries(trained[bad_id], trained[good_id])
        for bad_id, good_id in id_pairs
    ]


def _measure_compressed_sizes(
    examples: DataFrame, dictionaries: ClassDictionaries
) -> DataFrame:
    sizes = apply_text_udf(
        examples,
        lambda texts: pa.array(dictionaries.sizes(texts).tolist()),
        "array<double>",
    )
    return examples.select("label", sizes)


def _build_features(sizes: np.ndarray, mean_ratios: np.ndarray) -> np.ndarray:
    bad_ratio, good_ratio = (
        (sizes[:, :2] + PRIOR_BYTES * mean_ratios) / (sizes[:, 2:] + PRIOR_BYTES)
    ).T
    return np.column_stack(
        [bad_ratio - good_ratio, (bad_ratio + good_ratio) / 2, np.ones(len(sizes))]
    )


def _split_texts_into_blocks(texts: pa.Array) -> list[list[bytes]]:
    return [
        split_into_blocks(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
