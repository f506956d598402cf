"""Tests for model training, evaluation and persistence, and for the scoring run.

Training a default-size classifier takes minutes, so the jobs use smaller ones unless pytest is run with ``--full-size``.
"""

import math
import random
import shutil
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from claimrisk.operators.features import MODEL_INPUTS
from claimrisk.operators.learning import classifiers, isolation
from claimrisk.operators.learning.classifiers import (
    GradientBoostingLearner,
    RandomForestLearner,
)
from claimrisk.plans import features
from claimrisk.sources.csv_files import write_csv
from claimrisk.sources.tables import load
from tests.support import make_dataframe, reference_roc_auc, values


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(5)
    x = [rng.random() for _ in range(200)]
    labels = [value + rng.gauss(0, 0.2) > 0.8 for value in x]
    return make_dataframe(
        spark,
        provider_id=range(200),
        x=x,
        flat=[1] * 200,
        label=labels,
        fold=[i % 2 for i in range(200)],
    )


def test_default_hyperparameters_match_documentation():
    gbt = GradientBoostingLearner()
    forest = RandomForestLearner()
    assert (gbt.trees, gbt.depth, gbt.learning_rate, gbt.seed) == (200, 6, 0.1, 42)
    assert (forest.trees, forest.depth, forest.seed) == (200, 10, 42)


def test_folds_are_balanced_within_each_class(spark, odd_dir):
    folds_df = features.stratified_folds(spark, odd_dir)
    for label in (True, False):
        fold_sizes = Counter(
            row.fold for row in folds_df.collect() if row.is_fraud == label
        )
        assert (
            sorted(fold_sizes) == [0, 1, 2, 3, 4]
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    assert values(folds_df, "fold") != values(
        features.stratified_folds(spark, odd_dir, seed=1), "fold"
    )


@pytest.mark.parametrize(
    "learner",
    [GradientBoostingLearner(trees=3, depth=3), RandomForestLearner(trees=10)],
    ids=lambda learner: learner.name,
)
def test_scores_are_unchanged_by_repartitioning_and_save_load(
    spark, points, learner, tmp_path
):
    model = classifiers.fit(learner, points, ["x", "flat"], "label")
    scores = values(model.score(points), "score")
    assert model.importances() == {"x": 1, "flat": 0}
    refitted_model = classifiers.fit(
        learner, points.orderBy("x").repartition(3), ["x", "flat"], "label"
    )
    refitted_model.save(spark, str(tmp_path))
    assert (
        values(classifiers.Classifier.load(spark, str(tmp_path)).score(points), "score")
        == scores
    )


@pytest.mark.parametrize(("condition", "score"), [("label", 1), ("NOT label", 0)])
def test_single_class_model_always_predicts_that_class(
    spark, points, condition, score, tmp_path
):
    classifiers.fit(
        GradientBoostingLearner(), points.where(condition), ["x"], "label"
    ).save(spark, str(tmp_path))
    assert set(
        values(
            classifiers.Classifier.load(spark, str(tmp_path)).score(points), "score"
        ).values()
    ) == {score}


@pytest.mark.overlapped
def test_rare_pattern_gets_its_own_leaf(spark):
    # The eight rare rows account for well under 1% of the total sample weight.
    df = spark.range(0, 4_000, 1, 1).selectExpr(
        "id AS provider_id", "id % 2 + int(id % 500 = 0) * 2 AS x"
    )
    labelled_df = df.selectExpr("*", "x = 1 AS label")
    scores = values(
        classifiers.fit(
            RandomForestLearner(trees=20), labelled_df, ["x"], "label"
        ).score(labelled_df),
        "score",
    )
    assert scores[500] < 0.5 < scores[1]


def test_model_trained_with_max_rows_scores_every_row(points):
    scored_pdf = (
        classifiers.fit(
            RandomForestLearner(trees=10, max_rows=100), points, ["x"], "label"
        )
        .score(points)
        .toPandas()
    )
    assert (
        len(scored_pdf) == 200
        and reference_roc_auc(scored_pdf.score, scored_pdf.label) > 0.85
    )


def test_out_of_fold_scores_have_no_label_leakage(points):
    def score_first_fold(df):
        return values(
            classifiers.compute_out_of_fold_scores(
                [RandomForestLearner(trees=10)], df, ["x"], "label"
            ).where("fold = 0"),
            "score",
        )

    flipped_df = points.selectExpr(
        "provider_id", "x", "fold", "label <> (fold = 0) AS label"
    )
    assert score_first_fold(points) == score_first_fold(flipped_df)


@pytest.mark.parametrize(
    "learner",
    [GradientBoostingLearner(trees=2, depth=2), RandomForestLearner(trees=4, depth=2)],
    ids=lambda learner: learner.name,
)
def test_all_folds_are_trained_in_one_pass_over_multiple_shards(points, learner):
    grow_calls = []

    class SpyLearner(type(learner)):
        def grow(self, shards, positive_weights, *args):
            grow_calls.append((shards.getNumPartitions(), len(positive_weights)))
            return learner.grow(shards, positive_weights, *args)

    out_of_fold_df = classifiers.compute_out_of_fold_scores(
        [SpyLearner()], points, ["x"], "label"
    ).where("fold = 1")
    standalone_df = classifiers.fit(
        learner, points.where("fold = 0"), ["x"], "label"
    ).score(points.where("fold = 1"))
    assert grow_calls == [(2, 2)] and values(out_of_fold_df, "score") == values(
        standalone_df, "score"
    )


def test_boosting_matches_reference_implementation(spark):
    rng = np.random.default_rng(3)
    matrix = rng.integers(12, size=(400, 2))
    labels = matrix.sum(axis=1) + rng.normal(0, 3, 400) > 15
    sign = 2.0 * labels - 1
    weight = np.where(labels, (~labels).sum() / labels.sum(), 1)
    margin = np.zeros(400)

    def fit_predict_tree(targets, mask, depth):
        def predict_leaf(leaf_mask):
            return leaf_mask * np.average(targets[leaf_mask], weights=weight[leaf_mask])

        left_masks = [
            mask & (column <= threshold)
            for column in matrix.T
            for threshold in range(12)
        ]
        left_masks = [
            left for left in left_masks if 10 <= left.sum() <= mask.sum() - 10
        ]
        if not depth or not left_masks:
            return predict_leaf(mask)
        left = min(
            left_masks,
            key=lambda left: weight
            @ (mask * targets - predict_leaf(left) - predict_leaf(mask & ~left)) ** 2,
        )
        return fit_predict_tree(targets, left, depth - 1) + fit_predict_tree(
            targets, mask & ~left, depth - 1
        )

    for iteration in range(6):
        targets = 4 * sign / (1 + np.exp(2 * sign * margin)) if iteration else sign
        margin += fit_predict_tree(targets, np.ones(400, bool), 3) * (
            0.1 if iteration else 1
        )
    df = make_dataframe(
        spark, provider_id=range(400), x=matrix[:, 0], y=matrix[:, 1], label=labels
    )
    scores = values(
        classifiers.fit(
            GradientBoostingLearner(trees=6, depth=3), df, ["x", "y"], "label"
        ).score(df),
        "score",
    )
    assert [scores[provider_id] for provider_id in range(400)] == pytest.approx(
        1 / (1 + np.exp(-2 * margin)), abs=1e-7
    )


def test_classifier_saved_in_mllib_format_loads_and_scores(spark, points, tmp_path):
    vectors_df = points.withColumns(
        {
            "_inputs": array_to_vector(F.expr("array(float(x))")),
            "label": F.expr("int(label)"),
        }
    )
    model = RandomForestClassifier(featuresCol="_inputs", numTrees=2, maxDepth=2).fit(
        vectors_df
    )
    PipelineModel([model]).save(f"{tmp_path}/ensemble")
    (tmp_path / "classifier.json").write_text('{"inputs": ["x"], "only_class": null}')
    expected = {
        row.provider_id: row.probability[1]
        for row in model.transform(vectors_df).collect()
    }
    assert (
        values(classifiers.Classifier.load(spark, str(tmp_path)).score(points), "score")
        == expected
    )


def reference_isolation_scores(matrix, num_trees=200):
    """Compute anomaly scores with an independently sampled isolation forest, routing all rows through each tree as it is built."""
    rng = np.random.default_rng(0)
    depths = np.zeros(len(matrix))

    def split_node(sample, row_indices, depth):
        non_constant_columns = np.flatnonzero(sample.max(axis=0) > sample.min(axis=0))
        if depth == 8 or not len(non_constant_columns):
            depths[row_indices] += depth + isolation.expected_depth(len(sample))
            return
        column = rng.choice(non_constant_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        for compare in (np.less_equal, np.greater):
            split_node(
                sample[compare(sample[:, column], threshold)],
                row_indices[compare(matrix[row_indices, column], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        split_node(rng.choice(matrix, 256, replace=False), np.arange(len(matrix)), 0)
    return 2 ** (
        -depths / num_trees / (2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)
    )


@pytest.mark.parametrize(
    "column", [[7], [1, 2], [3] * 9], ids=["one row", "two rows", "equal rows"]
)
def test_isolation_scores_are_neutral_for_too_few_or_identical_rows(spark, column):
    df = make_dataframe(spark, provider_id=range(len(column)), x=column)
    scored_df = isolation.grow(
        isolation.IsolationForestParams(trees=5), df, ["x"]
    ).score(df)
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.5] * len(column)
    )
