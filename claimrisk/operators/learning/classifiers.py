"""Training, scoring and persistence of class-weighted tree ensembles."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.draws import RandomSampler
from claimrisk.functions.sql import assign, double, named_columns, quoted
from claimrisk.operators.joins import union_by_name
from claimrisk.operators.learning.bagging import RandomForestLearner
from claimrisk.operators.learning.boosting import GradientBoostingLearner
from claimrisk.operators.learning.inputs import ClassBalance, input_array_expr
from claimrisk.operators.learning.trees import (
    Tree,
    to_column_major,
    bin_values,
    find_bin_edges,
    build_shards,
    to_binned_trees,
)
from claimrisk.runtime import files
from claimrisk.runtime.scratch import TemporaryTables, materialize
from claimrisk.runtime.sessions import round_to_full_waves, run_concurrently
from claimrisk.runtime.shipping import ship_library

log = logging.getLogger(__name__)

DECISION_THRESHOLD = 0.5

Learner = GradientBoostingLearner | RandomForestLearner


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees whose values sum to half the log odds if ``adds_log_odds``, and otherwise average to the probability."""

    trees: Sequence[Tree]
    adds_log_odds: bool

    def score(
        self, df: DataFrame, feature_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the probability of the positive class."""
        ship_library(df.sparkSession)
        (trees, bin_edges), adds_log_odds = (
            to_binned_trees(self.trees, len(feature_cols)),
            self.adds_log_odds,
        )

        @F.arrow_udf("double")
        def probability(batch: pa.Array) -> pa.Array:
            binned_features = bin_values(to_column_major(batch), bin_edges)
            row_indices = np.arange(len(batch))
            total = sum(
                tree.value.take(tree.leaves(binned_features, row_indices))
                for tree in trees
            )
            return pa.array(
                1 / (1 + np.exp(-2 * total)) if adds_log_odds else total / len(trees)
            )

        # Spark would inline a deterministic UDF into each filter on its result and traverse the trees again there.
        return df.withColumn(
            output_col,
            probability.asNondeterministic()(F.expr(input_array_expr(feature_cols))),
        )

    def importances(self, num_features: int) -> list[float]:
        """Return each feature's share of the total split gain."""
        gains = sum(
            np.bincount(tree.feature, tree.gain, num_features) for tree in self.trees
        )
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, spark: SparkSession, path: str) -> dict[str, object]:
        """Write one row per tree and return the metadata that ``load`` needs."""
        table = pa.Table.from_pylist(
            [
                {"tree": tree_idx, **vars(tree)}
                for tree_idx, tree in enumerate(self.trees)
            ]
        )
        spark.createDataFrame(table).write.parquet(path)
        return {"trees": len(self.trees), "adds_log_odds": self.adds_log_odds}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, trees: int, adds_log_odds: bool
    ) -> TreeEnsemble:
        """Load an ensemble written by ``save``. Raises ``FileNotFoundError`` if a tree is missing."""
        table = spark.read.parquet(path).toArrow().sort_by("tree")
        if len(table) != trees:
            raise FileNotFoundError(
                f"the model in {path} is incomplete: {len(table)} of {trees} trees"
            )
        node_arrays = (
            column.to_numpy()
            for column in table.drop_columns(["tree", "depth"]).columns
        )
        return cls(
            list(map(Tree, table["depth"].to_pylist(), *node_arrays)), adds_log_odds
        )


@dataclass(frozen=True)
class _MllibEnsemble:
    """Adapter that provides the ``TreeEnsemble`` interface for a classifier saved in MLlib format."""

    model: PipelineModel

    def score(
        self, df: DataFrame, feature_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        scored = self.model.transform(
            df.withColumn(
                "_inputs", array_to_vector(F.expr(input_array_expr(feature_cols)))
            )
        )
        return scored.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
        )

    def importances(self, num_features: int) -> list[float]:
        return self.model.stages[0].featureImportances.toArray().tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.save(path)


@dataclass(frozen=True)
class Classifier:
    """A fitted ensemble and its feature columns. If fitted on a single class, it has no trees and predicts that class."""

    inputs: tuple[str, ...]
    ensemble: TreeEnsemble | _MllibEnsemble | None
    only_class: float = 0.0

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability of the positive class."""
        if self.ensemble is None:
            return assign(df, **{output_col: double(self.only_class)})
        return self.ensemble.score(df, self.inputs, output_col)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain."""
        if self.ensemble is None:
            return dict.fromkeys(self.inputs, 0.0)
        return dict(
            zip(self.inputs, self.ensemble.importances(len(self.inputs)), strict=True)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""
        metadata = {"inputs": self.inputs, "only_class": self.only_class}
        if self.ensemble is not None:
            metadata |= {
                "only_class": None,
                "ensemble": self.ensemble.save(spark, f"{path}/ensemble"),
            }
        files.create_json(spark, f"{path}/classifier.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a classifier written by ``save``."""
        metadata = files.read_json(spark, f"{path}/classifier.json")
        if metadata["only_class"] is not None:
            return cls(tuple(metadata["inputs"]), None, metadata["only_class"])
        if metadata.get("ensemble") is None:
            return cls(
                tuple(metadata["inputs"]),
                _MllibEnsemble(PipelineModel.load(f"{path}/ensemble")),
            )
        return cls(
            tuple(metadata["inputs"]),
            TreeEnsemble.load(spark, f"{path}/ensemble", **metadata["ensemble"]),
        )


def fit(
    learner: Learner,
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    key: str = "provider_id",
) -> Classifier:
    """Train a classifier on the materialized ``df``. The result does not depend on row order or partitioning."""
    (model,) = _fit_per_condition(
        learner,
        _prepare_training_data(learner, df, feature_cols, label, key),
        feature_cols,
        ["true"],
    )
    return model


def evaluate_folds(
    learners: Sequence[Learner],
    folded: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    evaluate: Callable[[Classifier, int], DataFrame],
    key: str = "provider_id",
) -> DataFrame:
    """Call ``evaluate`` on each fold with each learner fitted on the other folds, and union the results.

    A ``model`` column is prepended to the output. ``folded`` is a materialized table with a ``fold`` column. A
    learner's folds share one training table and all their Spark jobs, and the learners run concurrently.
    """
    return _fit_folds(learners, folded, feature_cols, label, evaluate, key)[0]


def compute_out_of_fold_scores(
    learners: Sequence[Learner],
    folded: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    key: str = "provider_id",
) -> DataFrame:
    """Return ``(model, key, label, fold, score)`` for every row of ``folded`` and learner, using ``evaluate_folds``."""
    return evaluate_folds(
        learners,
        folded,
        feature_cols,
        label,
        partial(_score_fold, folded, key, label),
        key,
    )


def cross_validate_and_fit(
    learners: Sequence[Learner],
    folded: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    key: str = "provider_id",
) -> tuple[DataFrame, list[Classifier]]:
    """Return the out-of-fold scores and each learner's fit on all rows, trained in the same jobs as its folds."""
    return _fit_folds(
        learners,
        folded,
        feature_cols,
        label,
        partial(_score_fold, folded, key, label),
        key,
        "true",
    )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a ``predicted`` column that is true when ``score`` exceeds the decision threshold."""
    return assign(scored, predicted=f"score > {double(DECISION_THRESHOLD)}")


def _score_fold(
    folded: DataFrame, key: str, label: str, model: Classifier, fold: int
) -> DataFrame:
    return model.score(folded.where(f"fold = {fold}")).select(
        key, label, "fold", "score"
    )


def _fit_folds(
    learners: Sequence[Learner],
    folded: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    evaluate: Callable[[Classifier, int], DataFrame],
    key: str,
    *extra_conditions: str,
) -> tuple[DataFrame, list[Classifier]]:
    """Return the ``evaluate_folds`` result, plus a classifier for each learner and row filter in ``extra_conditions``."""
    spark = folded.sparkSession
    folds = range(folded.selectExpr("coalesce(max(fold), 0)").first()[0] + 1)

    def evaluate_fold(learner: Learner, fold: int, model: Classifier) -> DataFrame:
        return materialize(
            evaluate(model, fold).select(
                *named_columns(model=quoted(learner.name)), "*"
            )
        )

    def fit_and_evaluate(learner: Learner) -> tuple[DataFrame, list[Classifier]]:
        training_df = _prepare_training_data(
            learner, folded, feature_cols, label, key, "fold"
        )
        models = _fit_per_condition(
            learner,
            training_df,
            feature_cols,
            [*(f"fold <> {fold}" for fold in folds), *extra_conditions],
        )
        fold_results = run_concurrently(
            spark,
            *(
                partial(evaluate_fold, learner, *fold_and_model)
                for fold_and_model in zip(folds, models)
            ),
        )
        return union_by_name(fold_results), models[len(folds) :]

    results = run_concurrently(
        spark, *(partial(fit_and_evaluate, learner) for learner in learners)
    )
    return union_by_name([df for df, _ in results]), [
        model for _, models in results for model in models
    ]


def _prepare_training_data(
    learner: Learner,
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    key: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Sample the labelled rows for training. Bootstrapping is positional, so they are partitioned and sorted by key."""
    labelled = df.where(f"{label} IS NOT NULL")
    sampler = RandomSampler(learner.seed, key)
    num_rows = labelled.count()
    sampled = labelled.where(
        sampler.chance("training", learner.max_rows / max(num_rows, 1))
    )
    num_shards = learner.partitions(min(num_rows, learner.max_rows))
    if not learner.draws_by_shard:
        num_shards = round_to_full_waves(df.sparkSession, num_shards)
    partitioned = sampled.repartition(num_shards, key).sortWithinPartitions(key)
    return partitioned.select(
        *named_columns(
            _inputs=input_array_expr(feature_cols),
            _positive=label,
            _lot=sampler.uniform("cuts"),
        ),
        *passthrough_cols,
    )


def _fit_per_condition(
    learner: Learner,
    df: DataFrame,
    feature_cols: Sequence[str],
    conditions: Sequence[str],
) -> list[Classifier]:
    """Fit one classifier per condition, on the training rows of ``df`` that satisfy it."""
    ship_library(df.sparkSession)
    with TemporaryTables(df.sparkSession) as temp_tables:
        training_df, models, two_class_counts = temp_tables.checkpoint(df), {}, {}
        for condition, counts in zip(
            conditions,
            ClassBalance.of_each(training_df, "_positive", conditions),
            strict=True,
        ):
            log.info(
                "fitting %s on %d positives and %d negatives",
                learner.name,
                counts.positives,
                counts.negatives,
            )
            models[condition] = Classifier(
                tuple(feature_cols), None, float(counts.positives > 0)
            )
            if counts.positives and counts.negatives:
                two_class_counts[condition] = counts
        if two_class_counts:
            training_df = assign(
                training_df,
                _in_fit=f"array({', '.join(f'({condition}) IS TRUE' for condition in two_class_counts)})",
            )
            bin_edges = find_bin_edges(
                training_df, list(two_class_counts.values()), len(feature_cols)
            )
            positive_weights = [
                counts.positive_weight for counts in two_class_counts.values()
            ]
            trees_per_fit = learner.grow(
                build_shards(training_df, bin_edges),
                positive_weights,
                len(feature_cols),
                temp_tables,
            )
            for condition, fit_bin_edges, trees in zip(
                two_class_counts, bin_edges, trees_per_fit, strict=True
            ):
                ensemble = TreeEnsemble(
                    [tree.on_values(fit_bin_edges) for tree in trees],
                    learner.adds_log_odds,
                )
                models[condition] = Classifier(tuple(feature_cols), ensemble)
        return list(models.values())
