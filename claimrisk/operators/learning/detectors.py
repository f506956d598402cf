"""Training, scoring and comparison of the three fraud detectors as one unit."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimrisk.domain import SEED
from claimrisk.functions.numbers import round_columns
from claimrisk.functions.sql import assign, double, named_columns, quoted, explode_rows
from claimrisk.operators import risk
from claimrisk.operators.features import MODEL_INPUTS
from claimrisk.operators.joins import union_by_name
from claimrisk.operators.learning import classifiers, evaluation
from claimrisk.operators.learning.classifiers import (
    GradientBoostingLearner,
    Classifier,
    RandomForestLearner,
)
from claimrisk.operators.learning.inputs import with_folds
from claimrisk.operators.learning.isolation import (
    IsolationForestParams,
    IsolationForest,
    grow,
)
from claimrisk.operators.ordering import compute_upper_cutoff
from claimrisk.runtime.scratch import materialize
from claimrisk.runtime.sessions import run_concurrently

LABEL_COLUMN = "is_fraud"


@dataclass(frozen=True)
class ModelSettings:
    """Training and evaluation settings. ``anomaly_share`` is the fraction of providers to flag as anomalous."""

    boosted: GradientBoostingLearner = GradientBoostingLearner()
    forest: RandomForestLearner = RandomForestLearner()
    isolation: IsolationForestParams = IsolationForestParams()
    anomaly_share: float = 0.10
    folds: int = 5
    fold_seed: int = SEED


DEFAULT_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class AnomalyDetector:
    """An isolation forest with the ``cutoff`` and anomaly score range computed from its training data."""

    forest: IsolationForest
    cutoff: float
    score_range: tuple[float, float]

    @classmethod
    def fit(
        cls, features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
    ) -> AnomalyDetector:
        """Fit the isolation forest on a materialized feature table. Labels are not used."""
        forest = grow(settings.isolation, features, MODEL_INPUTS)
        scores = materialize(forest.score(features).select("score"))
        cutoff = compute_upper_cutoff(scores, "score", settings.anomaly_share)
        min_score, max_score = risk.get_value_range(scores, "score")
        return cls(forest, cutoff, (min_score - cutoff, max_score - cutoff))

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``isolation_score``, ``anomaly_score`` (the isolation score minus the cutoff) and ``is_anomaly``."""
        anomaly_expr = f"isolation_score - {double(self.cutoff)}"
        return assign(
            self.forest.score(features, "isolation_score"),
            anomaly_score=anomaly_expr,
            is_anomaly=f"{anomaly_expr} > 0",
        )


@dataclass(frozen=True)
class Detectors:
    """Both classifiers and the anomaly detector, fitted on the same providers."""

    boosted: Classifier
    forest: Classifier
    anomaly: AnomalyDetector

    @classmethod
    def fit(
        cls, features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
    ) -> Detectors:
        """Fit all three detectors concurrently on a materialized feature table."""
        models = run_concurrently(
            features.sparkSession,
            lambda: classifiers.fit(
                settings.boosted, features, MODEL_INPUTS, LABEL_COLUMN
            ),
            lambda: classifiers.fit(
                settings.forest, features, MODEL_INPUTS, LABEL_COLUMN
            ),
            lambda: AnomalyDetector.fit(features, settings),
        )
        return cls(*models)

    @property
    def are_trained(self) -> bool:
        """Whether the training data contained at least one provider."""
        return self.anomaly.forest.sample_size > 0

    def score(self, features: DataFrame) -> DataFrame:
        """Add the three detector scores, the blended score and the risk level."""
        classified = self.forest.score(
            self.boosted.score(features, "boosted_score"), "forest_score"
        )
        return risk.blend_scores(
            self.anomaly.score(classified), self.anomaly.score_range
        )


@dataclass(frozen=True)
class Assessment:
    """Detectors fitted on all providers, the ``scored`` providers, and the classifiers' out-of-fold scores."""

    detectors: Detectors
    scored: DataFrame
    held_out: DataFrame

    @classmethod
    def of(
        cls, features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
    ) -> Assessment:
        """Train each final classifier in the same jobs as its folds, and fit the anomaly detector concurrently."""
        learners = [settings.boosted, settings.forest]
        (oof_scores, final_models), anomaly_detector = run_concurrently(
            features.sparkSession,
            lambda: classifiers.cross_validate_and_fit(
                learners,
                _materialize_folds(features, settings),
                MODEL_INPUTS,
                LABEL_COLUMN,
            ),
            lambda: AnomalyDetector.fit(features, settings),
        )
        detectors = Detectors(*final_models, anomaly_detector)
        return cls(detectors, materialize(detectors.score(features)), oof_scores)

    def scored_out_of_fold(self) -> DataFrame:
        """Return ``scored`` with the blend recomputed from out-of-fold classifier scores, to avoid label leakage."""
        return blend_out_of_fold_scores(
            self.scored, self.held_out, self.detectors.anomaly
        )

    def performance(self) -> DataFrame:
        """Return one row per detector with its ROC AUC, confusion matrix and whether it is the best classifier.

        The classifiers' AUCs are out-of-fold. The confusion matrices use the training rows, so they are optimistic.
        """
        threshold = double(classifiers.DECISION_THRESHOLD)
        predictions = explode_rows(
            {"model": "'boosted'", "predicted": f"boosted_score > {threshold}"},
            {"model": "'forest'", "predicted": f"forest_score > {threshold}"},
            {"model": "'isolation'", "predicted": "is_anomaly"},
        )
        # An unlabelled placeholder row affects no counts, but gives each detector a row even if there are no providers.
        placeholder_df = self.scored.sparkSession.range(1, numPartitions=1)
        predictions_df = union_by_name([self.scored, placeholder_df]).select(
            LABEL_COLUMN, predictions
        )
        confusion_counts = evaluation.confusion(
            predictions_df, "predicted", LABEL_COLUMN, ["model"]
        )
        supervised_auc = evaluation.fold_areas(self.held_out, LABEL_COLUMN).selectExpr(
            "model", "auc_mean AS auc", "auc_std"
        )
        unsupervised_auc = evaluation.roc_auc(
            self.scored, "anomaly_score", LABEL_COLUMN
        ).selectExpr("'isolation' AS model", "auc")
        metrics = union_by_name([supervised_auc.distinct(), unsupervised_auc]).join(
            confusion_counts, "model", "right"
        )
        precision, recall, f1 = evaluation.class_figures("tp", "fp", "fn").values()
        auc_rank = "row_number() OVER (PARTITION BY model = 'isolation' ORDER BY auc DESC, model)"
        return assign(
            metrics,
            fraud_precision=precision,
            fraud_recall=recall,
            fraud_f1=f1,
            accuracy=evaluation.accuracy(),
            is_best=f"model <> 'isolation' AND {auc_rank} = 1",
        )


def cross_validate(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the out-of-fold scores of both classifiers over the same stratified folds."""
    folded = _materialize_folds(features, settings)
    return classifiers.compute_out_of_fold_scores(
        [settings.boosted, settings.forest], folded, MODEL_INPUTS, LABEL_COLUMN
    )


def _materialize_folds(features: DataFrame, settings: ModelSettings) -> DataFrame:
    return materialize(
        with_folds(features, LABEL_COLUMN, settings.folds, settings.fold_seed)
    )


def blend_out_of_fold_scores(
    anomaly_scores: DataFrame, oof_scores: DataFrame, anomaly_detector: AnomalyDetector
) -> DataFrame:
    """Join both classifiers' out-of-fold scores to ``anomaly_scores``, then add the blended score and the risk level."""
    score_exprs = {
        f"{name}_score": f"max(if(model = '{name}', score, NULL))"
        for name in (GradientBoostingLearner.name, RandomForestLearner.name)
    }
    pivoted_scores = oof_scores.groupBy("provider_id").agg(
        *named_columns(**score_exprs)
    )
    return risk.blend_scores(
        anomaly_scores.drop(*score_exprs).join(pivoted_scores, "provider_id"),
        anomaly_detector.score_range,
    )


def score_out_of_sample(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``(model, provider_id, is_fraud, fold, score)`` for the three detectors and their blend, ``ensemble``.

    The classifier scores are out-of-fold, so no score comes from a model trained on the provider's label.
    """
    oof_scores, anomaly_detector = run_concurrently(
        features.sparkSession,
        lambda: cross_validate(features, settings),
        lambda: AnomalyDetector.fit(features, settings),
    )
    folds = oof_scores.where(f"model = '{RandomForestLearner.name}'").select(
        "provider_id", "fold"
    )
    blended = blend_out_of_fold_scores(
        anomaly_detector.score(features), oof_scores, anomaly_detector
    ).join(folds, "provider_id")
    model_names = (
        GradientBoostingLearner.name,
        RandomForestLearner.name,
        "isolation",
        "ensemble",
    )
    scores = explode_rows(
        *({"model": quoted(name), "score": f"{name}_score"} for name in model_names)
    )
    return blended.select("provider_id", LABEL_COLUMN, "fold", scores).select(
        *oof_scores.columns
    )


def format_performance(performance: DataFrame) -> dict[str, DataFrame]:
    """Format the detector comparison for output, with a full classification report for each detector."""
    return {
        "model_performance": assign(performance, **round_columns(4, "auc", "auc_std")),
        "classification": evaluation.classification_report(performance, ["model"]),
    }


def build_importance_table(
    spark: SparkSession, boosted: Classifier, forest: Classifier
) -> DataFrame:
    """Return each feature's importance in both classifiers, their mean, and its rank by mean and boosted importance."""
    importances = {
        "boosted_importance": boosted.importances(),
        "forest_importance": forest.importances(),
    }
    table = pd.DataFrame(importances).fillna(0.0).sort_index()
    table["avg_importance"] = table.mean(axis="columns")
    for prefix in ("avg", "boosted"):
        table[f"{prefix}_rank"] = (
            table[f"{prefix}_importance"]
            .rank(method="first", ascending=False)
            .astype("int32")
        )
    return spark.createDataFrame(
        pa.Table.from_pandas(table.reset_index(names="feature"))
    )


def format_importance(
    importance: DataFrame, top_n_avg: int = 15, top_n_boosted: int = 10
) -> dict[str, DataFrame]:
    """Format the ``build_importance_table`` result for output, with the top features by mean and boosted importance."""
    rounded = assign(
        importance,
        **round_columns(4, "boosted_importance", "forest_importance", "avg_importance"),
    )
    return {
        "feature_importance": rounded.orderBy("avg_rank"),
        "top_features": rounded.orderBy("avg_rank").limit(top_n_avg),
        "top_boosted_features": rounded.orderBy("boosted_rank").limit(top_n_boosted),
    }
