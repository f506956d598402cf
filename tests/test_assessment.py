"""Tests for training the final detectors together with the cross-validation models."""

import pytest

from claimrisk.operators.features import MODEL_INPUTS
from claimrisk.operators.learning import classifiers
from claimrisk.operators.learning.classifiers import (
    GradientBoostingLearner,
    RandomForestLearner,
)
from claimrisk.operators.learning.detectors import (
    LABEL_COLUMN,
    Assessment,
    ModelSettings,
)
from claimrisk.operators.learning.isolation import IsolationForestParams
from claimrisk.plans.features import provider_features
from claimrisk.runtime.scratch import materialize
from tests.support import values


@pytest.mark.overlapped
def test_final_models_train_with_fold_models_and_match_standalone_fits(
    spark, sample_dir
):
    gbt = GradientBoostingLearner(trees=2, depth=3)
    forest = RandomForestLearner(trees=4, depth=3)
    models_per_call = []

    class SpyLearner(GradientBoostingLearner):
        def grow(self, shards, positive_weights, *args):
            models_per_call.append(len(positive_weights))
            return gbt.grow(shards, positive_weights, *args)

    features_df = materialize(provider_features(spark, sample_dir))
    scored_df = Assessment.of(
        features_df,
        ModelSettings(SpyLearner(), forest, IsolationForestParams(trees=2), folds=2),
    ).scored
    assert models_per_call == [3]
    for learner in (gbt, forest):
        standalone_df = classifiers.fit(
            learner, features_df, MODEL_INPUTS, LABEL_COLUMN
        ).score(features_df)
        assert values(scored_df, f"{learner.name}_score") == values(
            standalone_df, "score"
        )
