"""Utilities for preparing a feature table for model training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimrisk.domain import SEED
from claimrisk.functions.sql import assign, double, identifier
from claimrisk.operators.ordering import with_shuffled_position

# Training scans the data once per level of each tree. If there are more labelled rows than a learner's ``max_rows``,
# it trains on a random sample of about that size. Scoring always covers all rows.
MAX_TRAINING_ROWS = 10_000_000


def input_array_expr(feature_cols: Sequence[str]) -> str:
    """Return a SQL expression that assembles the features into a single-precision array.

    Single precision is enough for trees, and dropping the low-order bits prevents Spark's nondeterministic summation
    order in a mean or standard deviation from changing a split.
    """
    return (
        "array("
        + ", ".join(f"float({identifier(name)})" for name in feature_cols)
        + ")"
    )


def standardize(features_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Replace each feature with its z-score, using the population standard deviation. Constant features become 0.

    ``features_df`` is scanned twice, so pass a materialized DataFrame.
    """
    value_exprs = [f"double({identifier(name)})" for name in feature_cols]
    stats_df = features_df.selectExpr(
        *(
            f"array(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in value_exprs
        )
    )
    z_score_exprs = {
        name: f"({value_expr} - {double(mean)}) / {double(stddev)}" if stddev else "0D"
        for name, value_expr, (mean, stddev) in zip(
            feature_cols, value_exprs, stats_df.first(), strict=True
        )
    }
    return assign(features_df, **z_score_exprs)


@dataclass(frozen=True)
class ClassBalance:
    """Class counts for a boolean ``label`` column, with sample weights that balance the two classes."""

    label: str
    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str) -> ClassBalance:
        """Count the positive and negative rows in ``df``."""
        return cls.of_each(df, label_col, ["true"])[0]

    @classmethod
    def of_each(
        cls, df: DataFrame, label_col: str, conditions: Sequence[str]
    ) -> list[ClassBalance]:
        """Count the positive and negative rows matching each of the ``conditions``, in a single pass."""
        count_exprs = (
            f"array(count_if(({cond}) AND {label_col}), count_if(({cond}) AND NOT {label_col}))"
            for cond in conditions
        )
        return [
            cls(label_col, *counts) for counts in df.selectExpr(*count_exprs).first()
        ]

    @property
    def positive_weight(self) -> float:
        """The positive class weight that balances the classes: the ratio of negatives to positives."""
        return self.negatives / max(self.positives, 1)

    def raise_positives(self) -> str:
        """Return a weight expression that keeps negatives at 1 and scales positives to the same total weight."""
        return f"if({self.label}, {double(self.positive_weight)}, 1D)"

    def equal_halves(self) -> str:
        """Return a weight expression that gives each class a total weight of half the row count."""
        class_total = (self.positives + self.negatives) / 2
        return f"if({self.label}, {double(class_total / max(self.positives, 1))}, {double(class_total / max(self.negatives, 1))})"


def with_folds(
    df: DataFrame,
    label_col: str,
    num_folds: int = 5,
    seed: int = SEED,
    key_col: str = "provider_id",
) -> DataFrame:
    """Add a zero-based, stratified random ``fold``. Within each class, fold sizes differ by at most one."""
    shuffled_df = with_shuffled_position(df, key_col, seed, "fold", within=[label_col])
    return assign(shuffled_df, fold=f"int(position % {num_folds})").drop("position")
