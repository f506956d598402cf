"""Tests for computing class counts for several training sets at once."""

from claimrisk.operators.learning.inputs import ClassBalance
from tests.support import make_dataframe


def test_counts_classes_for_every_training_set_in_one_pass(spark):
    df = make_dataframe(
        spark, label=[True, False, False, True, None, False], fold=[0, 0, 1, 1, 1, None]
    )
    balances = ClassBalance.of_each(
        df, "label", ["fold <> 0", "fold = 0 OR fold IS NULL", "true", "false"]
    )
    assert [(balance.positives, balance.negatives) for balance in balances] == [
        (1, 1),
        (1, 2),
        (2, 3),
        (0, 0),
    ]
