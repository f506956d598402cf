"""Tests for the command-line interface."""

import pytest

from claimrisk import cli
from claimrisk.operators.risk import ProviderSearch


def test_result_is_printed_or_written_to_parquet(spark, tiny_dir, tmp_path, capsys):
    cli.main(["fraud_pattern_counts", tiny_dir])
    assert "upcoding" in capsys.readouterr().out
    cli.main(
        [
            "top_markup_providers",
            tiny_dir,
            "--limit",
            "3",
            "--result",
            f"{tmp_path}/top",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3
