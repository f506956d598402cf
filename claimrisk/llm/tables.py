"""Readers for the corpus tables in a data directory, and the train/holdout split of their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import named_columns

# Hold out 20% of the documents from training so that their labels can be used to evaluate accuracy.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``conversations``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return ``(doc_id, label)`` from ``label_col`` of the labels table, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .where(f"NOT {IS_HELD_OUT}")
        .select("doc_id", *named_columns(label=label_col))
    )
