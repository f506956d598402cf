"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the output of the previous one. All stages but the last preserve their input columns, regardless
of column names. Empty input produces empty output; other edge cases are documented per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.llm.batches import with_small_batches
from claimrisk.llm.decontamination import drop_contaminated
from claimrisk.llm.quality import fit_quality_model
from claimrisk.llm.queries import packing_manifest
from claimrisk.llm.secret_scan import redact_secrets
from claimrisk.llm.similarity_join import drop_near_duplicates
from claimrisk.llm.tables import read_table, read_training_labels
from claimrisk.runtime.scratch import TemporaryTables, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier.

    Null and empty texts are scored as average text, and very long texts are scored without truncation. Duplicate rows
    are either all kept or all dropped.
    """
    training_docs = with_small_batches(read_table(spark, sf_dir, "documents"))
    return fit_quality_model(
        training_docs, read_training_labels(spark, sf_dir, "quality")
    ).keep_good(with_small_batches(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicate documents, keeping a single row with the smallest id in each cluster.

    Rows with a null id or a null or blank text are not clustered. Very long texts are compared without truncation.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts never match, and very long texts are searched without truncation. Duplicate rows are either
    all kept or all dropped.
    """
    return drop_contaminated(
        with_small_batches(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` to match.

    Null and empty texts are unchanged, very long texts are scanned without truncation, and duplicate rows are kept.
    """
    return redact_secrets(with_small_batches(docs), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence.

    A null or empty text yields only its end token, a very long text spans multiple sequences, and duplicate rows are
    all packed.
    """
    return packing_manifest(with_small_batches(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each intermediate result is stored as Parquet until the next one has been written.
    """
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with TemporaryTables(spark) as temp_tables:
        docs = temp_tables.store(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            docs = temp_tables.replace(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), spark)
