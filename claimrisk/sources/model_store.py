"""Save and load fitted detectors with the artifacts needed to score new providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators.learning.classifiers import Classifier
from claimrisk.operators.learning.detectors import AnomalyDetector, Detectors
from claimrisk.operators.learning.isolation import IsolationForest
from claimrisk.runtime.sessions import run_concurrently
from claimrisk.sources.versions import Version, VersionedFolder


def save_detectors(
    detectors: Detectors, category_codes: DataFrame, folder: str
) -> Version:
    """Publish the three models with their feature order, the category codes and the anomaly score scaling."""
    spark = category_codes.sparkSession
    store = VersionedFolder(spark, folder)
    draft = store.draft()
    run_concurrently(
        spark,
        lambda: detectors.boosted.save(spark, draft.path("boosted")),
        lambda: detectors.forest.save(spark, draft.path("forest")),
        lambda: detectors.anomaly.forest.save(draft.path("isolation")),
        lambda: category_codes.write.parquet(draft.path("category_codes")),
    )
    anomaly = detectors.anomaly
    row_counts = _count_part_rows(anomaly.forest, category_codes)
    return store.commit(
        draft,
        anomaly_cutoff=anomaly.cutoff,
        anomaly_range=anomaly.score_range,
        table_sizes=row_counts,
    )


def load_detectors(spark: SparkSession, folder: str) -> tuple[Detectors, DataFrame]:
    """Load the latest detectors and their category codes from ``folder``. Raises if any artifact is missing."""
    version = VersionedFolder(spark, folder).current()
    boosted, forest, isolation_forest = run_concurrently(
        spark,
        lambda: Classifier.load(spark, version.path("boosted")),
        lambda: Classifier.load(spark, version.path("forest")),
        lambda: IsolationForest.load(spark, version.path("isolation")),
    )
    category_codes = spark.read.parquet(version.path("category_codes"))
    if (
        row_counts := _count_part_rows(isolation_forest, category_codes)
    ) != version.details["table_sizes"]:
        raise FileNotFoundError(
            f"the models in {folder} are incomplete: {row_counts} of {version.details['table_sizes']}"
        )
    anomaly = AnomalyDetector(
        isolation_forest,
        version.details["anomaly_cutoff"],
        tuple(version.details["anomaly_range"]),
    )
    return Detectors(boosted, forest, anomaly), category_codes


def _count_part_rows(
    isolation_forest: IsolationForest, category_codes: DataFrame
) -> dict[str, int]:
    """Count the rows of the artifacts that would load without error even if some of their files were missing."""
    return {
        "isolation_trees": isolation_forest.trees.count(),
        "category_codes": category_codes.count(),
    }
