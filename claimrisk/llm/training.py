"""Labelled training examples for the text classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.batches import sanitized_text
from claimrisk.operators.joins import union_by_name
from claimrisk.operators.ordering import latest
from claimrisk.runtime.scratch import TemporaryTables


@dataclass(frozen=True)
class TrainingExamples:
    """A materialized sample of ``(doc_id, label, text)`` rows, with the sizes of classes 0 and 1 before sampling."""

    rows: DataFrame
    class_sizes: tuple[int, int]

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int,
        tables: TemporaryTables,
    ) -> TrainingExamples:
        """Sample at most ``max_per_class`` ids per class from ``(doc_id, label)`` by hash, with their full texts.

        Null ids, labels other than 0 and 1, and labels without a matching document are ignored. Duplicate ids are
        deduplicated, keeping the maximum label and text.
        """
        valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        deduped_labels = valid_labels.groupBy("doc_id").agg(
            F.max("label").cast("int").alias("label")
        )
        matched_labels = tables.store(
            deduped_labels.join(docs.select("doc_id").distinct(), "doc_id")
        )
        class_sizes = dict(matched_labels.groupBy("label").count().collect())
        sampled = union_by_name(
            [
                matched_labels.where(f"label = {label}")
                .orderBy(F.xxhash64("doc_id"))
                .limit(max_per_class)
                for label in (0, 1)
            ]
        )
        texts = docs.select("doc_id", sanitized_text(docs).alias("text")).join(
            F.broadcast(sampled), "doc_id"
        )
        return cls(
            tables.store(latest(texts, ["doc_id"], "text")),
            (class_sizes.get(0, 0), class_sizes.get(1, 0)),
        )

    def share_of_ones(self, default: float) -> float:
        """Return the fraction of all labelled documents with label 1, or ``default`` if there are no labelled documents."""
        return (
            self.class_sizes[1] / sum(self.class_sizes)
            if any(self.class_sizes)
            else default
        )


def sample_weights(labels: np.ndarray, class_sizes: tuple[int, int]) -> np.ndarray:
    """Return sample weights that restore the original class proportions, normalized to a mean of 1."""
    weights = (np.array(class_sizes) / np.bincount(labels, minlength=2))[labels]
    return weights / weights.mean()


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))
