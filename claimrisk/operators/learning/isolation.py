"""Isolation forest (Liu, Ting and Zhou 2008), which MLlib does not provide.

Spark samples the rows for each tree and fits the trees in parallel. Model size depends only on the hyperparameters
(about 1 MB by default), so the model is shipped in the scoring UDF's closure. The UDF evaluates one tree at a time,
vectorized over each Arrow batch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.domain import SEED
from claimrisk.functions.sql import assign, named_columns
from claimrisk.operators.learning.inputs import input_array_expr
from claimrisk.operators.ordering import with_position
from claimrisk.runtime import files
from claimrisk.runtime.scratch import materialize
from claimrisk.schemas import to_ddl

EULER_GAMMA = 0.5772156649

# Each tree is a complete binary tree in heap layout: the children of node i are 2i + 1 and 2i + 2. Unsplit nodes have
# an infinite threshold and route all rows left, so every traversal ends at the last level, which stores path lengths.
_TREE_SCHEMA = {
    "tree": "int",
    "feature": "array<int>",
    "threshold": "array<double>",
    "length": "array<double>",
}


def expected_depth(num_samples: int) -> float:
    """Return the average path length needed to isolate one of ``num_samples`` points with random splits."""
    if num_samples <= 2:
        return float(max(num_samples - 1, 0))
    return (
        2 * (math.log(num_samples - 1) + EULER_GAMMA)
        - 2 * (num_samples - 1) / num_samples
    )


@dataclass(frozen=True)
class IsolationForestParams:
    """Isolation forest hyperparameters."""

    trees: int = 200
    max_sample: int = 256
    seed: int = SEED


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest: its feature columns, the sample size per tree, and one row per tree."""

    inputs: tuple[str, ...]
    sample_size: int
    trees: DataFrame

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add an anomaly score in (0, 1]. Rows with short path lengths score high; inliers score 0.5 or less."""
        if self.sample_size < 2:
            return assign(df, **{output_col: "0.5D"})
        table = self.trees.toArrow().sort_by("tree")
        features, thresholds, path_lengths = (
            np.array(table[name].to_pylist()) for name in table.column_names[1:]
        )
        max_depth = _max_tree_depth(self.sample_size)
        num_internal_nodes = features.shape[1]
        num_features = len(self.inputs)
        expected_total_length = len(table) * expected_depth(self.sample_size)

        @F.arrow_udf("double")
        def isolation_score(batch: pa.Array) -> pa.Array:
            values = batch.flatten().to_numpy(zero_copy_only=False)
            row_offsets = np.arange(len(batch)) * num_features
            total_length = np.zeros(len(batch))
            for feature, threshold, path_length in zip(
                features, thresholds, path_lengths
            ):
                node = np.zeros(len(batch), dtype=np.intp)
                for _ in range(max_depth):
                    node = (
                        2 * node
                        + 1
                        + (values[row_offsets + feature[node]] > threshold[node])
                    )
                total_length += path_length[node - num_internal_nodes]
            return pa.array(np.exp2(-total_length / expected_total_length))

        return df.withColumn(
            output_col, isolation_score(F.expr(input_array_expr(self.inputs)))
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.trees.write.parquet(f"{path}/trees")
        metadata = {"inputs": self.inputs, "sample_size": self.sample_size}
        files.create_json(self.trees.sparkSession, f"{path}/forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IsolationForest:
        """Load a model written by ``save``."""
        metadata = files.read_json(spark, f"{path}/forest.json")
        trees_df = spark.read.schema(to_ddl(_TREE_SCHEMA)).parquet(f"{path}/trees")
        return cls(tuple(metadata["inputs"]), metadata["sample_size"], trees_df)


def grow(
    params: IsolationForestParams,
    df: DataFrame,
    feature_cols: Sequence[str],
    key_col: str = "provider_id",
) -> IsolationForest:
    """Fit each tree on its own sample, drawn without replacement from all of ``df``, which should be materialized."""
    spark = df.sparkSession
    row_count = df.count()
    sample_size = min(params.max_sample, row_count)
    max_depth = _max_tree_depth(sample_size)
    seed = params.seed
    expected_depths = [expected_depth(count) for count in range(sample_size + 1)]

    def fit_tree(sample: pa.Table) -> pa.Table:
        points = (
            sample.sort_by("position")["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sample), -1)
        )
        rng = np.random.default_rng([seed, sample["tree"][0].as_py()])
        feature = np.zeros(2**max_depth - 1, dtype=np.int32)
        threshold = np.full(2**max_depth - 1, np.inf)
        path_length = np.zeros(2**max_depth)
        stack = [(0, 0, points.astype(float))]
        while stack:
            node, depth, node_points = stack.pop()
            candidate_features = (
                np.flatnonzero(np.ptp(node_points, axis=0))
                if len(node_points) > 1 and depth < max_depth
                else ()
            )
            if len(candidate_features) == 0:
                path_length[((node + 1) << (max_depth - depth)) - 2**max_depth] = (
                    depth + expected_depths[len(node_points)]
                )
                continue
            feature[node] = candidate_features[rng.integers(len(candidate_features))]
            values = node_points[:, feature[node]]
            threshold[node] = rng.uniform(values.min(), values.max())
            right_mask = values > threshold[node]
            stack += [
                (2 * node + 1, depth + 1, node_points[~right_mask]),
                (2 * node + 2, depth + 1, node_points[right_mask]),
            ]
        return pa.table(
            [sample["tree"][:1], [feature], [threshold], [path_length]],
            names=list(_TREE_SCHEMA),
        )

    rng = np.random.default_rng(seed)
    positions = np.concatenate(
        [rng.choice(row_count, sample_size, replace=False) for _ in range(params.trees)]
    )
    tree_ids = np.repeat(np.arange(params.trees, dtype=np.int32), sample_size)
    positions_df = spark.createDataFrame(
        pa.table({"tree": tree_ids, "position": positions})
    )
    # Safe to broadcast: the row count is the number of trees times the sample size, regardless of input size.
    sampled_keys_df = with_position(df.select(key_col), [key_col]).join(
        F.broadcast(positions_df), "position"
    )
    samples_df = df.join(F.broadcast(sampled_keys_df), key_col).select(
        "tree", "position", *named_columns(point=input_array_expr(feature_cols))
    )
    trees_df = samples_df.groupBy("tree").applyInArrow(fit_tree, to_ddl(_TREE_SCHEMA))
    return IsolationForest(tuple(feature_cols), sample_size, materialize(trees_df))


def _max_tree_depth(sample_size: int) -> int:
    return math.ceil(math.log2(max(sample_size, 2)))
