"""Histogram-based decision trees, grown level by level from histograms that Spark aggregates over training shards.

Each feature is discretized into at most ``NUM_BINS`` bins. Multiple *fits*, such as cross-validation folds, have their
own bin edges but share their shards and all Spark jobs. With up to eight fits, a row takes one byte per feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from claimrisk.operators.learning.inputs import ClassBalance

NUM_BINS = 32
# Approximate sample size for computing each feature's weighted quantile bin edges. Histograms still count all rows.
BINNING_SAMPLE_ROWS = 10_000
# Differences between means below this tolerance are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12
# Near the root, evaluating every split on entire columns is cheaper than looking up each row's split. This holds for at
# most _FULL_SCAN_LEVELS levels, and only while there are at least _ROWS_PER_SPLIT rows per split.
_FULL_SCAN_LEVELS = 6
_ROWS_PER_SPLIT = 1_000


@dataclass(frozen=True)
class Shard:
    """A partition of training rows: column-major ``ranks`` among the bin edges of all fits, and ``positive`` labels.

    ``in_fit`` holds a packed row bitmask per fit. ``ends`` holds the maximum rank, indexed by fit, feature and bin.
    """

    ranks: np.ndarray
    positive: np.ndarray
    in_fit: np.ndarray
    ends: np.ndarray

    def rows(self, fit_index: int) -> np.ndarray:
        """Return the indices of a fit's training rows."""
        return np.flatnonzero(np.unpackbits(self.in_fit[fit_index]).view(bool))

    def bins(self, fit_index: int) -> np.ndarray:
        """Return the bin indices of a fit's training rows, with shape (features, rows)."""
        row_indices = self.rows(fit_index)
        bin_widths = np.diff(self.ends[fit_index].astype(int), prepend=-1)
        rank_to_bin = (
            np.arange(NUM_BINS, dtype=np.uint8).repeat(widths) for widths in bin_widths
        )
        return np.array(
            [
                lookup.take(feature_ranks.take(row_indices))
                for lookup, feature_ranks in zip(rank_to_bin, self.ranks)
            ]
        )


@dataclass(frozen=True)
class Splits:
    """The best split for each splittable node in ``found``, with the ``rows`` count and ``means`` of both children."""

    found: np.ndarray
    column: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    means: np.ndarray

    @classmethod
    def of(
        cls,
        counts: np.ndarray,
        weights: np.ndarray,
        sums: np.ndarray,
        min_leaf_rows: int,
    ) -> Splits:
        """Find the splits that minimize weighted squared error, given histograms indexed by node, column and bin.

        For binary targets, this also minimizes Gini impurity. Ties are broken by the lowest column and bin index.
        """
        left_stats = np.cumsum([counts, weights, sums], axis=-1)
        child_stats = np.array([left_stats, left_stats[..., -1:] - left_stats]).reshape(
            2, 3, len(counts), -1
        )
        counts, weights, sums = child_stats.swapaxes(0, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            means = sums / weights
            mean_diff = np.abs(means[0] - means[1])
            is_valid = (counts.min(axis=0) >= min_leaf_rows) & (
                mean_diff > _ROUNDING_TOLERANCE
            )
            gains = np.where(
                is_valid,
                weights.prod(axis=0) / weights.sum(axis=0) * mean_diff * mean_diff,
                0,
            )
        split_nodes = np.flatnonzero(gains.any(axis=1))
        best = gains[split_nodes].argmax(axis=1)
        return cls(
            split_nodes,
            *divmod(best, NUM_BINS),
            gains[split_nodes, best],
            counts[:, split_nodes, best].T,
            means[:, split_nodes, best].T,
        )


@dataclass(frozen=True)
class Tree:
    """An array-based tree. Rows go to ``left``, or to ``left + 1`` if above ``cut``. Leaves point to themselves."""

    depth: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def root(cls, value: float = 0.0) -> Tree:
        """Create a tree with a single leaf."""
        return cls(
            0,
            np.zeros(1, np.int32),
            np.full(1, np.inf),
            np.zeros(1, np.int32),
            np.zeros(1),
            np.full(1, value),
        )

    def split(
        self, nodes: np.ndarray, features: np.ndarray, splits: Splits
    ) -> tuple[Tree, np.ndarray]:
        """Split the leaves ``nodes`` on ``features`` and return the new tree and each node's two child indices."""
        children = len(self.left) + np.arange(2 * len(nodes), dtype=np.int32)
        feature, gain = (
            np.append(existing, np.zeros_like(children))
            for existing in (self.feature, self.gain)
        )
        threshold = np.append(self.cut, np.full(len(children), np.inf))
        left = np.append(self.left, children)
        feature[nodes], threshold[nodes], left[nodes], gain[nodes] = (
            features,
            splits.cut,
            children[::2],
            splits.gain,
        )
        new_tree = Tree(
            self.depth + bool(len(nodes)),
            feature,
            threshold,
            left,
            gain,
            np.append(self.value, splits.means),
        )
        return new_tree, children.reshape(-1, 2)

    def leaves(self, columns: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the leaf index for each of ``row_indices``. ``columns`` holds the values, shaped (features, rows)."""
        threshold = self.cut
        if columns.dtype.kind == "u":
            threshold = np.minimum(threshold, np.iinfo(columns.dtype).max).astype(
                columns.dtype
            )
        scan_levels = min(
            self.depth,
            _FULL_SCAN_LEVELS,
            (len(row_indices) // _ROWS_PER_SPLIT).bit_length(),
        )
        start_nodes = self._reached(columns, threshold, 0, scan_levels)
        node = (
            start_nodes.take(row_indices).astype(np.intp)
            if start_nodes.ndim
            else np.zeros(len(row_indices), np.intp)
        )
        values = columns.ravel()
        feature_offsets = self.feature.astype(np.intp) * columns.shape[1]
        left = self.left.astype(np.intp)
        for _ in range(scan_levels, self.depth):
            node = left.take(node) + (
                values.take(feature_offsets.take(node) + row_indices)
                > threshold.take(node)
            )
        return node

    def within(
        self, nodes: np.ndarray, columns: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``row_indices`` whose leaf is in ``nodes``, and the position of that leaf in ``nodes``."""
        node_positions = np.full(len(self.left), -1)
        node_positions[nodes] = np.arange(len(nodes))
        leaf_positions = node_positions.take(self.leaves(columns, row_indices))
        matched = np.flatnonzero(leaf_positions >= 0)
        return row_indices.take(matched), leaf_positions.take(matched)

    def on_values(self, bin_edges: np.ndarray) -> Tree:
        """Return a copy with bin-index thresholds mapped to ``bin_edges``, which may be feature values or ranks."""
        return replace(
            self,
            cut=bin_edges[self.feature, np.minimum(self.cut, NUM_BINS - 1).astype(int)],
        )

    def _reached(
        self, columns: np.ndarray, threshold: np.ndarray, node: int, levels: int
    ) -> np.ndarray | np.uint8:
        """Return the node each row reaches ``levels`` below ``node``. Level-order node indices fit in a byte here."""
        if not levels or (left := int(self.left[node])) == node:
            return np.uint8(node)
        left_nodes, right_nodes = (
            self._reached(columns, threshold, child, levels - 1)
            for child in (left, left + 1)
        )
        node_indices = (columns[self.feature[node]] > threshold[node]).view(np.uint8)
        node_indices *= left_nodes ^ right_nodes
        node_indices ^= left_nodes
        return node_indices


def to_column_major(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with shape (list length, number of lists)."""
    return np.ascontiguousarray(
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
        .T
    )


def to_binned_trees(
    trees: Sequence[Tree], num_features: int
) -> tuple[list[Tree], list[np.ndarray]]:
    """Convert ``trees`` to accept ``bin_values`` output, and return them with their distinct thresholds per feature."""
    feature, threshold = (
        np.concatenate([getattr(tree, name) for tree in trees])
        for name in ("feature", "cut")
    )
    bin_edges = []
    ranks = np.full(len(threshold), np.inf)
    for feature_index in range(num_features):
        uses_feature = (feature == feature_index) & (threshold < np.inf)
        edges, ranks[uses_feature] = np.unique(
            threshold[uses_feature], return_inverse=True
        )
        bin_edges.append(edges)
    ranks_by_tree = np.split(ranks, np.cumsum([len(tree.cut) for tree in trees]))
    return [
        replace(tree, cut=tree_ranks) for tree, tree_ranks in zip(trees, ranks_by_tree)
    ], bin_edges


def bin_values(values: np.ndarray, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
    """Map each value to the number of its feature's ``bin_edges`` below it. The small dtype is CPU cache friendly."""
    bin_indices = np.array(
        list(map(np.searchsorted, bin_edges, values)),
        np.min_scalar_type(max(map(len, bin_edges))),
    )
    bin_indices[np.isnan(values)] = 0
    return bin_indices


def find_bin_edges(
    training_df: DataFrame, balances: Sequence[ClassBalance], num_features: int
) -> np.ndarray:
    """Compute the upper bin edges per fit and feature from rows of ``(_inputs, _positive, _lot, _in_fit)``."""
    sample_fractions = [
        BINNING_SAMPLE_ROWS / (balance.positives + balance.negatives)
        for balance in balances
    ]

    def compute_feature_edges(sample: pa.Table) -> pa.Table:
        values, is_positive, random_values = (
            sample[name].to_numpy() for name in ("value", "_positive", "_lot")
        )
        sample_masks = to_column_major(sample["_in_fit"].combine_chunks()) & (
            random_values < np.array(sample_fractions)[:, None]
        )
        edges = [
            _compute_quantile_edges(
                values[mask], is_positive[mask], balance.positive_weight
            )
            for mask, balance in zip(sample_masks, balances)
        ]
        return pa.table({"input": sample["input"][:1], "cuts": [edges]})

    sample_df = training_df.where(
        training_df["_lot"] < max(sample_fractions)
    ).selectExpr("*", "posexplode(_inputs) AS (input, value)")
    edges_df = (
        sample_df.drop("_inputs")
        .groupBy("input")
        .applyInArrow(compute_feature_edges, "input int, cuts array<array<double>>")
    )
    edges_by_feature = dict(edges_df.collect())
    return np.array(
        [edges_by_feature[feature_index] for feature_index in range(num_features)]
    ).swapaxes(0, 1)


def build_shards(training_df: DataFrame, bin_edges: np.ndarray) -> RDD[Shard]:
    """Build one shard per non-empty partition of ``training_df``."""
    num_fits, num_features, _ = bin_edges.shape
    merged_edges = [
        np.unique(feature_edges) for feature_edges in bin_edges.swapaxes(0, 1)
    ]
    dtype = np.min_scalar_type(max(map(len, merged_edges)) - 1)
    edge_ranks = np.array(
        [
            list(map(np.searchsorted, merged_edges, fit_edges))
            for fit_edges in bin_edges
        ],
        dtype,
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in filter(len, batches):
            values = to_column_major(batch["_inputs"])
            is_positive = batch["_positive"].to_numpy(zero_copy_only=False)
            if not np.isfinite(values).all():
                raise ValueError("the inputs of a classifier must be finite numbers")
            chunks.append(
                np.array(
                    [
                        *map(np.searchsorted, merged_edges, values),
                        is_positive,
                        *to_column_major(batch["_in_fit"]),
                    ],
                    dtype,
                )
            )
        if chunks:
            yield pa.record_batch({"lines": [np.hstack(chunks).tobytes()]})

    def decode_shard(payload: bytes) -> Shard:
        matrix = np.frombuffer(payload, dtype).reshape(num_features + 1 + num_fits, -1)
        return Shard(
            matrix[:num_features],
            matrix[num_features],
            np.packbits(matrix[num_features + 1 :], axis=1),
            edge_ranks,
        )

    return training_df.mapInArrow(encode_partition, "lines binary").rdd.map(
        lambda row: decode_shard(*row)
    )


def _compute_quantile_edges(
    values: np.ndarray, is_positive: np.ndarray, positive_weight: float
) -> list[float]:
    distinct_values, inverse = np.unique(values.astype(float), return_inverse=True)
    edges = midpoints = ((distinct_values[:-1] + distinct_values[1:]) / 2).tolist()
    if len(distinct_values) > NUM_BINS:
        cum_weights = np.cumsum(
            np.bincount(inverse, ~is_positive)
        ) + positive_weight * np.cumsum(np.bincount(inverse, is_positive))
        edges = []
        weight_per_bin = cum_weights[-1] / NUM_BINS
        for midpoint, cum_weight in zip(
            midpoints, ((cum_weights[:-1] + cum_weights[1:]) / 2).tolist()
        ):
            if cum_weight > weight_per_bin * (len(edges) + 1):
                edges.append(midpoint)
    return edges + [np.inf] * (NUM_BINS - len(edges))
