"""Random forest (Breiman 2001). One job grows a level of every tree of every fit.

A task counts one shard for some of the trees. The counts are shuffled by tree, and added up where that tree's splits
are chosen, so the driver only sees the trees.
"""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark import RDD, Broadcast

from claimrisk.domain import SEED
from claimrisk.operators.learning.inputs import MAX_TRAINING_ROWS
from claimrisk.operators.learning.trees import NUM_BINS, Shard, Splits, Tree
from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.runtime.workers import freeze_modules

# A task holds the histograms of at most about so many trees.
TREES_PER_TASK = 100

# A tree is known by its fit and its number. While it grows, it comes with the leaves that may still split.
_TreeKey = tuple[int, int]
_GrowingTrees = dict[_TreeKey, tuple[Tree, np.ndarray]]


@dataclass(frozen=True)
class RandomForestLearner:
    """A random forest that tries the square root of the inputs per split and weighs both classes equally."""

    trees: int = 200
    depth: int = 10
    min_leaf_rows: int = 5
    max_rows: int = MAX_TRAINING_ROWS
    seed: int = SEED
    name: ClassVar[str] = "forest"
    adds_log_odds: ClassVar[bool] = False
    draws_by_shard: ClassVar[bool] = True

    def partitions(self, rows: int) -> int:
        """Each shard sends histograms of the same size, so shards are large, and tasks also divide up the trees."""
        return max(2, math.ceil(rows / 200_000))

    def grow(
        self,
        shards: RDD[Shard],
        positive_weights: Sequence[float],
        width: int,
        tables: TemporaryTables,
    ) -> list[list[Tree]]:
        """The trees of each fit. A leaf's value is its weighted share of positives, and a tree's gains sum to 1."""
        context, shards, fits = (
            shards.context,
            tables.cache(shards),
            range(len(positive_weights)),
        )
        # Several tasks of a job read the same shard, and would all wait for the one that caches it.
        shards.count()
        forest = {
            (fit, number): (Tree.root(), np.zeros(1, int))
            for fit in fits
            for number in range(self.trees)
        }
        for _ in range(max(self.depth, 1)):
            if not (
                unfinished := {
                    name: state for name, state in forest.items() if len(state[1])
                }
            ):
                break
            growing, least = context.broadcast(unfinished), math.ceil(
                len(unfinished) / TREES_PER_TASK
            )
            groups = choose_tree_group_count(
                least, shards.getNumPartitions(), context.defaultParallelism
            )
            names = itertools.batched(unfinished, math.ceil(len(unfinished) / groups))
            counted = context.union(
                [shards.flatMap(partial(self._count, growing, own)) for own in names]
            )
            summed = counted.reduceByKey(
                operator.add,
                max(least, min(context.defaultParallelism, len(unfinished))),
            )
            forest.update(
                summed.map(
                    partial(self._deepen, growing, positive_weights, width)
                ).collect()
            )
            growing.destroy()
        return [
            [_finalize_tree(forest[fit, number][0]) for number in range(self.trees)]
            for fit in fits
        ]

    def _tried(
        self, number: int, tree: Tree, nodes: np.ndarray, width: int
    ) -> np.ndarray:
        """For each of a tree's open ``nodes``, the inputs that it may split on. Every task draws the same."""
        lots = np.random.default_rng(
            [self.seed % 2**64, number, tree.depth, 1]
        ).random((len(nodes), width))
        return lots.argsort(axis=1)[:, : math.ceil(math.sqrt(width))]

    def _count(
        self, growing: Broadcast[_GrowingTrees], names: Sequence[_TreeKey], shard: Shard
    ) -> Iterator[tuple[_TreeKey, np.ndarray]]:
        """Per tree, its bootstrap draws from the shard by tried input, open node, class and bin."""
        freeze_modules()
        for fit, own in itertools.groupby(names, operator.itemgetter(0)):
            if not len(taken := shard.rows(fit)):
                continue
            bins = shard.bins(fit)
            class_bins = shard.positive.take(taken) * NUM_BINS
            width, size = bins.shape
            for _, number in own:
                tree, nodes = growing.value[fit, number]
                chance = np.random.default_rng([self.seed % 2**64, number, size, 2])
                draws = np.zeros(size, np.uint8)
                np.add.at(draws, chance.integers(size, size=size), np.uint8(1))
                rows, places = tree.within(nodes, bins, np.flatnonzero(draws > 0))
                tried = self._tried(number, tree, nodes, width).T
                cells = len(nodes) * 2 * NUM_BINS
                first_bins = places.astype(np.min_scalar_type(cells)) * (
                    2 * NUM_BINS
                ) + class_bins.take(rows)
                counts = np.zeros((len(tried), cells), np.int32)
                draws = draws.take(rows).astype(np.int32)
                for line, starts in zip(counts, tried * size):
                    offsets = starts.take(places)
                    offsets += rows
                    np.add.at(line, first_bins + bins.take(offsets), draws)
                yield (fit, number), counts.reshape(-1, len(nodes), 2, NUM_BINS)

    def _deepen(
        self,
        growing: Broadcast[_GrowingTrees],
        weights: Sequence[float],
        width: int,
        counted: tuple[_TreeKey, np.ndarray],
    ) -> tuple[_TreeKey, tuple[Tree, np.ndarray]]:
        (fit, number), counts = counted
        tree, nodes = growing.value[fit, number]
        negatives, positives = counts.transpose(2, 1, 0, 3)
        raised = positives * weights[fit]
        if not tree.depth:
            tree = Tree.root(raised.sum() / (raised.sum() + negatives.sum()))
        if tree.depth == self.depth:
            return (fit, number), (tree, nodes)
        splits = Splits.of(
            negatives + positives, negatives + raised, raised, self.min_leaf_rows
        )
        features = self._tried(number, tree, nodes, width)[splits.found, splits.column]
        tree, children = tree.split(nodes[splits.found], features, splits)
        is_open = (
            (splits.rows >= 2 * self.min_leaf_rows)
            & (splits.means > 0)
            & (splits.means < 1)
        )
        return (fit, number), (tree, children[is_open])


def choose_tree_group_count(least: int, shards: int, cores: int) -> int:
    """Into how many groups to divide the trees, so that the last wave of tasks, one per shard and group, is full."""
    fewest = max(least, math.ceil(cores / shards))
    return min(
        range(fewest, 2 * fewest + 1),
        key=lambda groups: math.ceil(groups * shards / cores) / groups,
    )


def _finalize_tree(tree: Tree) -> Tree:
    """Leaves that vote for the same class stay apart, because their shares still rank the rows."""
    return replace(
        tree, gain=tree.gain / (tree.gain.sum() or 1), value=tree.value.clip(0, 1)
    )
