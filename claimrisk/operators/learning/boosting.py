"""Gradient boosting with log loss (Friedman 2001). One job grows a level of the current tree of every fit.

Each shard is cached with its rows' margins in every fit, half their log odds so far. Of two children only the smaller
is counted, and the other is their parent less that one. The driver gets histograms, whose size does not depend on the
rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark import RDD

from claimrisk.domain import SEED
from claimrisk.operators.learning.inputs import MAX_TRAINING_ROWS
from claimrisk.operators.learning.trees import NUM_BINS, Shard, Splits, Tree
from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.runtime.workers import freeze_modules

# The margins are cached anew after the first number of trees, by the next tree's first job, and checkpointed after the
# second.
TREES_PER_CACHE = 4
TREES_PER_CHECKPOINT = 40
# Targets are rounded to multiples of this. Their sums are then exact, in whatever order they are added.
_QUANTIZATION_STEP = 2.0**-26
# A negative row counts 1 and a positive one 2 to this power, more than a shard has rows, so one sum counts both.
_POSITIVE_COUNT_BITS = 26

_ScoredShard = tuple[Shard, np.ndarray]


@dataclass(frozen=True)
class _HistogramRequest:
    """The leaves ``nodes`` of a fit's growing ``tree`` to count. ``recent`` trees are not in the margins yet."""

    tree: Tree
    nodes: np.ndarray
    recent: Sequence[Tree]
    is_first: bool
    positive_weight: float


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees with log loss, in which the positives together weigh as much as the negatives."""

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.1
    min_leaf_rows: int = 10
    max_rows: int = MAX_TRAINING_ROWS
    seed: int = SEED
    name: ClassVar[str] = "boosted"
    adds_log_odds: ClassVar[bool] = True
    draws_by_shard: ClassVar[bool] = False

    def partitions(self, rows: int) -> int:
        """Each level of each tree is a job with a cost per row and per partition; the square root balances the two."""
        return max(2, math.ceil(math.sqrt(rows / 10_000)))

    def grow(
        self,
        shards: RDD[Shard],
        positive_weights: Sequence[float],
        width: int,
        tables: TemporaryTables,
    ) -> list[list[Tree]]:
        """The trees of each fit, whose values add up to a margin. The first is fitted to the labels, as -1 and 1."""
        unscored = shards.map(
            lambda shard: (shard, np.zeros((len(shard.in_fit), len(shard.positive))))
        )
        scored, grown, cached = (
            tables.cache(unscored, reliably=True),
            [[] for _ in positive_weights],
            0,
        )
        for done in range(self.trees):
            earlier = scored
            if done - cached == TREES_PER_CACHE:
                advanced = scored.map(
                    partial(_advanced, [own[cached:] for own in grown])
                )
                scored, cached = (
                    tables.cache(advanced, reliably=done % TREES_PER_CHECKPOINT == 0),
                    done,
                )
            questions = {
                fit: _HistogramRequest(
                    Tree.root(), np.zeros(1, int), grown[fit][cached:], not done, weight
                )
                for fit, weight in enumerate(positive_weights)
            }
            for fit, tree in self._next_trees(scored, questions).items():
                grown[fit].append(
                    replace(tree, value=tree.value * self.learning_rate)
                    if done
                    else tree
                )
            if earlier is not scored:
                earlier.unpersist()
        return grown

    def _next_trees(
        self, scored: RDD[_ScoredShard], questions: dict[int, _HistogramRequest]
    ) -> dict[int, Tree]:
        trees, larger = {}, {}
        while asked := questions:
            answers, questions = scored.map(partial(_count, asked)).collect(), {}
            for fit, question in asked.items():
                tree = question.tree
                nodes = question.nodes
                counted = _merge_histograms([answer[fit] for answer in answers])
                if tree.depth:
                    siblings, parents = larger[fit]
                    nodes = np.append(nodes, siblings)
                    counted = np.hstack([counted, parents - counted])
                negatives, positives, sums = counted
                weights = negatives + positives * question.positive_weight
                trees[fit] = tree = (
                    tree
                    if tree.depth
                    else Tree.root(sums[0, 0].sum() / weights[0, 0].sum())
                )
                if tree.depth == self.depth:
                    continue
                splits = Splits.of(
                    negatives + positives, weights, sums, self.min_leaf_rows
                )
                trees[fit], children = tree.split(
                    nodes[splits.found], splits.column, splits
                )
                is_open = (splits.rows >= 2 * self.min_leaf_rows).any(axis=1)
                if trees[fit].depth < self.depth and is_open.any():
                    small, large = np.take_along_axis(
                        children, splits.rows.argsort(axis=1), axis=1
                    )[is_open].T
                    questions[fit] = replace(question, tree=trees[fit], nodes=small)
                    larger[fit] = large, counted[:, splits.found[is_open]]
        return trees


def _merge_histograms(answers: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The negatives, positives and sums of all shards, whose counts come in the narrowest type that holds them."""
    totals = np.zeros((3, *answers[0][1].shape))
    for counts, sums in answers:
        totals[:2] += counts
        totals[2] += sums
    return totals


def _update_margins(
    ranks: np.ndarray, ends: np.ndarray, margins: np.ndarray, recent: Sequence[Tree]
) -> np.ndarray:
    everyone = np.arange(len(margins))
    return sum(
        (
            tree.value.take(tree.on_values(ends).leaves(ranks, everyone))
            for tree in recent
        ),
        margins,
    )


def _advanced(recent: Sequence[Sequence[Tree]], scored: _ScoredShard) -> _ScoredShard:
    shard, margins = scored
    return shard, np.array(
        list(map(partial(_update_margins, shard.ranks), shard.ends, margins, recent))
    )


def _count(
    questions: dict[int, _HistogramRequest], scored: _ScoredShard
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A shard's answers for all fits. They are one record, since each further one can wait for the network."""
    freeze_modules()
    shard, margins = scored
    return {
        fit: _compute_shard_histograms(question, shard, fit, margins[fit])
        for fit, question in questions.items()
    }


def _compute_shard_histograms(
    question: _HistogramRequest, shard: Shard, fit: int, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """By node, input and bin: the shard's rows of each class, and the sum of their weighted targets."""
    ends = shard.ends[fit]
    rows, places = question.tree.on_values(ends).within(
        question.nodes, shard.ranks, shard.rows(fit)
    )
    ranks = (
        shard.ranks
        if len(rows) == len(shard.positive)
        else shard.ranks.take(rows, axis=1)
    )
    positive = shard.positive.take(rows)
    targets = sign = 2.0 * positive - 1
    if not question.is_first:
        so_far = _update_margins(ranks, ends, margins.take(rows), question.recent)
        targets = 4 * sign / (1 + np.exp(2 * sign * so_far))
    # As the two parts of a complex number, targets and counts are added up in a single pass.
    amounts = np.empty(len(rows), complex)
    amounts.real = (
        np.rint(
            targets
            * np.where(positive, question.positive_weight, 1)
            / _QUANTIZATION_STEP
        )
        * _QUANTIZATION_STEP
    )
    amounts.imag = np.where(positive, 2.0**_POSITIVE_COUNT_BITS, 1)
    totals = _build_histograms(ranks, ends, places, len(question.nodes), amounts)
    both = totals.imag.astype(np.int64)
    counts = np.array(
        [both & (2**_POSITIVE_COUNT_BITS - 1), both >> _POSITIVE_COUNT_BITS],
        np.min_scalar_type(len(rows)),
    )
    return counts, totals.real.copy()


def _build_histograms(
    ranks: np.ndarray,
    ends: np.ndarray,
    places: np.ndarray,
    nodes: int,
    amounts: np.ndarray,
) -> np.ndarray:
    """The sums of the rows' ``amounts`` by node, input and bin."""
    span = int(ends.max()) + 1
    firsts = (places * span).astype(np.min_scalar_type(nodes * span))
    below = np.zeros((nodes, len(ranks), NUM_BINS + 1), amounts.dtype)
    for column, line in enumerate(ranks):
        by_rank = np.zeros(nodes * span, amounts.dtype)
        np.add.at(by_rank, firsts + line, amounts)
        below[:, column, 1:] = (
            by_rank.reshape(nodes, span).cumsum(axis=1).take(ends[column], axis=1)
        )
    return np.diff(below)
