"""A factorization machine (Rendle, 2010) over a fixed number of feature slots, trained with sparse updates.

Each slot has a linear weight and a short vector of latent factors. A row's log odds are the sum of its slots' weights
and the pairwise inner products of their factors.

Training uses FTRL-proximal (McMahan et al., 2013). Parameters are computed lazily from accumulated gradients, so a
step only updates the slots in its mini-batch while regularization still applies to all slots.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import cycle

import numpy as np

from claimrisk.llm.arrays import RaggedArray
from claimrisk.llm.training import probability

# A slot gets full confidence once its positive rate is this many standard errors from the overall rate.
_SIGNIFICANCE_Z_SCORE = 5.0
_MIN_CONFIDENCE = 0.1
# Slots with no signal alone may still interact, so an average row's slots share this minimum factor confidence.
_FACTOR_CONFIDENCE_PER_ROW = 16
# A factor interacts with every other slot in a row, so it starts small and has a lower learning rate than a weight.
_FACTOR_INIT_SCALE = 0.01
_FACTOR_LEARNING_RATE_SCALE = 0.3


@dataclass(frozen=True)
class FitConfig:
    """Model dimensions and training hyperparameters."""

    slots: int = 1 << 21
    factors: int = 4
    steps: int = 300
    batch_rows: int = 256
    learning_rate: float = 0.3
    # L1 penalty on weights and L2 penalty on factors, in units of one row's loss.
    weight_penalty: float = 0.05
    factor_penalty: float = 2.0
    seed: int = 42


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. ``table`` has one column per slot, with the weight in the first row and the factors below."""

    bias: float
    table: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: RaggedArray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        settings: FitConfig,
    ) -> SparseModel:
        """Minimize the regularized log loss over rows of slot indices, weighted by ``sample_weights``."""
        random = np.random.default_rng(settings.seed)
        base_rate = np.average(labels, weights=sample_weights)
        used_slots, rows = _reindex_slots(rows, settings.slots)
        optimizer = _OptimizerState(
            _trust(rows, labels, settings.factors), settings, random
        )
        batch_indices = np.array_split(
            random.permutation(len(labels)), -(-len(labels) // settings.batch_rows)
        )
        batches = [
            (indices, *_reindex_slots(rows.take(indices), len(used_slots)))
            for indices in batch_indices
        ]
        bias = np.log(base_rate / (1 - base_rate))
        bias_grad_sq_sum = 1.0
        for step, (indices, slots, batch) in zip(
            range(max(settings.steps, len(batch_indices))), cycle(batches)
        ):
            model = cls(bias, optimizer.parameters(slots, step / len(batch_indices)))
            predictions, factor_sums = model._forward(batch)
            errors = sample_weights[indices] * (predictions - labels[indices])
            optimizer.add(
                slots, model.table, model._gradients(batch, errors, factor_sums)
            )
            bias_grad_sq_sum += errors.sum() ** 2
            bias -= settings.learning_rate * errors.sum() / np.sqrt(bias_grad_sq_sum)
        return used_slots, cls(
            float(bias),
            optimizer.parameters(
                np.arange(len(used_slots)), (step + 1) / len(batch_indices)
            ),
        )

    @classmethod
    def mean(
        cls, models: Iterable[SparseModel], settings: FitConfig
    ) -> FactorizationMachine:
        """Merge a stream of sparse models into one dense model that approximates their mean log odds.

        Factors are only defined up to a rotation, so they cannot be added directly. Instead, each model's factors are
        concatenated with the running result, which sums their interactions, then projected onto the top eigenvectors.
        """
        biases = []
        table = np.zeros((1 + 2 * settings.factors, settings.slots), np.float32)
        weights, merged_factors, new_factors = np.split(
            table, [1, 1 + settings.factors]
        )
        for used_slots, model in models:
            biases.append(model.bias)
            weights[:, used_slots] += model.table[0]
            new_factors[:, used_slots] = model.table[1:]
            _, eigenvectors = np.linalg.eigh(table[1:] @ table[1:].T)
            merged_factors[:], new_factors[:, used_slots] = (
                eigenvectors.T[settings.factors :] @ table[1:],
                0,
            )
        weights /= len(biases)
        merged_factors /= np.sqrt(len(biases))
        return cls(float(np.mean(biases)), table[: 1 + settings.factors].copy())

    def probabilities(self, rows: RaggedArray) -> np.ndarray:
        """Return the predicted probability for each row of slot indices."""
        return self._forward(rows)[0]

    def _forward(self, rows: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability and the sum of its factors.

        The pairwise interaction term is computed as half of (square of the sum - sum of the squares).
        """
        values = self.table.take(rows.values, axis=1)
        non_empty = np.flatnonzero(rows.lengths)
        values[0] -= np.square(values[1:]).sum(axis=0) / 2
        sums = np.zeros((len(values), len(rows.lengths)))
        sums[:, non_empty] = np.add.reduceat(values, rows.offsets[non_empty], axis=1)
        return (
            probability(self.bias + sums[0] + np.square(sums[1:]).sum(axis=0) / 2),
            sums[1:],
        )

    def _gradients(
        self, rows: RaggedArray, errors: np.ndarray, factor_sums: np.ndarray
    ) -> np.ndarray:
        contributions = np.repeat(
            [errors, *(errors * factor_sums)], rows.lengths, axis=1
        )
        gradients = np.array(
            [np.bincount(rows.values, terms) for terms in contributions], np.float32
        )
        gradients[1:] -= gradients[0] * self.table[1:]
        return gradients


# The slot indices in use, and a model whose table has columns for those slots only.
SparseModel = tuple[np.ndarray, FactorizationMachine]


class _OptimizerState:
    """Per-parameter FTRL gradient accumulators.

    Most slots are uninformative, and their combined noise would overwhelm the few predictive ones. Low-confidence
    parameters therefore get a lower learning rate and stronger regularization, as in the adaptive lasso (Zou, 2006).
    """

    def __init__(
        self, confidence: np.ndarray, settings: FitConfig, random: np.random.Generator
    ) -> None:
        self._trust = confidence.astype(np.float32)
        self._settings = settings
        self._paces = settings.learning_rate * np.float32(
            [[1], *[[_FACTOR_LEARNING_RATE_SCALE]] * settings.factors]
        )
        self._roots = np.ones(confidence.shape, np.float32)
        self._pulls = (
            random.standard_normal(confidence.shape, np.float32)
            * _FACTOR_INIT_SCALE
            / self._paces
        )
        self._pulls[0] = 0

    def parameters(self, slots: np.ndarray, epochs: float) -> np.ndarray:
        """Compute the parameter columns for ``slots`` after ``epochs`` passes over the data."""
        numerator = self._pulls.take(slots, axis=1)
        denominator = self._roots.take(slots, axis=1) / self._paces
        numerator *= self._trust.take(slots, axis=1)
        numerator[0] -= numerator[0].clip(
            -epochs * self._settings.weight_penalty,
            epochs * self._settings.weight_penalty,
        )
        denominator[1:] += epochs * 2 * self._settings.factor_penalty
        return numerator / denominator

    def add(
        self, slots: np.ndarray, parameters: np.ndarray, gradients: np.ndarray
    ) -> None:
        """Accumulate the gradients for ``slots``, evaluated at their current ``parameters``."""
        for row, (values, gradient) in enumerate(zip(parameters, gradients)):
            old_norm = self._roots[row][slots]
            new_norm = self._roots[row][slots] = np.sqrt(old_norm**2 + gradient**2)
            learning_rate = self._paces[row] * self._trust[row][slots]
            self._pulls[row][slots] += (
                new_norm - old_norm
            ) * values / learning_rate - gradient


def _trust(rows: RaggedArray, labels: np.ndarray, num_factors: int) -> np.ndarray:
    """Return, for each parameter, the confidence that its slot's positive rate differs from the overall rate."""
    counts = np.bincount(rows.values)
    base_rate = labels.mean()
    positive_counts = np.bincount(
        rows.values[np.repeat(labels == 1, rows.lengths)], minlength=len(counts)
    )
    significance = (positive_counts - counts * base_rate) ** 2 / (
        (counts + 1) * base_rate * (1 - base_rate) * _SIGNIFICANCE_Z_SCORE**2
    )
    min_factor_confidence = _FACTOR_CONFIDENCE_PER_ROW / max(
        rows.lengths.mean(), _FACTOR_CONFIDENCE_PER_ROW
    )
    return np.array(
        [
            significance.clip(_MIN_CONFIDENCE, 1),
            *[np.square(significance).clip(min_factor_confidence, 1)] * num_factors,
        ]
    )


def _reindex_slots(rows: RaggedArray, num_slots: int) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct slots in ``rows`` (all below ``num_slots``) and the rows re-encoded as indices into them."""
    is_used = np.zeros(num_slots, bool)
    new_indices = np.zeros(num_slots, np.int32)
    is_used[rows.values] = True
    used_slots = np.flatnonzero(is_used)
    new_indices[used_slots] = np.arange(len(used_slots))
    return used_slots, RaggedArray(new_indices[rows.values], rows.offsets)
