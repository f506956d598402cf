"""Deterministic random sampling based on a hash of a seed, a salt and a row key.

Unlike ``rand()``, the values do not depend on partitioning or row order, so task retries reproduce them.
Different salts give independent samples for the same row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from claimrisk.functions.sql import double, quoted


@dataclass(frozen=True)
class RandomSampler:
    """Deterministic sampler for rows identified by ``key``, one or more comma-separated SQL expressions."""

    seed: int
    key: str

    def bits(self, salt: str) -> str:
        """Return a pseudorandom 64-bit hash. Sorting by it puts the rows in random order."""
        return f"xxhash64({self.seed}L, {quoted(salt)}, {self.key})"

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> str:
        """Sample a double uniformly from ``[low, high)``."""
        return f"({double(low)} + shiftrightunsigned({self.bits(salt)}, 11) * {double((high - low) / 2**53)})"

    def chance(self, salt: str, probability: float) -> str:
        """Sample a boolean that is true with the given probability."""
        return f"({self.uniform(salt)} < {double(probability)})"

    def integer(self, salt: str, low: int, high: int) -> str:
        """Sample a bigint between ``low`` and ``high``, inclusive."""
        return f"({low} + pmod({self.bits(salt)}, {high - low + 1}))"

    def choice(self, salt: str, weights: Mapping[str, int] | Mapping[int, int]) -> str:
        """Sample a key of ``weights`` with probability proportional to its weight, which must be a small integer."""
        repeated_options = ", ".join(
            f"array_repeat({quoted(option) if isinstance(option, str) else option}, {weight})"
            for option, weight in weights.items()
        )
        return f"flatten(array({repeated_options}))[int({self.integer(salt, 0, sum(weights.values()) - 1)})]"
