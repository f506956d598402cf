"""Exact integer matrix multiplication using float32 arithmetic in a residue number system.

Both matrices are reduced modulo several small primes. The residues are small enough that their float32 matrix product
has no rounding error, and the Chinese remainder theorem (Garner's algorithm, 1959) reconstructs the signed integers.
Larger components only require more primes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Inner products are clamped to [-SCORE_LIMIT, SCORE_LIMIT].
SCORE_LIMIT = 2**63 - 1

# Residues lie in [-255, 255], so a sum of 256 products stays below 2**24 and is exactly representable in float32.
_PRIMES = tuple(
    n
    for n in range(511, 2, -2)
    if all(n % divisor for divisor in range(3, math.isqrt(n) + 1))
)
_COMPONENTS_PER_CHUNK = 256


def inner_product_bound(left: np.ndarray, right: np.ndarray) -> float:
    """Return a Cauchy-Schwarz bound on the absolute inner product of any row of ``left`` with any row of ``right``."""
    max_norms = (
        float(np.hypot.reduce(matrix, axis=1, initial=0).max(initial=0))
        for matrix in (left, right)
    )
    return 1.001 * math.prod(max_norms)


def select_moduli(bound: float) -> tuple[int, ...]:
    """Return the fewest primes whose residues uniquely represent every integer in ``[-bound, bound]``."""
    for count in range(1, len(_PRIMES) + 1):
        if math.prod(_PRIMES[:count]) > 2 * bound:
            return _PRIMES[:count]
    raise OverflowError(
        f"inner products of up to {bound:.3g} are too large to compute exactly"
    )


@dataclass(frozen=True)
class ResidueMatrix:
    """An integer matrix stored as one float32 matrix of residues for each of the ``moduli``."""

    moduli: tuple[int, ...]
    planes: np.ndarray

    @classmethod
    def of_pair(cls, left: np.ndarray, right: np.ndarray) -> list[ResidueMatrix]:
        """Encode two matrices of any numeric dtype, using enough primes for the inner products of their rows."""
        moduli = select_moduli(inner_product_bound(left, right))
        planes = (
            [_centered_residues(np.fmod(matrix, prime), prime) for prime in moduli]
            for matrix in (left, right)
        )
        return [cls(moduli, np.array(matrix_planes)) for matrix_planes in planes]

    def rows(self, row_slice: slice) -> ResidueMatrix:
        """Return a slice of the matrix's rows."""
        return ResidueMatrix(self.moduli, self.planes[:, row_slice])

    def products(self, other: ResidueMatrix) -> np.ndarray:
        """Return the inner product of each row with each row of ``other``, as int64 clamped to ``SCORE_LIMIT``."""
        # In mixed radix, a product is d0 + p0 * (d1 + p1 * (d2 + ...)). Signed digits give the signed value directly.
        digits = []
        for prime, left_plane, right_plane in zip(
            self.moduli, self.planes, other.planes
        ):
            digit = _matmul_mod(left_plane, right_plane, prime)
            for prev_prime, prev_digit in zip(self.moduli, digits):
                digit = _centered_residues(
                    (digit - prev_digit) * np.float32(pow(prev_prime, -1, prime)), prime
                )
            digits.append(digit)
        wrapped = _from_mixed_radix(digits, self.moduli, np.int64)
        if math.prod(self.moduli) <= SCORE_LIMIT:
            return wrapped
        # int64 arithmetic is only exact modulo 2**64, so compare with the float64 approximation to detect overflow.
        approx = _from_mixed_radix(digits, self.moduli, np.float64)
        in_range = np.abs(approx - wrapped) < 2.0**62
        return np.where(
            in_range,
            np.maximum(wrapped, -SCORE_LIMIT),
            np.where(approx > 0, SCORE_LIMIT, -SCORE_LIMIT),
        )


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` for integer-valued matrices; see ``ResidueMatrix.products``."""
    return ResidueMatrix.products(*ResidueMatrix.of_pair(left, right))


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, left.shape[1], _COMPONENTS_PER_CHUNK):
        chunk = slice(start, start + _COMPONENTS_PER_CHUNK)
        total = _centered_residues(total + left[:, chunk] @ right[:, chunk].T, prime)
    return total


def _centered_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Return the residues closest to zero, as float32, for integer values of magnitude up to 2**24."""
    integers = values.astype(np.int32)
    return (integers - (integers + prime // 2) // prime * prime).astype(np.float32)


def _from_mixed_radix(
    digits: list[np.ndarray], moduli: tuple[int, ...], dtype: type
) -> np.ndarray:
    value = digits[-1].astype(dtype)
    for digit, prime in zip(digits[-2::-1], moduli[-2::-1]):
        value = value * prime + digit.astype(dtype)
    return value
