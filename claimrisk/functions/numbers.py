"""Numeric expressions that return 0 instead of null or an error when the result is undefined."""

from __future__ import annotations

from collections.abc import Sequence

from claimrisk.functions.sql import double, quoted


def coalesce_zero(value: str) -> str:
    """Replace a null ``value`` with a 0 of the same type."""
    return f"coalesce({value}, 0)"


def total(value: str) -> str:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce_zero(f"sum({value})")


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double, or 0 if ``denominator`` is null or not positive."""
    return f"if(({denominator}) > 0, double({numerator}) / double({denominator}), 0D)"


def min_max_scale(value: str, low: float, high: float) -> str:
    """Scale ``value`` from ``[low, high]`` to ``[0, 1]``, clipping at both ends. Return 0 if ``high <= low``."""
    if high <= low:
        return "0D"
    return f"least(greatest(({value} - {double(low)}) / {double(high - low)}, 0D), 1D)"


def bucketize(value: str, upper_bounds: Sequence[float], labels: Sequence[str]) -> str:
    """Return the label of the bucket containing ``value``. Upper bounds are inclusive."""
    *bounded_labels, last_label = labels
    cases = " ".join(
        f"WHEN {value} <= {double(bound)} THEN {quoted(label)}"
        for bound, label in zip(upper_bounds, bounded_labels, strict=True)
    )
    return f"CASE {cases} ELSE {quoted(last_label)} END"


def first_digit(amount: str) -> str:
    """Return the leading digit of ``amount`` rounded half-even to an integer; 0 only if that integer is 0."""
    return f"ascii(string(abs(bigint(bround({amount}))))) - ascii('0')"


def benford_distance(digit_counts: Sequence[str], total_count: str) -> str:
    """Compute the Euclidean distance between Benford's law and the observed frequencies of leading digits 1 to 9."""
    deviation = f"seen / {total_count} - log10(1 + 1 / (place + 1))"
    return f"sqrt({_sum_over(digit_counts, f'pow({deviation}, 2)')})"


def entropy(counts: Sequence[str], total_count: str) -> str:
    """Compute the Shannon entropy in bits of ``counts`` out of ``total_count``, smoothed so that zero counts add 0."""
    entropy_bits = _sum_over(
        counts, f"-seen / {total_count} * log2(seen / {total_count} + 1e-10D)"
    )
    return f"if({total_count} > 0, {entropy_bits}, 0D)"


def round_columns(scale: int, *columns: str) -> dict[str, str]:
    """Build ``sql.assign`` expressions that round output columns half-even and normalize negative zero."""
    return {column: f"bround({column}, {scale}) + 0" for column in columns}


def _sum_over(counts: Sequence[str], term: str) -> str:
    """Sum ``term`` over ``counts``. In ``term``, ``seen`` is the current count and ``place`` its zero-based index."""
    return f"aggregate(transform(array({', '.join(counts)}), (seen, place) -> {term}), 0D, (a, b) -> a + b)"
