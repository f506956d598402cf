"""Expressions for cleaning and matching strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from claimrisk.functions.sql import quoted

ASCII_WHITESPACE = " \t\n\v\f\r"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing ASCII whitespace. Plain ``trim`` would leave tabs and line breaks."""
    return f"btrim({text}, {quoted(ASCII_WHITESPACE)})"


def non_blank(text: str) -> str:
    """Trim ``text``, returning null if the result is empty."""
    return f"nullif({trim_whitespace(text)}, '')"


def ascii_upper(text: str) -> str:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def contains_any(text: str, keywords: Iterable[str]) -> str:
    """Check whether ``text`` contains any keyword as a substring, ignoring word boundaries."""
    return (
        "("
        + (
            " OR ".join(f"contains({text}, {quoted(keyword)})" for keyword in keywords)
            or "false"
        )
        + ")"
    )


def map_code(code: str, mapping: Mapping[str, str], default: str) -> str:
    """Look up ``code`` in ``mapping`` by exact match, returning ``default`` for null and unknown codes."""
    cases = " ".join(
        f"WHEN {quoted(key)} THEN {quoted(value)}" for key, value in mapping.items()
    )
    return (
        f"CASE {code} {cases} ELSE {quoted(default)} END" if cases else quoted(default)
    )
