"""Parse strings into typed values without failing on malformed input.

Spark's casts are too lenient (``2024-1-5``, `` 12 ``, ``yes``), so each parser validates the exact format first and
relies on the cast only for the range check.
"""

from __future__ import annotations

from claimrisk.functions.sql import quoted
from claimrisk.schemas import MONEY

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    MONEY: _INTEGER_PATTERN + r"(\.[0-9]{1,2})?",
    "boolean": "(?i)true|false",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}
_NUMBER_PATTERN = r" *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+"


def full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches a Java regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"regexp_like({text}, {quoted(anchored)})"


def strict_cast(text: str, data_type: str) -> str:
    """Cast ``text`` to the SQL type ``data_type``, returning null if it is not in canonical format or out of range."""
    return f"if({full_match(text, _TYPE_PATTERNS[data_type])}, try_cast({text} AS {data_type}), NULL)"


def parse_compact_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` date, returning null for invalid values such as ``00000000`` or ``20240230``."""
    iso_date = (
        f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7))"
    )
    return f"if({full_match(text, '(?!0000)[0-9]{8}')}, try_cast({iso_date} AS date), NULL)"


def parse_number_or_zero(text: str) -> str:
    """Parse decimal or scientific notation as a double of magnitude below 1e15, else 0 (e.g. ``1,200``, ``NaN``)."""
    value = f"try_cast({text} AS double)"
    return f"if({full_match(text, _NUMBER_PATTERN)} AND abs({value}) < 1e15D, {value} + 0D, 0D)"
