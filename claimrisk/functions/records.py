"""Split a CSV record (RFC 4180) stored in a string column into fields.

``from_csv`` silently repairs invalid quoting and does not expose the field count. Loads that must reject malformed
lines need to check both, so they use these expressions. The patterns never backtrack, regardless of field length.
"""

from __future__ import annotations

from claimrisk.functions.parsing import full_match
from claimrisk.functions.sql import quoted
from claimrisk.functions.text import contains_any

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_CSV_SPECIAL_CHARS = ('"', "\r", "\n")


def split_fields(line: str) -> str:
    """Split a record into an array of unquoted fields, returning null if the quoting is invalid."""
    is_well_formed = full_match(
        line, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"
    )
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), {quoted(f',({_FIELD_PATTERN})')})"
    )
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE WHEN NOT {contains_any(line, _CSV_SPECIAL_CHARS)} THEN split({line}, ',')
                    WHEN {is_well_formed} THEN transform({raw_fields}, f -> {unquoted}) END"""


def get_field(fields: str, index: int) -> str:
    """Return the field at a zero-based ``index`` of a ``split_fields`` array, or null if it is empty or missing."""
    return f"if(get({fields}, {index}) = '', NULL, get({fields}, {index}))"
