"""Detect and redact credentials using a single combined DFA.

All rules are compiled into one minimal DFA. A single pass over the bytes of a text finds every offset where a match
of any rule starts, at a cost independent of the number of rules. Only the matches themselves are rescanned, to find
their ends. Rows are scanned within their input partition, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.arrays import to_struct_list_array
from claimrisk.llm.automata import DFA
from claimrisk.llm.batches import apply_text_udf
from claimrisk.llm.words import TextBuffer

MAX_RULES = 63
REDACTION = "[REDACTED]"
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, secret_start: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a ``context`` pattern, such as a config key, followed by a ``secret`` pattern.

    Both patterns match UTF-8 bytes. Matches are leftmost-longest and non-overlapping. Matches whose secret is shorter
    than ``min_length`` bytes are dropped.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


# Values assigned to credential-like keys, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# A private key matches through its END line, regardless of content. Without an END line, it matches the header and
# base64 lines that follow, even if they are indented, quoted, joined by spaces or separated by escaped line breaks.
_KEY_LINE = r"-----{} [A-Z0-9 ]*PRIVATE KEY( BLOCK)?-----".format
_UP_TO_END_LINE = rf"(-{{0,4}}[^-])*{_KEY_LINE('END')}"
_BASE64 = r"([A-Za-z0-9+/=]|\\/)"
_KEY_HEADER = r"(Proc-Type|DEK-Info): [A-Za-z0-9,-]*|(Version|Comment): [^\r\n\\]*"
_LINE_BREAKS = r"""([ \t"',+>#]*([\r\n]|\\+[rn]))+[ \t"'+>#]*"""
_KEY_BODY = rf"{_BASE64}*({_LINE_BREAKS}({_KEY_HEADER}|{_BASE64}+)| +({_KEY_HEADER}|{_BASE64}{{16,}}|{_BASE64}+=))*"
# Documented formats of other common credentials.
FORMAT_RULES = (
    SecretRule("private_key", f"{_KEY_LINE('BEGIN')}({_UP_TO_END_LINE}|{_KEY_BODY})?"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", 20, r"Bearer +"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secret_spans(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return all ``(kind, start, end, secret_start)`` matches in each row's full ``text``, ordered by start, then rule.

    Offsets are in code points and end-exclusive. Matches of different rules may overlap. Null and empty texts have no
    matches. Only ``text`` is read, and duplicate rows are scanned independently. Empty input gives no spans.
    """
    return apply_text_udf(docs, _get_scanner(tuple(rules)).spans, _SPANS_SCHEMA)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    replacement: str = REDACTION,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, in ``text`` with ``replacement``.

    If ``length_column`` is given, it is set to the new length of each redacted text. Rows without secrets, including
    those with null text, pass through unchanged.
    """
    scanner = _get_scanner(tuple(rules))
    redacted = apply_text_udf(
        docs, lambda texts: scanner.redacted(texts, replacement), "string"
    )
    updates = {"text": redacted} | (
        {length_column: F.length(redacted)} if length_column else {}
    )
    return docs.withColumns(
        {name: F.coalesce(new_value, docs[name]) for name, new_value in updates.items()}
    )


class SecretScanner:
    """Scans text for secrets using rules compiled to DFAs."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        if len(rules) > MAX_RULES:
            raise ValueError(f"one automaton holds at most {MAX_RULES} rules")
        self._rules = rules
        self.combined = DFA.finding_starts(
            [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        )
        self._contexts = [DFA.matching(rule.context) for rule in rules]
        self._secrets = [DFA.matching(rule.secret) for rule in rules]

    def spans(self, column: pa.Array) -> pa.ListArray:
        """Return the match spans for each text."""
        texts = TextBuffer(column)
        starts, rule_indices, secret_starts, ends = self._find(texts)
        return to_struct_list_array(
            texts.row_at(starts),
            len(texts),
            kind=pa.array([rule.kind for rule in self._rules], pa.string()).take(
                rule_indices
            ),
            start=texts.characters_before(starts),
            end=texts.characters_before(ends),
            secret_start=texts.characters_before(secret_starts),
        )

    def redacted(self, column: pa.Array, replacement: str) -> pa.Array:
        """Return each redacted text, or null if it has no secrets, to avoid sending unchanged text back to the JVM."""
        texts = TextBuffer(column)
        *_, starts, ends = self._find(texts)
        has_secret = np.bincount(texts.row_at(starts), minlength=len(texts)) > 0
        order = np.argsort(starts)
        return pc.if_else(
            has_secret, texts.replaced(starts[order], ends[order], replacement), None
        )

    def _find(self, texts: TextBuffer) -> np.ndarray:
        """Return the starts, rule indices, secret starts and ends of all matches, sorted by start. Offsets are in bytes."""
        states = self.combined.states_after(texts.raw[::-1])[::-1]
        candidate_starts = np.flatnonzero((self.combined.accepts != 0)[states])
        rule_masks = self.combined.accepts[states[candidate_starts]]
        matches = [
            (start, rule_index, secret_start, end)
            for rule_index, rule in enumerate(self._rules)
            for start, secret_start, end in self._matches(
                rule_index,
                texts.raw,
                candidate_starts[rule_masks >> rule_index & 1 == 1],
            )
            if end - secret_start >= max(rule.min_length, 1)
        ]
        return np.array(sorted(matches), np.int64).reshape(-1, 4).T.copy()

    def _matches(
        self, rule_index: int, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the leftmost-longest matches of one rule, given all of its candidate start offsets."""
        while len(starts):
            start = end = int(starts[0])
            for secret_start in reversed(
                self._contexts[rule_index].match_ends(data, start)
            ):
                if ends := self._secrets[rule_index].match_ends(data, secret_start):
                    yield start, secret_start, (end := ends[-1])
                    break
            starts = starts[max(starts.searchsorted(end), 1) :]


@cache
def _get_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)
