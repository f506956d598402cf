"""Parse the regular expressions used by scanning rules into syntax trees over UTF-8 bytes.

The supported syntax is the subset of Python's that a finite automaton can express: literals, ``.``, character classes,
the escapes ``\\d``, ``\\s``, ``\\w`` and ``\\xHH``, groups, ``(?i:...)``, alternation and greedy quantifiers. Anything
else raises an error.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from functools import cache

_TOKEN_PATTERN = re.compile(
    rb"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\(\?i?:|\{\d*,\d*\}|\{\d+\}|.", re.DOTALL
)
_COUNTED_QUANTIFIER_PATTERN = re.compile(rb"\{(\d*)(,?)(\d*)\}")
_QUANTIFIER_BOUNDS = {b"?": (0, 1), b"*": (0, None), b"+": (1, None)}
# Anchors, word boundaries and backreferences.
_UNSUPPORTED_SYNTAX_PATTERN = re.compile(rb"[$^]|\\[AbBzZ1-9]")


@dataclass(frozen=True)
class Alternation:
    """Matches any one of ``options``, each a sequence of patterns."""

    options: tuple[tuple[Pattern, ...], ...]


@dataclass(frozen=True)
class Repeat:
    """Matches ``inner`` between ``least`` and ``most`` times; ``most=None`` means unbounded."""

    inner: Pattern
    least: int
    most: int | None


# A frozenset is a byte class: it matches any one of its bytes.
Pattern = Alternation | Repeat | frozenset[int]


def parse(pattern: str) -> Pattern:
    """Parse a regular expression into a syntax tree."""
    tokens = deque(_TOKEN_PATTERN.findall(pattern.encode()))
    tree = _parse_alternation(tokens, re.NOFLAG)
    if tokens:
        raise re.error(f"unbalanced parenthesis in {pattern!r}")
    return tree


def strip_optional_suffix(pattern: Pattern) -> Pattern:
    """Remove trailing optional repetitions from a pattern. Match start positions are unchanged."""
    match pattern:
        case Repeat(inner, min_count, _):
            return Repeat(inner, min_count, min_count)
        case Alternation(options):
            return Alternation(tuple(map(_strip_sequence_suffix, options)))
    return pattern


def _strip_sequence_suffix(sequence: tuple[Pattern, ...]) -> tuple[Pattern, ...]:
    match sequence:
        case (*prefix, Repeat(least=0)):
            return _strip_sequence_suffix(tuple(prefix))
        case (*prefix, last):
            return (*prefix, strip_optional_suffix(last))
    return sequence


def _parse_alternation(tokens: deque[bytes], flags: re.RegexFlag) -> Alternation:
    """Parse alternatives up to a closing parenthesis or the end of input."""
    options: list[list[Pattern]] = [[]]
    while tokens and tokens[0] != b")":
        token, sequence = tokens.popleft(), options[-1]
        if token == b"|":
            options.append([])
        elif bounds := _parse_quantifier(token):
            if not sequence or isinstance(sequence[-1], Repeat):
                raise re.error(
                    f"{token.decode()} has nothing to repeat; there are no lazy repeats or lookarounds"
                )
            sequence[-1] = Repeat(sequence[-1], *bounds)
        elif token.startswith(b"("):
            sequence.append(
                _parse_alternation(
                    tokens, flags | re.IGNORECASE if token == b"(?i:" else flags
                )
            )
            if not tokens:
                raise re.error("a group is not closed")
            tokens.popleft()
        else:
            sequence.append(_parse_byte_class(token, flags))
    return Alternation(tuple(map(tuple, options)))


def _parse_quantifier(token: bytes) -> tuple[int, int | None] | None:
    if not (counted_match := _COUNTED_QUANTIFIER_PATTERN.fullmatch(token)):
        return _QUANTIFIER_BOUNDS.get(token)
    min_count, comma, max_count = counted_match.groups()
    if max_count and int(max_count) < int(min_count or 0):
        raise re.error(f"{token.decode()} allows no count")
    return int(min_count or 0), (
        int(max_count or min_count) if max_count or not comma else None
    )


@cache
def _parse_byte_class(token: bytes, flags: re.RegexFlag) -> frozenset[int]:
    if _UNSUPPORTED_SYNTAX_PATTERN.fullmatch(token):
        raise re.error(f"a finite automaton cannot express {token.decode()}")
    regex = re.compile(token, flags)
    return frozenset(byte for byte in range(256) if regex.fullmatch(bytes([byte])))
