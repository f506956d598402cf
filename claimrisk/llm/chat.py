"""Format conversations for training, using a round-trip check to guard against data loss and marker injection.

    conversation = turn*
    turn         = opening content separator content closing
    content      = (backslash any-character | any other character that does not begin a marker)*

Each turn is rendered, parsed back and compared with its source. If they differ, its content conflicts with the
template and is escaped more aggressively until they match. Ordinary text is therefore left unchanged.

Escaping runs before the shuffle, so a very long conversation is spread over many tasks. Only concatenating its
rendered turns requires a single task. The module uses only built-in Spark expressions.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn, and the roles whose text is included in the training loss."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            not marker or "\\" in marker
            for marker in (self.opening, self.separator, self.closing)
        ):
            raise ValueError("a marker must not be empty or hold a backslash")

    def render(self, turn: Column) -> Column:
        """Render an already escaped ``(role, text)`` struct as a line."""
        return F.concat(
            F.lit(self.opening),
            turn["role"],
            F.lit(self.separator),
            turn["text"],
            F.lit(self.closing + "\n"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into ``(role, text)`` turns, stopping at the first syntax error.

        The parser reads left to right without backtracking, so it runs in linear time and needs no stack.
        """
        role_pattern, text_pattern = (
            _content_pattern(markers) for markers in self._conflicts
        )
        opening, separator, closing = map(
            _regex_literal, (self.opening, self.separator, self.closing + "\n")
        )
        turn_pattern = F.lit(
            rf"(?s)\G{opening}({role_pattern}){separator}({text_pattern}){closing}"
        )
        roles, texts = (
            F.regexp_extract_all(formatted, turn_pattern, group) for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: _turn_struct(unescape(role), unescape(text)),
        )

    def escaped(self, turn: Column) -> Column:
        """Return the lightest escaping of a ``(role, text)`` struct that round-trips, or null if none is needed."""

        def round_trips(candidate: Column) -> Column:
            return self.parse(self.render(candidate)) == F.array(turn)

        valid_candidates = (
            F.when(round_trips(candidate), candidate)
            for candidate in self._attempts(turn)
        )
        error = F.raise_error(
            "a turn does not survive the round trip under this template"
        )
        return F.when(~round_trips(turn), F.coalesce(*valid_candidates, error))

    @property
    def _conflicts(self) -> tuple[tuple[str, ...], tuple[str, ...]]:
        """The markers that must not appear in a role and in a text, respectively."""
        return (self.opening, self.closing, self.separator), (
            self.opening,
            self.closing,
        )

    def _attempts(self, turn: Column) -> Iterator[Column]:
        # A backslash inside a marker stops both the parser and a tokenizer from recognizing it.
        marker_patterns = (
            "|".join(
                [
                    r"\\",
                    *(
                        rf"(?<={_regex_literal(marker[:-1])}){_regex_literal(marker[-1])}"
                        for marker in markers
                    ),
                ]
            )
            for markers in self._conflicts
        )
        yield _turn_struct(*map(_escape, (turn["role"], turn["text"]), marker_patterns))
        # Content can also end with a marker prefix that the next marker completes, so escape every marker character.
        marker_char_patterns = (
            rf"[\\{_regex_literal(''.join(markers))}]" for markers in self._conflicts
        )
        yield _turn_struct(
            *map(_escape, (turn["role"], turn["text"]), marker_char_patterns)
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, formatted, loss_spans)``.

    ``loss_spans`` are the ``[start, end)`` code point ranges of ``formatted`` that contain the trained roles' texts.
    Each conversation becomes a single string, which must fit in memory. For unbounded conversations, set
    ``turns_per_part``: each range of that many turn numbers then becomes a separate row with a ``part`` column, and
    can be processed by any task.

    Null roles and texts are treated as empty. Rows are ordered by turn, nulls last, with ties broken by role and text.
    Duplicate rows are kept, and long texts are not truncated. Rows with a null ``conv_id`` form one conversation.
    Extra columns are ignored, and empty input returns no rows.
    """
    source = _turn_struct(
        *(
            F.coalesce(F.make_valid_utf8(turns[name].cast("string")), F.lit(""))
            for name in ("role", "text")
        )
    )
    part_cols = (
        {"part": F.floor(F.col("turn") / turns_per_part)} if turns_per_part else {}
    )
    group_cols = ["conv_id", *part_cols]
    order_cols = [F.asc_nulls_last("turn"), "source"]
    df = turns.select("conv_id", "turn", source.alias("source")).withColumns(part_cols)
    # A turn that needs no escaping is shuffled only once, in the source column, which is also the tiebreaker.
    df = df.withColumn("escaped", template.escaped(F.col("source")))
    safe_turn = F.coalesce("escaped", "source")
    df = df.withColumns(
        {
            "line_length": F.length(template.render(safe_turn)),
            "text_length": F.length(safe_turn["text"]),
        }
    )

    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_spans = df.withColumn(
        "end", F.sum("line_length").over(running_window) - len(template.closing) - 1
    ).select(
        *group_cols,
        F.struct(
            F.struct((F.col("end") - F.col("text_length")).alias("start"), "end").alias(
                "span"
            ),
            F.col("source.role").isin(*template.trained_roles).alias("is_trained"),
            template.render(safe_turn).alias("line"),
        ).alias("turn"),
    )
    conversations = with_spans.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return conversations.select(
        *group_cols,
        F.array_join("turns.line", "").alias("formatted"),
        F.filter("turns", lambda turn: turn["is_trained"])["span"].alias("loss_spans"),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return all text covered by the loss mask, unescaped and concatenated."""

    # UTF-32 is fixed-width, so a span is located in constant time; a string is rescanned from the start for each span.
    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substr(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
        return unescape(
            F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
        )

    def concat_spans(utf32: Column) -> Column:
        return F.array_join(
            F.transform(loss_spans, lambda span: extract_span(utf32, span)), ""
        )

    return F.transform(F.array(F.encode(formatted, "UTF-32")), concat_spans)[0]


def audit_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``format_conversations`` output and return counts and SHA-256 digests of its turns and loss text."""
    parsed = conversations.select(
        "conv_id",
        "formatted",
        template.parse(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def unescape(content: Column) -> Column:
    """Restore the original content by replacing each backslash escape with the character it escapes."""
    return F.regexp_replace(content, r"(?s)\\(.)", "$1")


def _escape(content: Column, characters: str) -> Column:
    return F.regexp_replace(content, characters, r"\\$0")


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _regex_literal(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _content_pattern(markers: tuple[str, ...]) -> str:
    plain_chars = rf"[^\\{_regex_literal(''.join(marker[0] for marker in markers))}]++"
    return rf"(?:{plain_chars}|\\.|(?!{'|'.join(map(_regex_literal, markers))})[^\\])*+"
