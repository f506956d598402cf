"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimrisk.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    extract_loss_text,
)
from claimrisk.llm.queries import conversation_digests
from claimrisk.llm.queries_sql import CONVERSATION_DIGESTS
from tests.llm.corpora import run_duckdb_query
from tests.support import assert_same_rows, collect_by_key, physical_plan


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 1, "assistant", r"\### Assistant: </turn> ok"),
        (1, 0, "user", "a < b: #1\n"),
    ]
    row = format_conversations(turns(spark, rows)).first()
    escaped = r"\\###\ Assistant: </turn\> ok"
    assert (
        row.formatted
        == f"### user: a < b: #1\n</turn>\n### assistant: {escaped}</turn>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        escaped
    ]


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|im_start|>", "\n", "<|im_end|>"),
        ChatTemplate("[[", "]]", "$$"),
    ],
)
def test_round_trip_preserves_arbitrary_content(spark, template):
    rng = random.Random(5)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *"".join(markers),
        "\\",
        "\n",
        "\r",
        "$1",
        "\U0001f600",
        "\x00",
        "\ufeff",
        "assistant",
    ]

    def generate_content(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    conversations = {
        n: [
            (rng.choice(["assistant", generate_content(3)]), generate_content(8))
            for _ in range(4)
        ]
        for n in range(200)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    formatted = format_conversations(turns(spark, rows), template)
    parsed_columns = template.parse(F.col("formatted")), extract_loss_text(
        F.col("formatted"), F.col("loss_spans")
    )
    assert {
        n: (list(map(tuple, messages)), loss_text)
        for n, messages, loss_text in formatted.select(
            "conv_id", *parsed_columns
        ).collect()
    } == {
        n: (messages, "".join(text for role, text in messages if role == "assistant"))
        for n, messages in conversations.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = "#<\\ é</turn>" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        (1, 0, "user", "b"),
    ]
    edge_case_df = turns(spark, [*rows, (None, 0, "assistant", long_text)]).withColumns(
        {"source": F.lit(1), "part": F.lit(2)}
    )
    audits = collect_by_key(
        audit_conversations(format_conversations(edge_case_df)), "conv_id"
    )
    assert audits[1][1:4] == (
        4,
        hashlib.sha256(b"\n\nuser\nb\nuser\nb\nuser\nlast\n").hexdigest(),
        0,
    )
    assert audits[None][3:5] == (
        len(long_text),
        hashlib.sha256(long_text.encode()).hexdigest(),
    )
    assert audit_conversations(format_conversations(turns(spark, []))).count() == 0


def test_handles_conversation_with_many_turns(spark):
    turns_df = spark.range(60_000).selectExpr(
        "1L AS conv_id", "id AS turn", "'assistant' AS role", "'é\\\\' AS text"
    )
    row = audit_conversations(format_conversations(turns_df)).first()
    assert (row.n_turns, row.loss_sha256) == (
        60_000,
        hashlib.sha256("é\\".encode() * 60_000).hexdigest(),
    )


def test_long_conversation_is_split_into_parts(spark):
    turns_df = turns(spark, [(1, turn, "user", str(turn)) for turn in range(25)])
    parts = sorted(format_conversations(turns_df, turns_per_part=10).collect())
    assert [row.part for row in parts] == [0, 1, 2]
    assert (
        "".join(row.formatted for row in parts)
        == format_conversations(turns_df).first().formatted
    )


def test_sample_digests_match_duckdb_with_one_shuffle_and_no_python_udfs(
    spark, sample_dir
):
    digests = conversation_digests(spark, sample_dir)
    conversations = pq.read_table(f"{sample_dir}/conversations.parquet")
    plan = physical_plan(digests)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert_same_rows(
        digests.toArrow(),
        run_duckdb_query(CONVERSATION_DIGESTS, conversations=conversations),
    )


def test_turns_are_parsed_and_escaped_before_shuffle(spark):
    post_shuffle, pre_shuffle = physical_plan(
        format_conversations(turns(spark, [(1, 0, "user", "a")]))
    ).split("Exchange")
    assert (
        "regexp_extract_all" in pre_shuffle
        and "regexp_replace" in pre_shuffle
        and "regexp" not in post_shuffle
    )
