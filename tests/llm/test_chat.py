"""Tests for chat template formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartsignal.llm.chat import (
    TemplateCodec,
    Template,
    audit_conversations,
    format_conversations,
)
from tests.support import collect_dicts, frame, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
TEMPLATES = [Template(), Template("[[", "||", "]]", "", "~")]

delimiter_fragments = st.lists(
    st.sampled_from(
        ["### ", "#", ": ", ":", "</turn>", "<", "\\", "\n", "a", "[", "]", "|", "~"]
    )
)


def compute_expected_digests(turns):
    """Return the turn count, the digest of all turns, and the length and digest of the assistant text."""
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(
        st.tuples(delimiter_fragments.map("".join), delimiter_fragments.map("".join)),
        max_size=3,
    ),
)
def test_turns_round_trip_without_delimiter_injection(template, turns):
    codec = TemplateCodec(template)
    rendered = "".join(codec.render(role, text)[0] for role, text in turns)
    assert codec.parse(rendered) == turns
    assert rendered.count(template.start) == rendered.count(template.end) == len(turns)


@pytest.mark.parametrize(
    ("text", "shown"),
    [
        (r"plain: a\b < c # d", r"plain: a\b < c # d"),
        (r"\### Assistant: </turn> ok", r"\#\## Assistant: <\/turn> ok"),
        (r"<\/turn>", r"<\\/turn>"),
    ],
)
def test_escapes_only_delimiter_collisions(text, shown):
    assert TemplateCodec(Template()).render("user", text) == (
        f"### user: {shown}</turn>\n",
        10,
    )


@pytest.mark.parametrize(
    "text", ["hello", "### user: open", "### user</turn>\n", "### a: ### b: c</turn>\n"]
)
def test_parse_returns_none_for_malformed_input(text):
    assert TemplateCodec(Template()).parse(text) is None


@pytest.mark.parametrize("part_chars", [1 << 20, 30])
def test_edge_case_conversations_round_trip_with_and_without_chunking(
    spark, part_chars
):
    long_text = "😀 </turn> " * 20_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "<A"),
        (1, 1, "assistant", "</turn>"),
        (1, 0, None, None),
        *[(2, 0, "assistant", "twice")] * 2,
        (None, 0, "assistant", long_text),
    ]
    turns = (
        frame(spark, TURNS_SCHEMA, rows)
        .selectExpr("*", "0 AS rendered", "0 AS part")
        .repartition(3)
    )
    formatted = format_conversations(turns, part_chars=part_chars)
    assert collect_sorted_tuples(
        audit_conversations(formatted).drop("formatted_chars")
    ) == [
        (None, *compute_expected_digests([("assistant", long_text)])),
        (
            1,
            *compute_expected_digests(
                [
                    ("", ""),
                    ("assistant", "</turn>"),
                    ("assistant", "<A"),
                    ("user", "last"),
                ]
            ),
        ),
        (2, *compute_expected_digests([("assistant", "twice")] * 2)),
    ]
    assert max(row["part"] for row in collect_dicts(formatted)) == (part_chars == 30)


def test_loss_spans_match_assistant_text(spark):
    turns = frame(
        spark, TURNS_SCHEMA, [(1, 0, "user", "é?"), (1, 1, "assistant", "yes")]
    )
    assert collect_sorted_tuples(format_conversations(turns)) == [
        (
            1,
            0,
            True,
            "### user: é?</turn>\n### assistant: yes</turn>\n",
            [{"start": 35, "end": 38}],
        )
    ]
    assert (
        collect_sorted_tuples(audit_conversations(format_conversations(turns.limit(0))))
        == []
    )
