"""Tests for conversation formatting. All turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalpost.llm.chat import TurnSpan, format_conversations, locate_turns
from pedalpost.llm.chat_template import Message, parse_turns, render_turns, unescape
from tests.llm.support import table

SCHEMA = "conv_id bigint, turn int, role string, text string"
CONTROL_FRAGMENTS = st.sampled_from(
    ["\\", "<turn>", "</turn>", "<", "turn>", "\n", "a"]
)
ADVERSARIAL_TEXTS = st.lists(CONTROL_FRAGMENTS).map("".join)
CHAT = [Message("user", "hi"), Message("assistant", "[why] yes"), Message("user", "a")]


def masked(row):
    return [unescape(row.text[start:end]) for start, end in row.loss_spans]


def forgetful(messages):
    history = [(role, text.removeprefix("[why] ")) for role, text in messages[:-1]]
    return "".join(f"{role}: {text}\n" for role, text in [*history, messages[-1]])


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.builds(Message, ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), min_size=1, max_size=4
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_spans(messages):
    text, spans, rewrites_history = locate_turns(render_turns, messages)
    assert parse_turns(text) == messages
    assert text.count("<turn>") == text.count("</turn>") == len(messages)
    assert not rewrites_history
    for message, span in zip(messages, spans, strict=True):
        assert text[span.start : span.end] == render_turns([message])
        assert unescape(text[span.text_start : span.text_end]) == message.text


def test_parse_turns_rejects_malformed_text():
    with pytest.raises(ValueError):
        parse_turns("<turn>user\nnever closed")


def test_locates_spans_with_custom_template():
    def render_numbered(messages):
        return "^" + "".join(
            f"{n}.{role}: {text.upper()};" for n, (role, text) in enumerate(messages)
        )

    text, spans, rewrites_history = locate_turns(render_numbered, CHAT[:2])
    assert (text, rewrites_history) == ("^0.user: HI;1.assistant: [WHY] YES;", False)
    assert spans == [
        TurnSpan("user", 0, 9, 11, 12),
        TurnSpan("assistant", 12, 25, 34, 35),
    ]


def test_history_rewriting_template_is_flagged_and_has_correct_loss_spans(spark):
    rows = [(1, turn, *message) for turn, message in enumerate([*CHAT, CHAT[1]])]
    rows += [(2, turn, *message) for turn, message in enumerate(CHAT[:2])]
    formatted = format_conversations(table(spark, SCHEMA, rows), forgetful)
    long_conv, short_conv = formatted.sort("conv_id").collect()
    assert (long_conv.rewrites_history, masked(long_conv)) == (
        True,
        ["yes", "[why] yes"],
    )
    assert (short_conv.rewrites_history, masked(short_conv)) == (False, ["[why] yes"])


def test_turn_dropped_by_template_has_empty_span():
    def render_last_two(messages):
        return "".join(f"{text};" for _, text in messages[-2:]) + "END"

    text, spans, rewrites_history = locate_turns(render_last_two, CHAT)
    assert (text, rewrites_history) == ("[why] yes;a;END", True)
    assert [span[1:] for span in spans] == [
        (0, 0, 0, 0),
        (0, 0, 9, 10),
        (10, 10, 11, 15),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "🙂" * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, 2, None, "nobody"),
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", ""),
    ]
    null_id_conv, conv = (
        format_conversations(table(spark, SCHEMA, rows)).sort("conv_id").collect()
    )
    assert [text for _, text in parse_turns(conv.text)] == [
        "",
        "a",
        "a",
        "b",
        "nobody",
        "last",
    ]
    assert [turn.role for turn in conv.turns] == [
        "user",
        *["assistant"] * 3,
        "",
        "user",
    ]
    assert (masked(conv), masked(null_id_conv)) == (["a", "a", "b"], [long_text, ""])
    assert format_conversations(table(spark, SCHEMA, [])).collect() == []


@pytest.mark.parametrize("length", [40, 41])
def test_segments_concatenate_to_full_conversation(cluster, length):
    messages = [
        Message(("user", "assistant")[turn % 2], f"say {turn}")
        for turn in range(length)
    ]
    turns = table(
        cluster, SCHEMA, [(7, turn, *message) for turn, message in enumerate(messages)]
    )
    segments = format_conversations(turns, segment_turns=8).sort("segment").collect()
    assert [len(segment.turns) for segment in segments] == [8] * 5 + [1] * (length - 40)
    assert "".join(segment.text for segment in segments) == render_turns(messages)
    assert not any(segment.is_whole for segment in segments)
    assert sum(map(masked, segments), []) == [text for _, text in messages[1::2]]


def test_history_is_rewritten_across_segment_boundaries(cluster):
    messages = [
        Message(
            ("user", "assistant")[turn % 2], f"{'[why] ' * (turn in (3, 19))}say {turn}"
        )
        for turn in range(20)
    ]
    turns = table(
        cluster, SCHEMA, [(7, turn, *message) for turn, message in enumerate(messages)]
    )
    formatted = format_conversations(turns, forgetful, segment_turns=4, is_local=True)
    segments = formatted.sort("segment").collect()
    assert len(segments) == 5
    assert "".join(segment.text for segment in segments) == forgetful(messages)
    answers = [f"say {turn}" for turn in range(1, 19, 2)]
    assert sum(map(masked, segments), []) == [*answers, "[why] say 19"]
    assert segments[0].rewrites_history


def test_non_local_template_receives_full_conversation(spark):
    def render_numbered(messages):
        return "".join(
            f"{n}.{role}: {text};" for n, (role, text) in enumerate(messages)
        )

    messages = [
        Message(("user", "assistant")[turn % 2], f"say {turn}") for turn in range(70)
    ]
    turns = table(
        spark, SCHEMA, [(7, turn, *message) for turn, message in enumerate(messages)]
    )
    rows = format_conversations(turns, render_numbered).sort("segment").collect()
    assert "".join(row.text for row in rows) == render_numbered(messages)
    assert sum(map(masked, rows), []) == [text for _, text in messages[1::2]]
