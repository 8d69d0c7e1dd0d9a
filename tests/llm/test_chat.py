"""Tests for chat formatting. All chat turns are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from sealbook.llm.chat import format_conversations
from sealbook.llm.chat_spans import render_with_spans
from sealbook.llm.chat_template import Turn, parse, render, unescape
from sealbook.llm.tables import CONVERSATIONS
from tests.llm.building import LONG_TEXT, table

MARKUP_FRAGMENTS = [
    "#",
    "### ",
    "assistant",
    ": ",
    "</turn>",
    "<",
    "/turn>",
    "\\",
    "\n",
    "a",
    "b",
    "🚀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=8).map("".join)
THINKING_TURNS = [Turn("user", "q"), Turn("assistant", "<think>hm</think>yes")] * 2


def extract_span_texts(rendering):
    return [
        rendering.output[span.text_start : span.text_end] for span in rendering.spans
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=5))
def test_adversarial_text_cannot_inject_turns_or_shift_spans(turns):
    rendering = render_with_spans(render, turns)
    assert parse(rendering.output) == turns and not rendering.rewriting_turns
    assert (
        rendering.output.count("###") == rendering.output.count("</turn>") == len(turns)
    )
    assert list(map(unescape, extract_span_texts(rendering))) == [
        turn.text for turn in turns
    ]
    rendered_turns = [
        rendering.output[span.start : span.end] for span in rendering.spans
    ]
    assert rendered_turns == [render([turn]) for turn in turns]


def test_stripped_reasoning_is_detected_and_text_spans_stay_correct():
    def template(turns):
        history = [re.sub("<think>.*</think>", "", turn.text) for turn in turns[:-1]]
        return "".join(f"[{text}]" for text in [*history, turns[-1].text])

    rendering = render_with_spans(template, THINKING_TURNS)
    assert rendering.rewriting_turns == [2]
    assert extract_span_texts(rendering) == ["q", "yes", "q", "<think>hm</think>yes"]
    assert [span.start for span in rendering.spans] == [0, None, None, 11]


def test_end_marker_and_dropped_turn_are_detected_as_history_rewrites():
    with_end_marker = render_with_spans(
        lambda turns: render(turns) + "<end>", THINKING_TURNS
    )
    assert with_end_marker.rewriting_turns == [1, 2, 3]
    assert extract_span_texts(with_end_marker) == [turn.text for turn in THINKING_TURNS]
    windowed = render_with_spans(lambda turns: render(turns[-3:]), THINKING_TURNS)
    assert windowed.rewriting_turns == [3] and windowed.spans[0] == (None,) * 4


@pytest.mark.parametrize("short_context", [True, False])
@pytest.mark.parametrize("broadcast", [True, False])
def test_long_conversation_parts_concatenate_to_full_output(
    spark, request, broadcast, short_context
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")

    def template(turns):
        rendered_turns = (
            f"{'<>'[i % 2]}{turns[0].text}:{turn.text};" for i, turn in enumerate(turns)
        )
        return "<s>" + "".join(rendered_turns)

    turns = [Turn(["user", "assistant"][i % 2], f"t{i}") for i in range(45)]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)] + [(2, 0, "user", "hi")]
    reversed_df = table(spark, CONVERSATIONS, rows[::-1])
    result_df = format_conversations(
        reversed_df, template, turns_per_part=4, short_context=short_context
    )
    *parts, short_conv = sorted(result_df.collect())
    assert [(part.part, part.whole) for part in parts] == [
        (n, False) for n in range(12)
    ]
    assert "".join(part.formatted for part in parts) == template(turns)
    loss_texts = [
        p.formatted[s.text_start : s.text_end] for p in parts for s in p.spans if s.loss
    ]
    assert loss_texts == [turn.text for turn in turns[1::2]]
    assert (short_conv.whole, short_conv.formatted, short_conv.rewrites_history) == (
        True,
        "<s><hi:hi;",
        False,
    )


def make_long_conversation(spark):
    turns = [Turn(["user", "assistant"][i % 2], f"t{i}") for i in range(300)]
    return turns, table(
        spark, CONVERSATIONS, [(1, i, *turn) for i, turn in enumerate(turns)]
    )


def test_turn_numbering_continues_across_parts(spark):
    def template(turns):
        return "".join(f"{i}. {turn.text}\n" for i, turn in enumerate(turns))

    turns, df = make_long_conversation(spark)
    first, second = sorted(format_conversations(df, template).collect())
    assert first.formatted + second.formatted == template(turns)
    assert second.formatted.startswith("256. t256") and not second.rewrites_history
    with pytest.raises(PythonException, match="short context"):
        format_conversations(df, template, short_context=True).collect()


def test_detects_history_truncation_after_many_turns(spark):
    turns, df = make_long_conversation(spark)
    actual = format_conversations(df, lambda turns: render(turns[-280:])).collect()
    assert [(row.whole, row.rewrites_history) for row in actual] == [(True, True)]
    assert parse(actual[0].formatted) == turns[20:]
    loss_texts = [
        actual[0].formatted[s.text_start : s.text_end]
        for s in actual[0].spans
        if s.loss
    ]
    assert loss_texts == [turn.text for turn in turns[21::2]]


def test_edge_case_turns_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        *[(1, 2, None, "twice")] * 2,
        (None, 0, "assistant", LONG_TEXT),
    ]
    actual = format_conversations(
        table(spark, CONVERSATIONS, rows, clashing=True)
    ).collect()
    duplicate = ("", "twice")
    assert {row.conv_id: parse(row.formatted) for row in actual} == {
        1: [
            ("user", "a"),
            ("user", "b"),
            ("assistant", ""),
            duplicate,
            duplicate,
            ("user", "last"),
        ],
        None: [("assistant", LONG_TEXT)],
    }
    assert format_conversations(table(spark, CONVERSATIONS, [])).collect() == []
