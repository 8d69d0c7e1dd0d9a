"""Locate each turn in the output of a chat template, treating the template as a black box."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from sealbook.llm.chat_template import Turn

Template = Callable[[Sequence[Turn]], str]


class Span(NamedTuple):
    """Code point offsets of a turn and of the text within it. Unknown offsets are `None`."""

    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None


class Rendering(NamedTuple):
    """Template output, per-turn spans, and the indices of turns that changed earlier output."""

    output: str
    spans: list[Span]
    rewriting_turns: list[int]


def render_with_spans(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render turns incrementally, using the output each turn appends as its span.

    If the previous output is not a prefix of the new one, the template has rewritten history.
    Affected turns lose their outer span, and their texts are located in the final output.
    """
    output, spans, rewriting_turns = "", [], []
    for index in range(len(turns)):
        prev_output, output = output, template(turns[: index + 1])
        start: int | None = len(prev_output)
        if not output.startswith(prev_output):
            rewriting_turns.append(index)
            prefix_len, start = _common_prefix_length(prev_output, output), None
            spans = [
                span if span and span.end <= prefix_len else None for span in spans
            ]
        text_span = _find_text_span(template, turns[: index + 1], index, output)
        spans.append(Span(start, len(output), *text_span))
    spans = [
        span or Span(None, None, *_find_text_span(template, turns, index, output))
        for index, span in enumerate(spans)
    ]
    return Rendering(output, spans, rewriting_turns)


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple[int | None, int | None]:
    """Locate a turn's text by substituting two probe strings and diffing the rendered outputs."""
    output_a, output_b = (
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])
        for probe in "ab"
    )
    start = _common_prefix_length(output_a, output_b)
    suffix_len = _common_prefix_length(output_a[start:][::-1], output_b[start:][::-1])
    affixes_match = output.startswith(output_a[:start]) and output.endswith(
        output_a[len(output_a) - suffix_len :], start
    )
    return (
        (start, len(output) - suffix_len)
        if affixes_match and output_a != output_b
        else (None, None)
    )


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )
