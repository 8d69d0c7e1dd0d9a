"""The default chat template: each turn is `### role: text</turn>` followed by a newline.

Anything that could be mistaken for a delimiter is backslash-escaped, which prevents turn
injection and makes parsing lossless.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

_ESCAPES = (("\\", "\\\\"), ("##", "#\\#"), ("</turn>", "<\\/turn>"))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:\\.|[^\\:])*+): (.*)", re.DOTALL)
_TURN_END = "</turn>\n"


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape text so it contains no `###` or `</turn>` delimiters. Reversed by `unescape`."""
    for raw, escaped in _ESCAPES:
        text = text.replace(raw, escaped)
    return text


def unescape(text: str) -> str:
    """Remove backslash escapes to restore the original text."""
    return _ESCAPED.sub(r"\1", text)


def render(turns: Sequence[Turn]) -> str:
    """Render turns as a single string."""
    return "".join(
        f"### {escape(role).replace(':', '\\:')}: {escape(text)}{_TURN_END}"
        for role, text in turns
    )


def parse(formatted: str) -> list[Turn]:
    """Parse the output of `render` back into turns. Raise `ValueError` if it is malformed."""
    *segments, remainder = formatted.split(_TURN_END)
    matches = [_TURN.fullmatch(segment) for segment in segments]
    if remainder or not all(matches):
        raise ValueError("the text is not a sequence of whole turns")
    return [Turn(*map(unescape, match.groups())) for match in matches]
