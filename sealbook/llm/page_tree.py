"""Parse a web page into runs of visible text and the element subtrees that contain them."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li "
    "main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without content, and elements whose content is not rendered as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Elements implicitly closed by each start tag, innermost first. Any block also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Unterminated tokens extend to the end of the page, so no input is scanned twice.
_TOKEN = re.compile(
    r"""([^<]++ | <(?![a-z/!?]))                                        # text
      | <(script|style|textarea)(?=[\s/>]) .*? (?:</\2[^>]*+>? | \Z)    # raw content
      | <(/?)([a-z][^\s/>]*+) ((?:=\s*"[^"]*+"? | =\s*'[^']*+'? | [^>])*+) >?    # tag
      | <!-- .*? (?:--> | \Z) | <[^>]*+>?                               # comment or declaration
    """,
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# References this long are not valid code points and can exceed Python's integer parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the text runs from `first` (inclusive) to `end` (exclusive).

    `path` hashes the block tag names from the root to this element. A block with text also has
    a `digest` of its subtree. The digest excludes attributes, so tracking ids and highlighted
    links do not affect it.
    """

    tag: str
    attributes: dict[str, str]
    path: int
    first: int
    end: int = 0
    digest: int | None = None
    parts: list[int] = field(default_factory=list)


class PageTree:
    """A leniently parsed HTML page that accepts any input.

    Unclosed tags are closed with their parent, and unmatched end tags are ignored. `elements`
    lists the elements that contain text, in post-order. It includes `blocks`, the spans of text
    between two block tags.
    """

    def __init__(self, html: str | None):
        super().__init__()
        self.runs: list[str] = []
        self.blocks: list[Element] = []
        self.elements: list[Element] = []
        self.declared_language: str | None = None
        self._open = [Element("html", {}, 0, 0)]
        self._open_blocks = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._unshown = self._block_start = 0
        html = _OVERLONG_CHAR_REFERENCE.sub(
            "\ufffd", (html or "").removeprefix("\ufeff")
        )
        for text, _, closing, tag, attributes in _TOKEN.findall(html):
            if text:
                self._add_text(unescape(text))
            elif closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._close_from(0)

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag in ("html", "meta"):
            self._note_language(tag, attributes)
        if is_block := tag in BLOCK_TAGS and not self._unshown:
            self._end_block()
            for implied_end_tag in (
                ("p", *IMPLIED_END_TAGS.get(tag, ())) if tag != "br" else ()
            ):
                if self._open[self._open_blocks[-1]].tag == implied_end_tag:
                    self._close_from(self._open_blocks[-1])
        if tag in VOID_TAGS or tag == "svg" and raw_attributes.endswith("/"):
            return
        path = self._open[-1].path
        if is_block:
            self._open_blocks.append(len(self._open))
            path = _digest(tag, path)
        self._depths[tag].append(len(self._open))
        self._open.append(Element(tag, attributes, path, len(self.runs)))
        self._unshown += tag in NON_TEXT_TAGS

    def _end_tag(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (
            tag in BLOCK_TAGS
            or tag in NON_TEXT_TAGS
            or depths[-1] > self._open_blocks[-1]
        ):
            self._close_from(depths[-1])
        elif tag in BLOCK_TAGS and not self._unshown:
            self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._unshown and (len(self.runs) > self._block_start or text.strip()):
            self.runs.append(text)

    def _note_language(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "html":
            language = attributes.get("lang") or attributes.get("xml:lang")
        else:
            name = attributes.get("http-equiv") or attributes.get("property") or ""
            is_language_meta = name.lower() in ("content-language", "og:locale")
            language = attributes.get("content") if is_language_meta else None
        self.declared_language = self.declared_language or language

    def _end_block(self) -> None:
        start, self._block_start = self._block_start, len(self.runs)
        if start < len(self.runs):
            parent = self._open[self._open_blocks[-1]]
            digest = _digest("".join(self.runs[start:]).strip(), parent.path)
            self.blocks.append(
                Element("", {}, parent.path, start, len(self.runs), digest)
            )
            self.elements.append(self.blocks[-1])
            parent.parts.append(digest)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if self._open_blocks[-1] == len(self._open) - 1:
                self._end_block()
                self._open_blocks.pop()
                self._seal(element)
            self._open.pop()
            del self._depths[element.tag][-1:]
            self._unshown -= element.tag in NON_TEXT_TAGS
            element.end = len(self.runs)
            if element.first < element.end:
                self.elements.append(element)

    def _seal(self, element: Element) -> None:
        """Set the subtree digest. A wrapper reuses its only child's to avoid double counting."""
        if child_digests := element.parts:
            element.digest = (
                child_digests[0]
                if len(child_digests) == 1
                else _digest(str(child_digests), element.path)
            )
            if self._open_blocks:
                self._open[self._open_blocks[-1]].parts.append(element.digest)


def _digest(text: str, seed: int) -> int:
    """Hash the text to 63 bits so that the result fits in a signed long."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
