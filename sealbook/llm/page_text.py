"""Extract a page's main text, given the subtrees that belong to its site's template.

Recurrence alone cannot detect boilerplate on a two-page site, or reader comments and ads that
vary between pages. Markup hints are also used to cover those cases.
"""

import re
from collections.abc import Collection, Iterable
from itertools import accumulate
from typing import NamedTuple

from sealbook.llm.page_tree import Element, PageTree

# Markup hints that identify boilerplate: tag names, ARIA roles, and words in a class or id.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner promo sponsor sponsored "
    "breadcrumb breadcrumbs menu nav navbar navigation pager pagination "
    "header masthead footer sidebar related "
    "consent cookie cookies form modal newsletter notice popup subscribe "
    "share sharing social comment comments replies reply".split()
)

# Modifier classes such as `has-sidebar` or `tag-cookies` do not identify an element's purpose.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class MainText(NamedTuple):
    """A page's extracted text and the number of template blocks removed."""

    text: str
    template_blocks: int


def main_text(
    page: PageTree,
    recurring: Collection[int] = (),
    constant: Collection[int] = (),
    trust_markup: bool = True,
) -> MainText:
    """Extract text, removing `recurring` subtrees outside the article and `constant` ones anywhere.

    Articles quote and copy each other, so a subtree inside an article only counts as template
    content if it appears on nearly every page.
    """
    in_recurring = _count_covering_elements(
        page, (e for e in page.elements if e.digest in recurring)
    )
    in_constant = _count_covering_elements(
        page, (e for e in page.elements if e.digest in constant)
    )
    in_boilerplate, in_article = (
        _classify_runs_by_markup(page)
        if trust_markup
        else (_count_covering_elements(page, []), None)
    )
    if not in_article:
        in_article = _count_covering_elements(
            page, _find_densest_subtree(page, map(max, in_recurring, in_boilerplate))
        )

    lines, template_blocks = [], 0
    for block in page.blocks:
        if (
            in_constant[block.first]
            or in_recurring[block.first]
            and not in_article[block.first]
        ):
            template_blocks += 1
        else:
            runs = (
                page.runs[i]
                for i in range(block.first, block.end)
                if not in_boilerplate[i]
            )
            lines.append(" ".join("".join(runs).split()))
    return MainText("\n".join(filter(None, lines)), template_blocks)


def _count_covering_elements(page: PageTree, elements: Iterable[Element]) -> list[int]:
    """Count how many of the given elements contain each text run."""
    deltas = [0] * (len(page.runs) + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return list(accumulate(deltas))


def _cumulative_char_counts(page: PageTree, exclude_mask: Iterable[int]) -> list[int]:
    return [
        0,
        *accumulate(
            0 if excluded else len(run)
            for run, excluded in zip(page.runs, exclude_mask)
        ),
    ]


def _find_densest_subtree(page: PageTree, exclude_mask: Iterable[int]) -> list[Element]:
    """Infer the article as the smallest multi-block subtree with over half the remaining text."""
    char_offsets = _cumulative_char_counts(page, exclude_mask)
    candidates = (
        e
        for e in page.elements
        if 2 * (char_offsets[e.end] - char_offsets[e.first]) > char_offsets[-1]
    )
    smallest = next((element for element in candidates if len(element.parts) > 1), None)
    return [smallest] if smallest and smallest.tag not in ("body", "html") else []


def _classify_runs_by_markup(page: PageTree) -> tuple[list[int], list[int] | None]:
    """Return per-run boilerplate and article masks. The latter is None if no article is labelled."""
    tagged = [element for element in page.elements if element.tag]
    articles = [element for element in tagged if element.tag == "article"]
    main_elements = [e for e in tagged if "main" in (e.tag, e.attributes.get("role"))]
    in_content = _count_covering_elements(page, articles + main_elements)
    boilerplate_elements = [
        e for e in tagged if _is_boilerplate(e, bool(in_content[e.first]))
    ]

    # A form or layout container may wrap the whole article, with its heading and most of the text.
    char_offsets = _cumulative_char_counts(page, _count_covering_elements(page, []))
    main_or_h1_counts = [
        0,
        *accumulate(
            _count_covering_elements(
                page, [*main_elements, *(e for e in tagged if e.tag == "h1")]
            )
        ),
    ]
    in_boilerplate = _count_covering_elements(
        page,
        (
            element
            for element in boilerplate_elements
            if element.tag not in ("div", "form", "section", "table", "td")
            or main_or_h1_counts[element.end] == main_or_h1_counts[element.first]
            or 2 * (char_offsets[element.end] - char_offsets[element.first])
            <= char_offsets[-1]
        ),
    )
    for candidates in (articles, main_elements):
        if content_elements := [
            e for e in candidates if not all(in_boilerplate[e.first : e.end])
        ]:
            in_article = _count_covering_elements(page, content_elements)
            return [
                is_boilerplate or not is_article
                for is_boilerplate, is_article in zip(in_boilerplate, in_article)
            ], in_article
    return in_boilerplate, None


def _is_boilerplate(element: Element, in_content: bool) -> bool:
    tag, attributes = element.tag, element.attributes
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    if (
        tag in ("html", "body", "main")
        or not attributes
        and tag not in BOILERPLATE_WORDS
    ):
        return False
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style") or ""):
        return True
    names = _MODIFIER_CLASS.sub(
        "", f"{tag} {attributes.get('class')} {attributes.get('id')}"
    )
    matched_words = BOILERPLATE_WORDS.intersection(
        map(str.lower, _NAME_WORD.findall(names))
    )
    # Keep a header inside the article, since it contains the title.
    return bool(matched_words - {"header"} if in_content else matched_words)
