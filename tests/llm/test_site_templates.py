"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sealbook.llm.page_text import main_text
from sealbook.llm.page_tree import PageTree
from sealbook.llm.queries import page_texts
from sealbook.llm.site_templates import extract_main_text
from sealbook.llm.tables import PAGES
from tests.comparing import collect_rows
from tests.llm.building import LONG_TEXT, records, table

FRAGMENTS = (
    "<p> </p> <html> </html> <article> <li> <svg> </svg> <br/> <div/> <b> </b> <td> <![ <!-- < > "
    "&# x <script> </script> <nav> <form> <h1> <? ' <a\nclass>"
).split(" ")


def make_unlabelled_page(page_id, *paragraphs):
    """Build a page with no semantic markup identifying the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<body><div id="t{page_id}"><ul><li><a href="/{page_id}">Home</a><li>About</ul></div>'
        f"<div>Offer {page_id % 3}</div><div>{body}<p>Tell a friend</p></div>All ours</body>"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a\n  <b>b</b>c &amp;&#233;&#x1F680;<p> d<br>e", "a bc &é🚀\nd\ne"),
        (
            "<title>t</title><style>p{}</style><script>'</p><p>'</script><!-- <p>c -->x",
            "x",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><dl><dt>d<dd>e</dl>", "a\nb\nc\nd\ne"),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        (
            'x<article><header><h1>T</h1></header>a <i class="ad">buy</i>b</article>y',
            "T\na b",
        ),
        ('<main><p>a</p><div id="userComments"><article>c</article></div></main>', "a"),
        (
            '<div class="has-sidebar"><p>a<p hidden>h<p style="display: none">h</div>',
            "a",
        ),
        (
            '<form><div role="navigation">n</div><h1>Title</h1><p>Article</form>',
            "Title\nArticle",
        ),
        ("</p></div></b>1 < 2 <![odd]> <b><p>a</b>b", "1 < 2\nab"),
        ("<div>" * 20_000 + "deep" + "<a " * 200_000, "deep"),
        (
            "<P TITLE='a > b' Class=x>a<svg/>b<svg><text>c</svg><SCRIPT>d</Script >e",
            "abe",
        ),
        ("&#" + "9" * 5_000 + ";", "\ufffd"),
    ],
    ids=range(12),
)
def test_extracts_visible_main_text_from_single_page(markup, text):
    assert main_text(PageTree(markup)).text == text


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = main_text(PageTree("".join(fragments))).text
    assert all(line and line == line.strip() for line in text.splitlines())


@pytest.mark.parametrize("broadcast", [True, False])
def test_frequency_based_template_removal_preserves_shared_content(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")

    def make_article(page_id):
        unique_lines = [
            f"Title {page_id}",
            f"The story that page number {page_id} has to tell.",
        ]
        return unique_lines + ["A much quoted line."] * (page_id % 2)

    large_site = [
        (n, f"https://BIG.example:80/{n}", make_unlabelled_page(n, *make_article(n)))
        for n in range(30)
    ]
    duplicates = [
        (n, f"http://big.example/{n}", make_unlabelled_page(0, *make_article(0)))
        for n in range(30, 300)
    ]
    small_site = [(300, "http://small.example/", make_unlabelled_page(0, "Story"))]
    result_df = extract_main_text(
        table(spark, PAGES, large_site + duplicates + small_site), trust_markup=False
    )
    assert collect_rows(result_df, "page_id", "text", "template_blocks") == [
        *((n, "\n".join(make_article(n if n < 30 else 0)), 5) for n in range(300)),
        (300, "Home\nAbout\nOffer 0\nStory\nTell a friend\nAll ours", 0),
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_removes_menu_from_small_section_of_large_host(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")

    def make_article(page_id):
        return f"Title {page_id}\nThe story that page number {page_id} has to tell."

    menus = ["Section menu"] * 100 + ["Rare line"] * 99 + [""] * 10_000
    bodies = (
        f"{menu}<div><p>{make_article(n).replace('\n', '<p>')}"
        for n, menu in enumerate(menus)
    )
    rows = [(n, "http://big.example", body) for n, body in enumerate(bodies)]
    actual = collect_rows(
        extract_main_text(table(spark, PAGES, rows)), "page_id", "text"
    )
    assert actual == [
        (n, "Rare line\n" * (100 <= n < 199) + make_article(n))
        for n in range(len(rows))
    ]


def test_extracted_text_matches_sample_articles(spark, large_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article)
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return page["page_id"], page["url"], text, len(text)

    actual = collect_rows(page_texts(spark, large_dir))
    assert [row[:4] for row in actual] == sorted(
        map(build_expected_row, records(large_dir, PAGES))
    )
    assert any(template_blocks for *_, template_blocks in actual)


def test_returns_text_for_every_edge_case_row(spark):
    rows = [
        (None, None, "a"),
        (1, "", None),
        (2, "::", ""),
        *[(3, "http://a.example", "<p>b")] * 9,
    ]
    rows += [(4, "http://a.example", LONG_TEXT.replace("\n", "<p>"))]
    actual = collect_rows(
        extract_main_text(table(spark, PAGES, rows, clashing=True)), "page_id", "text"
    )
    assert actual == [(None, "a"), (1, ""), (2, ""), *[(3, "b")] * 9, (4, LONG_TEXT)]
    assert extract_main_text(table(spark, PAGES, [])).collect() == []
