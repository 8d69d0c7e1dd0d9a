"""Extract main text by removing each site's template.

The first pass hashes the element subtrees of all pages and counts them per host. The second
pass removes from each page the subtrees that recur across its host.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealbook.llm import documents
from sealbook.llm.columns import extract_host, readable
from sealbook.llm.documents import NARROW_ROW_BYTES
from sealbook.llm.page_text import MainText, main_text
from sealbook.llm.page_tree import PageTree
from sealbook.llm.tasks import apply_udf
from sealbook.operators.joins import skew_join
from sealbook.operators.keys import first_per_key
from sealbook.scratch import materialize


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum number and fraction of a host's pages on which a subtree must appear.

    A subtree on at least `ample_pages` pages meets the threshold regardless of the fraction.
    """

    pages: int
    share: float
    ample_pages: int | None = None

    def __post_init__(self):
        if self.pages < 2 or not 0 < self.share <= 1:
            raise ValueError(
                "recurrence needs two pages or more, and a share above 0 up to 1"
            )
        if self.ample_pages is not None and self.ample_pages < self.pages:
            raise ValueError("the ample number of pages cannot be below the least")


# Outside the article, the threshold is low enough to catch section menus and rotating ads on
# any host.
AROUND_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=3, share=0.01, ample_pages=100)
INSIDE_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=5, share=0.8)

# Maximum number of subtrees for which a host's full template is joined to each of its pages.
MAX_BROADCAST_SUBTREES = 4096


def detect_site_templates(
    pages: DataFrame,
    around_threshold: RecurrenceThreshold = AROUND_ARTICLE_THRESHOLD,
    inside_threshold: RecurrenceThreshold = INSIDE_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return the `subtree` digests that make up the template of each `host`.

    A subtree is `recurring` if it meets `around_threshold` and `constant` if it meets
    `inside_threshold`. Pages are deduplicated by article text, so a widely mirrored article is
    not mistaken for a template.
    """
    fingerprint = apply_udf(
        _fingerprint_page, "article binary, subtrees array<bigint>", readable("html")
    )
    fingerprints = (
        pages.select(
            extract_host(F.col("url")).alias("host"), fingerprint.alias("outline")
        )
        .filter("host IS NOT NULL")
        .select("host", "outline.*")
    )
    # Append a null sentinel subtree to every page, so its count is the host's page count.
    subtree_counts = materialize(
        first_per_key(fingerprints, ["article", "host"], ["subtrees"])
        .selectExpr("host", "explode(array_append(subtrees, NULL)) AS subtree")
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min(around_threshold.pages, inside_threshold.pages))
    )
    host_page_counts = subtree_counts.filter("subtree IS NULL").selectExpr(
        "host", "pages AS host_pages"
    )

    def meets_threshold(threshold: RecurrenceThreshold) -> Column:
        required_pages = F.least(
            F.col("host_pages") * threshold.share, F.lit(threshold.ample_pages)
        )
        return F.col("pages") >= F.greatest(F.lit(threshold.pages), required_pages)

    return (
        skew_join(
            subtree_counts.filter("subtree IS NOT NULL"), host_page_counts, ["host"]
        )
        .withColumns(
            {
                "recurring": meets_threshold(around_threshold),
                "constant": meets_threshold(inside_threshold),
            }
        )
        .filter("recurring OR constant")
        .select("host", "subtree", "recurring", "constant")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, trust_markup: bool = True
) -> DataFrame:
    """Extract the main text of each page.

    Returns `page_id`, `url`, `text`, `n_chars` and the number of `template_blocks` removed.

    `templates` is the output of `detect_site_templates`, computed from `pages` by default. If
    `trust_markup` is set, boilerplate identified by markup hints is also removed; otherwise
    only recurrence is used. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines.

    Null, empty or textless HTML yields an empty string, and long or malformed HTML is parsed in
    full. A page without a host has no template. Duplicate rows each produce an output row but
    count once in template detection. Other columns are ignored, and empty input returns an
    empty result.
    """
    templates = materialize(
        detect_site_templates(pages) if templates is None else templates
    )
    pages_with_host = pages.select(
        "page_id", "url", "html", extract_host(F.col("url")).alias("host")
    )
    extracted = apply_udf(
        partial(_extract, trust_markup),
        "text string, template_blocks bigint",
        readable("html"),
        F.col("recurring"),
        F.col("constant"),
    )
    return (
        _with_templates(pages_with_host, templates)
        .select("page_id", "url", extracted.alias("main"))
        .selectExpr(
            "page_id",
            "url",
            "main.text",
            "bigint(length(main.text)) AS n_chars",
            "main.template_blocks",
        )
    )


def _with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each page to arrays that include all its `recurring` and `constant` subtree digests.

    Small templates are broadcast as per-host arrays. Otherwise each page's own subtrees are
    looked up with a sort-merge join, which supports templates of any size.
    """
    subtree_aggs = [
        F.collect_set(F.when(F.col(flag), F.col("subtree"))).alias(flag)
        for flag in ("recurring", "constant")
    ]
    template_sizes = templates.groupBy("host").agg(F.count("*").alias("subtrees"))
    estimated_bytes, max_subtrees = template_sizes.selectExpr(
        f"coalesce(sum({NARROW_ROW_BYTES} + length(host) + 16 * subtrees), 0)",
        "coalesce(max(subtrees), 0)",
    ).first()
    if (
        estimated_bytes <= documents.BROADCAST_BYTES
        and max_subtrees <= MAX_BROADCAST_SUBTREES
    ):
        return pages.join(
            F.broadcast(templates.groupBy("host").agg(*subtree_aggs)), "host", "left"
        )

    join_keys = ["host", "html_hash"]
    pages = pages.withColumn("html_hash", F.xxhash64("html"))
    subtrees = apply_udf(
        lambda html: _subtree_digests(PageTree(html)), "array<bigint>", readable("html")
    )
    page_subtrees = pages.select(*join_keys, F.explode_outer(subtrees).alias("subtree"))
    matched = skew_join(page_subtrees, templates.hint("merge"), ["host", "subtree"])
    return skew_join(
        pages,
        matched.groupBy(*join_keys).agg(*subtree_aggs).hint("merge"),
        join_keys,
        "left",
    )


def _subtree_digests(page: PageTree) -> list[int]:
    return sorted({element.digest for element in page.elements} - {None})


def _fingerprint_page(html: str | None) -> tuple[bytes, list[int]]:
    page = PageTree(html)
    return xxhash.xxh3_64_digest(main_text(page).text.encode()), _subtree_digests(page)


def _extract(
    trust_markup: bool, html: str | None, *template: np.ndarray | None
) -> MainText:
    recurring, constant = (
        () if digests is None else set(digests.tolist()) for digests in template
    )
    return main_text(PageTree(html), recurring, constant, trust_markup)
