import hashlib
import re

from pyspark.sql import functions as F

from sealbook.llm.merkle import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from sealbook.operators.frames import from_records
from tests.comparing import get_executed_plan, collect_rows
from tests.llm.building import LONG_TEXT, documents, make_edge_case_documents

LINES = [f"Line {i}. It ends here." for i in range(60)]


def digest(level, parts):
    return hashlib.sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()


def reference_merkle_root(text):
    sections = [[]]
    for line in (text or "").split("\n"):
        sentences = filter(None, re.findall("[^.!?。！？]{0,200}[.!?。！？]* ?", line))
        sections[-1].append(
            digest(
                "paragraph", (digest("sentence", sentence) for sentence in sentences)
            )
        )
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "document", (digest("section", section) for section in sections if section)
    )


def versions(spark, pairs):
    rows = (
        {"doc_id": doc_id, "old": old, "new": new}
        for doc_id, (old, new) in enumerate(pairs)
    )
    df = from_records(spark, rows, "doc_id bigint, old string, new string")
    return df.withColumns(
        {f"{side}_tree": merkle_tree(F.col(side)) for side in ("old", "new")}
    )


def test_merkle_roots_match_reference_for_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    result_df = fingerprint_documents(docs_df).select("text", "fingerprint", "`a.b`")
    assert collect_rows(result_df) == [
        (text, reference_merkle_root(text), "own")
        for (text,) in collect_rows(docs_df, "text")
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_whitespace_differences_change_merkle_root(spark):
    texts = [
        "",
        "\n",
        "\n\n",
        "a. b",
        "a.b",
        "a.  b",
        "a.\nb",
        "a. \nb",
        "a.\n\nb",
        "a. b ",
    ]
    roots_df = fingerprint_documents(documents(spark, texts)).select("fingerprint")
    assert roots_df.distinct().count() == len(texts)


def test_similarity_is_fraction_of_shared_sentences(spark):
    pairs = [
        (None, ""),
        ("", "a"),
        ("a\n\nb", "c\n\nd"),
        ("a. b. c.", "a. b. d."),
        ("\n", ""),
    ]
    similarity = tree_similarity(F.col("old_tree"), F.col("new_tree"))
    assert collect_rows(versions(spark, pairs), "doc_id", similarity) == [
        *enumerate([1, 0, 0, 0.5, 0])
    ]


def test_similarity_handles_text_without_spaces_or_punctuation(spark):
    unpunctuated = "".join(f"{i:04}" for i in range(200))
    pairs = [("一。二。三。", "一。二。四。"), (unpunctuated, unpunctuated[:-1] + "🚀")]
    similarity = tree_similarity(F.col("old_tree"), F.col("new_tree"))
    assert collect_rows(versions(spark, pairs), "doc_id", similarity) == [
        (0, 0.5),
        (1, 0.6),
    ]


def test_edits_are_located_by_paragraph(spark):
    edited = [
        LINES,
        [*LINES[:3], "New.", *LINES[3:40], "Changed.", *LINES[41:]],
        [*LINES[:20], *LINES[21:]],
        [LINES[50], *LINES[1:50], LINES[0], *LINES[51:]],
        [*LINES, LINES[0]],
    ]
    pairs = [("\n".join(LINES), "\n".join(lines)) for lines in edited]
    versions_df = versions(spark, [*pairs, (LONG_TEXT, LONG_TEXT + "\nMore.")])
    assert collect_rows(locate_edits(versions_df.union(versions_df))) == [
        (1, "added", 3),
        (1, "added", 41),
        (1, "removed", 40),
        (2, "removed", 20),
        (3, "moved", 0),
        (3, "moved", 50),
        (4, "added", 60),
        (5, "added", LONG_TEXT.count("\n") + 1),
    ]


def test_locate_edits_handles_null_trees_and_ids(spark):
    versions_df = versions(spark, [("a", "b\nc")]).selectExpr(
        "bigint(NULL) AS doc_id", "IF(false, old_tree, NULL) AS old_tree", "new_tree"
    )
    assert collect_rows(locate_edits(versions_df)) == [
        (None, "added", 0),
        (None, "added", 1),
    ]
    assert locate_edits(versions(spark, [])).collect() == []
