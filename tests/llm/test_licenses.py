import random
import re

import pytest

from sealbook.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from sealbook.llm.licenses import find_license_spans, scan_licenses
from sealbook.llm.queries import document_licenses
from tests.comparing import assert_same_table, get_executed_plan, collect_rows
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    run_reference_sql,
)

WORDS = [f"w{i}" for i in range(40)]
SYNTHETIC_TEMPLATES = [
    LicenseTemplate("made-up", " ".join(WORDS)),
    LicenseTemplate("short", "solo"),
]


def count_words(text):
    return len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or ""))


def test_license_name_positions_match_reference_sql_without_python_udfs(
    spark, sample_dir
):
    result_df = document_licenses(spark, sample_dir)
    expected = run_reference_sql(sample_dir, "license_names")
    assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)
    plan = get_executed_plan(result_df).partition("Initial Plan")[0]
    assert (
        not re.search("Python|Arrow|NestedLoop|Cartesian", plan)
        and plan.count("FileScan") == 1
    )


def test_counts_all_license_name_occurrences_and_ignores_near_misses(spark):
    texts = [
        "MIT License mit-license,MIT_LICENSE; the GNU Lesser General\nPublic License",
        "submit license, mit licenses, general public, apache. é license, MİT license",
        f"{LONG_TEXT} Apache License",
        "Licensed under CC BY-NC 4.0.",
    ]
    n_words = count_words(LONG_TEXT)
    assert collect_rows(scan_licenses(documents(spark, texts))) == [
        (0, 12, 4, 0, 9, "gpl,mit", "gpl,lgpl,mit", 1.0),
        (1, 11, 0, None, None, "", "", 0.0),
        (2, n_words + 2, 1, n_words, n_words, "apache", "apache", 1.0),
        (3, 7, 0, None, None, "", "cc-by-nc", 1.0),
    ]


def test_fuzzy_matches_are_merged_across_diagonals_and_verified(spark):
    variants = [
        ["x", "y", *WORDS, *WORDS],
        [*WORDS[:10], "x", "y", *WORDS[10:20], *WORDS[21:30], "z", *WORDS[31:]],
        WORDS[:32],
        WORDS[:31],
        [*WORDS[20:], *WORDS[:20]],
        [
            word
            for i in range(0, 40, 8)
            for word in WORDS[i + 4 : i + 8] + WORDS[i : i + 4]
        ],
        ["a", "solo"],
    ]
    spans_df = find_license_spans(
        documents(spark, map(" ".join, variants)), SYNTHETIC_TEMPLATES
    )
    assert collect_rows(spans_df) == [
        (0, "made-up", 2, 42, 1.0),
        (0, "made-up", 42, 82, 1.0),
        (1, "made-up", 0, 41, 37 / 41),
        (2, "made-up", 0, 32, 0.8),
        (6, "short", 1, 2, 1.0),
    ]


def test_adjacent_fragments_do_not_hide_or_extend_match(spark):
    variants = [
        WORDS + WORDS[-4:] * 3,
        WORDS[:4] * 3 + WORDS,
        WORDS + WORDS[-3:] * 20 + WORDS,
        WORDS[-3:] * 20_000,
        WORDS[:20] + ["x"] * 10 + WORDS[20:],
    ]
    spans_df = find_license_spans(
        documents(spark, map(" ".join, variants)), SYNTHETIC_TEMPLATES
    )
    assert collect_rows(spans_df, "doc_id", "start", "end", "similarity") == [
        (0, 0, 40, 1.0),
        (1, 12, 52, 1.0),
        (2, 0, 40, 1.0),
        (2, 100, 140, 1.0),
        (4, 0, 50, 0.8),
    ]


def test_detects_each_notice_in_code_comment_with_one_word_changed(spark):
    texts = [
        notice.text.replace(" the ", " thy ", 1).replace(" ", "\n * ")
        for notice in NOTICE_TEMPLATES
    ]
    actual = collect_rows(scan_licenses(documents(spark, texts)), "doc_id", "labels")
    assert actual == [
        (doc_id, notice.label) for doc_id, notice in enumerate(NOTICE_TEMPLATES)
    ]


def test_score_counts_unchanged_words_between_edits_and_near_boundaries(spark):
    # The edits to this notice are synthetic.
    words = re.findall(r"\w+", NOTICE_TEMPLATES[-1].text)
    edits = [(i, i + gap) for gap in (2, 3) for i in range(25 - gap)]
    edits += [(1,), (2,), (22,), (23,), (2, 12, 22), (2, 5, 8, 19, 22)]
    texts = [
        " ".join("x" if i in positions else w for i, w in enumerate(words))
        for positions in edits
    ]
    actual = collect_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "labels", "score"
    )
    assert actual == [
        (n, "unlicense", (25 - len(positions)) / 25)
        for n, positions in enumerate(edits)
    ]


def best_similarity(words, template_words):
    best_score = 0.0
    for start in range(len(words)):
        row = list(range(len(template_words) + 1))
        for length, word in enumerate(words[start:], 1):
            prev_row, row = row, [length]
            for i, template_word in enumerate(template_words):
                row.append(
                    min(
                        prev_row[i] + (word != template_word),
                        prev_row[i + 1] + 1,
                        row[-1] + 1,
                    )
                )
            max_length = max(length, len(template_words))
            best_score = max(best_score, (max_length - row[-1]) / max_length)
    return best_score


@pytest.mark.parametrize(("size", "least"), [(5, 0.8), (28, 0.8), (12, 0.6)])
def test_score_is_max_similarity_over_all_spans(spark, size, least):
    rng = random.Random(size)
    template_words = rng.choices(WORDS[:20], k=size)
    variants = []
    for _ in range(100):
        words = list(template_words)
        for _ in range(rng.randrange(size // 2 + 2)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.choices(WORDS, k=rng.randrange(3))
        prefix, suffix = (rng.choices(WORDS, k=rng.randrange(8)) for _ in range(2))
        variants.append(prefix + words + suffix)
    docs_df = documents(spark, map(" ".join, variants))
    result_df = scan_licenses(
        docs_df, [LicenseTemplate("made-up", " ".join(template_words))], least
    )
    best_scores = [best_similarity(words, template_words) for words in variants]
    assert collect_rows(result_df, "doc_id", "score") == [
        (n, s * (s >= least)) for n, s in enumerate(best_scores)
    ]


def test_fuzzy_match_is_reported_once_at_any_offset(spark):
    edited = [WORDS[0], "x", *WORDS[1:20], *WORDS[21:39], "x", WORDS[39]]
    offsets = range(460, 520)
    texts = (" ".join(["y"] * offset + edited * 2 + ["y"] * 20) for offset in offsets)
    assert collect_rows(
        find_license_spans(documents(spark, texts), SYNTHETIC_TEMPLATES)
    ) == [
        (doc_id, "made-up", start, start + 41, 38 / 41)
        for doc_id, offset in enumerate(offsets)
        for start in (offset, offset + 41)
    ]


def test_license_name_with_inserted_word_does_not_match_shorter_name(spark):
    docs_df = documents(spark, ["Creative Commons Attribution-NonCommercial 4.0"])
    assert collect_rows(scan_licenses(docs_df), "labels") == [("cc-by-nc",)]


def test_edge_case_rows_produce_one_result_per_document(spark):
    actual = collect_rows(scan_licenses(make_edge_case_documents(spark)))
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) - 1
    no_match = (0, None, None, "", "", 0.0)
    assert set(actual) == {
        (row[0], count_words(row[1]), *no_match) for row in EDGE_CASE_DOCUMENTS
    }
    duplicates_df = documents(spark, ["mit license"] * 2).selectExpr(
        "bigint(NULL) AS doc_id", "text"
    )
    assert collect_rows(scan_licenses(duplicates_df)) == [
        (None, 2, 1, 0, 0, "mit", "mit", 1.0)
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_templates_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="characters"):
        scan_licenses(documents(spark, []), SYNTHETIC_TEMPLATES * 10_000)
