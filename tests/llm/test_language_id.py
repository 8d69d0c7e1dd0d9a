"""Tests for language identification. The sites defined here are synthetic."""

import html

import pytest
from pyspark.sql import functions as F

from sealbook.llm.columns import extract_domain, extract_host, extract_tld
from sealbook.llm.documents import sample_per_class
from sealbook.llm.language_id import identify_languages
from sealbook.llm.language_model import train_language_model
from sealbook.llm.queries import held_out, page_languages
from sealbook.llm.tables import DOCUMENTS, PAGES, read_corpus
from tests.comparing import collect_rows
from tests.llm.building import LONG_TEXT, documents, make_edge_case_documents, table


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_language_model(
        read_corpus(spark, sample_dir, DOCUMENTS).filter(~held_out()), 60
    )


@pytest.fixture(scope="module")
def unseen(spark, sample_dir):
    return (
        read_corpus(spark, sample_dir, DOCUMENTS)
        .filter(held_out())
        .orderBy("doc_id")
        .collect()
    )


def test_extracts_host_domain_and_tld_from_url(spark):
    expected = {
        "HTTPS://me:pw@News.Shop.co.uk.:8080/a@b?c": (
            "news.shop.co.uk",
            "shop.co.uk",
            "uk",
        ),
        "m.site.de/page": ("m.site.de", "site.de", "de"),
        "http://10.0.0.1/": ("10.0.0.1", "10.0.0.1", None),
        "/relative": (None, None, None),
    }
    host = extract_host(F.col("url"))
    pages_df = table(spark, PAGES, enumerate(expected))
    actual = collect_rows(
        pages_df, "url", host, extract_domain(host), extract_tld(host)
    )
    assert {url: tuple(parts) for url, *parts in actual} == expected


def test_classifies_held_out_texts_despite_wrong_lang_attribute(spark, model, unseen):
    rows = [
        (doc.doc_id, None, f"<html lang=es><p>{html.escape(doc.text)}")
        for doc in unseen
    ]
    predictions = collect_rows(
        identify_languages(table(spark, PAGES, rows), model), "page_id", "language"
    )
    assert len(
        set(predictions) & {(doc.doc_id, doc.lang) for doc in unseen}
    ) >= 0.98 * len(unseen)


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, unseen
):
    def make_pages(host, lang):
        texts = [doc.text for doc in unseen if doc.lang == lang and doc.n_chars > 300][
            :12
        ]
        return [(None, f"http://{host}/", f"<p>{html.escape(text)}") for text in texts]

    site_pages = (
        make_pages("de.wiki.com", "de")
        + make_pages("es.wiki.com", "es")
        + make_pages("www.a.com", "fr")
    )
    site_pages += make_pages("b.com", "en") * 3
    cases = [
        ("http://de.wiki.com/", "<p>2024", "de"),
        ("http://es.wiki.com/", None, "es"),
        ("http://new.a.com/", "", "fr"),
        ("http://new.com/", "", "en"),
        ("http://new.at/", "", "de"),
        (None, '<html lang="FR-ca">', "fr"),
        (None, '<meta http-equiv="Content-Language" content="es">', "es"),
        ("http://de.wiki.com/", make_pages("", "fr")[0][2], "fr"),
    ]
    rows = site_pages + [
        (page_id, url, markup) for page_id, (url, markup, _) in enumerate(cases)
    ]
    result_df = identify_languages(table(spark, PAGES, rows), model).filter(
        "page_id IS NOT NULL"
    )
    assert collect_rows(result_df, "page_id", "language") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_sample_page_languages_match_url_path(spark, sample_dir):
    predictions = page_languages(spark, sample_dir).collect()
    assert all(
        row.language == row.url.split("/")[3] and row.confidence > 0.5
        for row in predictions
    )


def test_identifies_languages_for_edge_case_rows(spark):
    model = train_language_model(make_edge_case_documents(spark))
    assert model.languages == ["de", "en", "fr"]
    rows = [
        (None, None, None),
        (1, "", "<html lang=xx>1"),
        *[(2, "//a.b", LONG_TEXT)] * 2,
    ]
    result_df = identify_languages(table(spark, PAGES, rows, clashing=True), model)
    expected = [(None, "und", 0.0), (1, "und", 0.0), (2, "en", 1.0), (2, "en", 1.0)]
    assert collect_rows(result_df, "page_id", "language", "confidence") == expected
    tied_df = identify_languages(table(spark, PAGES, [(1, "//a.b", "")]), model)
    assert collect_rows(tied_df, "language", "confidence") == [
        ("de", pytest.approx(1 / 3))
    ]
    assert identify_languages(table(spark, PAGES, []), model).collect() == []


def test_empty_model_returns_undetermined_language(spark):
    model = train_language_model(documents(spark, []))
    result_df = identify_languages(
        table(spark, PAGES, [(1, "//a.de", "<html lang=de>Text")]), model
    )
    assert collect_rows(result_df, "language", "confidence") == [("und", 0.0)]


def test_sample_size_stays_bounded_with_null_ids(spark):
    docs_df = spark.range(20_000).selectExpr(
        "bigint(NULL) doc_id", "'en' lang", "string(id) text"
    )
    assert 60 < sample_per_class(docs_df, "lang", 100)[0].count() < 140
