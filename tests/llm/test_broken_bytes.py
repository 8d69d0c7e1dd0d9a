"""Tests for invalid UTF-8 handling in operators that read text in Python. The text is synthetic."""

import pytest

from sealbook.llm.chat import format_conversations
from sealbook.llm.language_id import identify_languages
from sealbook.llm.language_model import train_language_model
from sealbook.llm.lexicon_learning import learn_lexicon
from sealbook.llm.queries import load_corpus_tokenizer
from sealbook.llm.site_templates import extract_main_text
from sealbook.llm.toxicity import score_toxicity
from tests.comparing import collect_rows

INVALID_UTF8 = b"stupid \xff idiot, cut off \xe6\x97"


def make_rows_with_text(spark, text_bytes):
    """Build a two-row DataFrame with the columns of all corpus tables."""
    return spark.range(0, 2, 1, 1).selectExpr(
        *(
            f"id AS {name}"
            for name in ("doc_id", "page_id", "conv_id", "turn", "toxic")
        ),
        *(
            f"string(X'{text_bytes.hex()}') AS {name}"
            for name in ("text", "html", "role")
        ),
        "'en' AS lang",
        "'https://made-up.example/' AS url",
    )


def toxicity(rows):
    return score_toxicity(rows, learn_lexicon(rows, rows))


def languages(rows):
    return identify_languages(rows, train_language_model(rows))


def tokens(rows):
    return load_corpus_tokenizer(rows.sparkSession).round_trip(rows, with_ids=False)


def chat(rows):
    return format_conversations(rows).select("formatted")


@pytest.mark.parametrize(
    "operator", [toxicity, languages, tokens, chat, extract_main_text]
)
def test_invalid_utf8_is_read_as_replacement_characters(spark, operator):
    valid_utf8 = INVALID_UTF8.decode(errors="replace").encode()
    actual, expected = (
        collect_rows(operator(make_rows_with_text(spark, text)))
        for text in (INVALID_UTF8, valid_utf8)
    )
    assert len(actual) == 2 and actual == expected
