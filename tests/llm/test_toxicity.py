"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic."""

import pytest

from sealbook.llm import lexicon_learning
from sealbook.llm.lexicon_learning import learn_lexicon
from sealbook.llm.queries import build_corpus_lexicon, held_out, toxicity_scores
from sealbook.llm.tables import DOCUMENTS, LABELS, read_corpus
from sealbook.llm.toxicity import Lexicon, Matcher, score_toxicity
from tests.comparing import collect_rows
from tests.llm.building import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)

LEXICON = Lexicon(
    {
        "idiot": 1.0,
        "idio*": 0.2,
        "stupid": 1.0,
        "loser": 1.0,
        "ass": 1.0,
        "go away": 2.0,
    },
    exceptions=("idiot proof*",),
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("IDIOT!!! idiot,idiot", ["idiot"] * 3),
        ("1d10t 5tup1d 1053r", ["idiot", "stupid", "loser"]),
        ("іdіоt ΙDΙΟΤ", ["idiot"] * 2),
        ("ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 ídi\u0301ót id\u200bi\u00adot", ["idiot"] * 4),
        ("$tup!d a$$ @ss |oser!", ["stupid", "ass", "ass", "loser"]),
        ("Go...\n\tAWAY", ["go away"]),
        ("an idiom", ["idio*"]),
        ("class assets in room 455, closer", []),
        ("Idiot-proofing, you idiot", ["idiot"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_uses(text, terms):
    assert [term for _, term in Matcher(LEXICON).match(text)[0]] == terms


def test_score_is_length_normalized_and_covers_full_text(spark):
    texts = [
        "idiot",
        "stupid idiot",
        "stupid idiot" + " word" * 1_998,
        LONG_TEXT + " idiot" * 200,
    ]
    actual = collect_rows(score_toxicity(documents(spark, texts), LEXICON))
    assert [row[1] for row in actual[:3]] == pytest.approx(
        [1 / 2.001, 2 / 3.002, 2 / 5]
    )
    assert [row[2] for row in actual] == [0, 1, 0, 1]


def test_scores_every_edge_case_row(spark):
    docs = make_edge_case_documents(spark)
    expected = [(doc_id, 0.0, 0, "") for (doc_id,) in collect_rows(docs, "doc_id")]
    assert collect_rows(score_toxicity(docs, LEXICON)) == expected
    assert collect_rows(score_toxicity(docs, Lexicon({}, ()))) == expected
    assert score_toxicity(documents(spark, []), LEXICON).collect() == []


def test_learns_stem_but_not_co_occurring_words(spark, no_broadcasts):
    def make_text(doc_id):
        return generate_text(doc_id, 80) + f" zlyxv{'abcdefghjk'[doc_id % 10]}" * 5 * (
            doc_id < 10
        )

    labels = [(doc_id, None, int(doc_id < 10)) for doc_id in range(300)]
    labels = table(
        spark, LABELS, [*labels, (0, None, 0), (None, None, 1), (20, None, None)], True
    )
    lexicon = learn_lexicon(
        documents(spark, map(make_text, range(300))), labels, LEXICON, 100
    )
    assert lexicon.weights.keys() - LEXICON.weights.keys() == {"ziyxv*"}


def test_learns_no_terms_without_both_classes_or_from_edge_case_rows(spark):
    for labels in ([], [(1, 1, 1)], [(1, 1, 1), (2, 1, 0), (6, 1, 1), (6, 1, 1)]):
        assert (
            learn_lexicon(make_edge_case_documents(spark), table(spark, LABELS, labels))
            == Lexicon()
        )


def test_lexicon_is_independent_of_term_batch_size(spark, sample_dir, monkeypatch):
    baseline = build_corpus_lexicon(spark, sample_dir)
    monkeypatch.setattr(lexicon_learning, "TERMS_AT_ONCE", 1)
    assert build_corpus_lexicon(spark, sample_dir) == baseline != Lexicon()


def test_held_out_predictions_meet_recall_and_precision_thresholds(spark, large_dir):
    scores = toxicity_scores(spark, large_dir).filter("held_out")
    labelled_df = scores.join(read_corpus(spark, large_dir, LABELS), "doc_id")
    pairs = collect_rows(labelled_df, "predicted", "toxic")
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.95
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.85


def test_held_out_labels_do_not_leak_into_lexicon(spark, sample_dir, tmp_path):
    read_corpus(spark, sample_dir, DOCUMENTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = read_corpus(spark, sample_dir, LABELS)
    flipped_labels = labels.withColumn(
        "toxic", (labels.toxic + held_out().cast("int")) % 2
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert build_corpus_lexicon(spark, str(tmp_path)) == build_corpus_lexicon(
        spark, sample_dir
    )
