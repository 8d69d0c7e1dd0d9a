import hashlib
import os
import random
import struct
from operator import mul

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from sealbook.llm.bpe import Tokenizer
from sealbook.llm.bpe_vocabulary import SHORT_WORD_BYTES, Vocabulary
from sealbook.llm.queries import TOKENIZER_FILE, token_digests
from sealbook.operators.frames import from_records
from tests.comparing import get_executed_plan, collect_rows
from tests.llm.building import documents, make_edge_case_documents, records


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_ids(path):
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer(spark, path):
    return Tokenizer(spark, path)


def test_bpe_merges_match_reference_for_short_and_long_words(path, library_ids):
    vocabulary = Vocabulary.from_file(path)

    @settings(deadline=None, database=None)
    @given(
        st.lists(
            st.builds(
                mul, st.text("aenst日é"), st.sampled_from([1, 9, SHORT_WORD_BYTES])
            )
        )
    )
    def assert_matches_reference(words):
        token_ids = vocabulary.encode_words(pa.array(words, pa.string()))
        assert token_ids.to_pylist() == list(map(library_ids, words))

    assert_matches_reference()


def test_edge_case_texts_match_reference_and_round_trip(spark, tokenizer, library_ids):
    fragments = [
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "a",
        "1²",
        "<|endoftext|>",
        "<|end",
        "\x1c",
        "\x85",
    ]
    fragments += [
        "\u00a0",
        "\u2028",
        "\u200b",
        "\u180e",
        "🚀",
        "e\u0301",
        "\ufffd",
        "\0",
        "!?",
        "٣",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2_000)]
    code_points = [cp for cp in range(0x32500) if not 0xD800 <= cp < 0xE000]
    texts += [
        "".join(f"{chr(cp)}'s" for cp in code_points[offset::50])
        for offset in range(50)
    ]
    texts += ["ab" * 100_000, " " * 100_000 + "a"]
    rows = (
        tokenizer.decode(tokenizer.encode(documents(spark, texts)))
        .toArrow()
        .to_pylist()
    )
    assert [row["text"] for row in rows if row["decoded"] != row["text"]] == []
    assert [
        row["doc_id"] for row in rows if row["token_ids"] != library_ids(row["text"])
    ] == []


def test_encodes_all_edge_case_rows(spark, tokenizer, library_ids):
    docs_df = make_edge_case_documents(spark)
    result_df = tokenizer.decode(tokenizer.encode(docs_df))
    assert result_df.columns == docs_df.columns and result_df.count() == docs_df.count()
    for row in result_df.collect():
        assert (row.token_ids, row.decoded) == (library_ids(row.text), row.text or "")
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_decode_handles_null_and_invalid_token_ids(spark, tokenizer, library_ids):
    id_lists = [None, [], [None, 64, -1, 10**6, 65], library_ids("🚀")[:1]]
    df = from_records(
        spark, ({"token_ids": ids} for ids in id_lists), "token_ids array<int>"
    )
    assert collect_rows(tokenizer.decode(df), "decoded") == [
        ("",),
        ("",),
        ("ab",),
        ("\ufffd",),
    ]


def test_token_digests_match_reference_without_shuffle(spark, sample_dir, library_ids):
    def build_expected_row(doc_id, text):
        ids = library_ids(text)
        hash_inputs = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )

    result_df = token_digests(spark, sample_dir)
    docs = records(sample_dir, "documents")
    assert collect_rows(result_df) == sorted(
        build_expected_row(row["doc_id"], row["text"]) for row in docs
    )
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
