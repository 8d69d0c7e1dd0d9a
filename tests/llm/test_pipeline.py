from collections import Counter

import pytest

import corpus_pipeline
from sealbook.llm import queries
from sealbook.llm.tables import DOCUMENTS, LABELS
from tests.comparing import collect_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)

STAGES = dict(corpus_pipeline.STAGES)
LONG_ID = 2**63 - 1
EXPECTED_EDGE_CASE_IDS = {
    "toxicity": [row[0] for row in EDGE_CASE_DOCUMENTS],
    "exact_dedup": [None, -9, 3, 4, 6, 7, 7, LONG_ID],
    "simhash_near_dedup": [None, -9, 1, 4, 6, 7, 7, LONG_ID],
    "bpe_encoding": [row[0] for row in EDGE_CASE_DOCUMENTS],
}


@pytest.fixture(scope="session")
def unlabelled_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for table_name in (DOCUMENTS, LABELS):
        table(spark, table_name, []).write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, in_parallel, unlabelled_dir, name
):
    def check_stage(name):
        docs_df = make_edge_case_documents(spark)
        result_df = STAGES[name](spark, docs_df, unlabelled_dir)
        rows = result_df.collect()
        if name != "bpe_encoding":
            assert result_df.dtypes == docs_df.dtypes and set(rows) <= set(
                docs_df.collect()
            )
        if name == "source_mixing":
            small_source_rows = {row for row in docs_df.collect() if row.source != "a"}
            assert all(rows.count(row) == 2 for row in small_source_rows)
            assert max(Counter(rows).values()) == 2
        else:
            assert Counter(row.doc_id for row in rows) == Counter(
                EXPECTED_EDGE_CASE_IDS[name]
            )

    in_parallel(check_stage)


def test_empty_corpus_returns_no_tokens(spark, unlabelled_dir):
    assert corpus_pipeline.run(spark, unlabelled_dir).collect() == []


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, tmp_path):
    texts = [generate_text(seed, 2_000) for seed in range(10)]
    # Add a synthetic toxic text, a duplicate with extra whitespace, and a near-duplicate.
    texts += ["you stupid idiot", texts[0] + "\n", texts[1] + " more"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, LABELS, []).write.parquet(f"{tmp_path}/labels.parquet")
    token_rows = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    assert {row[0] for row in token_rows} == {*range(1, 10), 11} and len(
        token_rows
    ) == 15
    reference_rows = collect_rows(
        queries.load_corpus_tokenizer(spark).round_trip(documents(spark, texts))
    )
    assert all(row in reference_rows for row in token_rows)
