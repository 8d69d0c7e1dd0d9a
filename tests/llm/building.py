"""Helpers for building small test corpora. All text here is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from sealbook.definitions import build_definition_query
from sealbook.llm.tables import DOCUMENTS, SCHEMAS
from sealbook.operators.frames import from_records

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row copies n_rows text_hash digest bucket fingerprint kept size weight place part whole "
    "length host score label template words tree token_ids decoded votes _digest _place"
).split()


def generate_text(seed, n_words):
    """Generate deterministic text of random words with sentence and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("bdgkmnraeou", k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
    ).strip()


LONG_TEXT = generate_text("long", 120_000)

# Rows of (doc_id, text, lang, source) with nulls, blanks, ties, duplicates and a very long text.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", "en", "a"),
    (4, "Tie one two three four", "en", "b"),
    (5, "Tie one two three four", "de", "b"),
    (6, generate_text(6, 50), "en", "a"),
    (6, generate_text(6, 50), "en", "a"),
    (7, generate_text(7, 40), "fr", "é"),
    (7, generate_text(77, 40), "fr", "é"),
    (None, generate_text(8, 30), "en", None),
    (None, "Tie one two three four", "en", "b"),
    (-9, "İ K ẞ 🚀 no\u00a0break \x00 e\u0301 日本語", None, "Z"),
    (2**63 - 1, LONG_TEXT, "en", "a"),
]


def table(spark, table_name, rows, clashing=False):
    """Build a corpus DataFrame from tuples, filling missing values with nulls.

    If `clashing` is true, add `CONFLICTING_COLUMNS` and a column with a dot in its name.
    """
    column_names = [column.split()[0] for column in SCHEMAS[table_name].split(", ")]
    df = from_records(
        spark, (dict(zip(column_names, row)) for row in rows), SCHEMAS[table_name]
    )
    extra_columns = (
        [f"'own' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"]]
        if clashing
        else []
    )
    return df.selectExpr("*", *extra_columns)


def documents(spark, texts):
    """Build a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS, enumerate(texts))


def make_edge_case_documents(spark):
    return table(spark, DOCUMENTS, EDGE_CASE_DOCUMENTS, clashing=True)


def records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir, definition_name):
    """Run a SQL definition in DuckDB on the documents in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(build_definition_query(definition_name)).to_arrow_table()
