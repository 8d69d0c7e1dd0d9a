"""Corpus table schemas. Each table is a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"
CONVERSATIONS = "conversations"

SCHEMAS = {
    DOCUMENTS: "doc_id bigint, text string, lang string, source string, n_chars bigint",
    LABELS: "doc_id bigint, quality bigint, toxic bigint",
    PAGES: "page_id bigint, url string, html string",
    CONVERSATIONS: "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema, ignoring any extra columns in the files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
