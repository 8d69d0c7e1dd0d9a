"""Jobs that run the operators on the tables in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.llm.bpe import Tokenizer
from sealbook.llm.chat import format_conversations
from sealbook.llm.exact_dedup import find_exact_duplicates
from sealbook.llm.language_id import identify_languages
from sealbook.llm.language_model import train_language_model
from sealbook.llm.lexicon_learning import learn_lexicon
from sealbook.llm.licenses import scan_licenses
from sealbook.llm.merkle import fingerprint_documents
from sealbook.llm.mixing import plan_mix, assign_round_robin_weights
from sealbook.llm.simhash import find_near_duplicates
from sealbook.llm.site_templates import extract_main_text
from sealbook.llm.tables import CONVERSATIONS, DOCUMENTS, LABELS, PAGES, read_corpus
from sealbook.llm.toxicity import Lexicon, score_toxicity

SHINGLE_WORDS = 4
NEAR_DUPLICATE_RADIUS = 4

SOURCE_WEIGHTS = [5, 2, 1]
MIX_BUDGET = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "byte_bpe_50k.json"


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def build_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Build the toxicity lexicon, extended with terms learned from the training labels."""
    labels = read_corpus(spark, data_dir, LABELS).filter(~held_out())
    return learn_lexicon(read_corpus(spark, data_dir, DOCUMENTS), labels)


def load_corpus_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer(spark, os.path.join(directory, TOKENIZER_FILE))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the labelled documents."""
    model = train_language_model(read_corpus(spark, data_dir, DOCUMENTS))
    return identify_languages(read_corpus(spark, data_dir, PAGES), model)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and identify the one to keep."""
    return find_exact_duplicates(read_corpus(spark, data_dir, DOCUMENTS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template."""
    return extract_main_text(read_corpus(spark, data_dir, PAGES))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag those in the holdout set."""
    docs = read_corpus(spark, data_dir, DOCUMENTS)
    scores = score_toxicity(docs, build_corpus_lexicon(spark, data_dir))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "terms"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by the Hamming distance between SimHash fingerprints."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, DOCUMENTS), SHINGLE_WORDS, NEAR_DUPLICATE_RADIUS
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    docs = read_corpus(spark, data_dir, DOCUMENTS)
    return load_corpus_tokenizer(spark, tokenizer_dir).round_trip(docs, with_ids=False)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle tree, with the root hash as its fingerprint."""
    docs = read_corpus(spark, data_dir, DOCUMENTS)
    return fingerprint_documents(docs).select("doc_id", "fingerprint", "tree")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document references or quotes."""
    return scan_licenses(read_corpus(spark, data_dir, DOCUMENTS))


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute how many words each document contributes to the weighted source mix."""
    docs = read_corpus(spark, data_dir, DOCUMENTS)
    return plan_mix(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_COPIES,
        seed,
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one string, with the span of every turn for the loss mask."""
    return format_conversations(read_corpus(spark, data_dir, CONVERSATIONS))


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        page_languages,
        toxicity_scores,
        document_licenses,
        exact_duplicate_groups,
        near_duplicate_groups,
        document_fingerprints,
        source_mix,
        formatted_conversations,
        token_digests,
    )
}
