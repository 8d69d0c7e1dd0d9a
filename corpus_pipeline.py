"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage consumes the full output of the previous stage. See the underlying operators for
how nulls, duplicate rows and other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from sealbook.llm import queries
from sealbook.llm.exact_dedup import drop_exact_duplicates
from sealbook.llm.mixing import mix_sources, assign_round_robin_weights
from sealbook.llm.simhash import drop_near_duplicates
from sealbook.llm.tables import DOCUMENTS, read_corpus
from sealbook.llm.toxicity import drop_toxic
from sealbook.scratch import IterationStore


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in `sf_dir`. Keep null texts."""
    return drop_toxic(docs, queries.build_corpus_lexicon(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, including null and empty texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.NEAR_DUPLICATE_RADIUS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to approximate its target."""
    weights = assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, queries.MIX_BUDGET, queries.MAX_COPIES)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a digest of the decoded text. Null texts have no tokens."""
    return queries.load_corpus_tokenizer(spark).round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, saving each result to shared storage."""
    docs = read_corpus(spark, sf_dir, DOCUMENTS)
    store = IterationStore(spark)
    for _, stage in STAGES:
        docs = store.save(stage(spark, docs, sf_dir))
    return docs
