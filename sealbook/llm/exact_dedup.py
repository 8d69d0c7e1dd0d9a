"""Exact deduplication using the cuckoo filter index.

Texts are duplicates if they are identical after removing all ASCII whitespace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealbook.llm.columns import null_to_empty, remove_whitespace
from sealbook.llm.digest_index import DigestIndex
from sealbook.llm.documents import (
    DOCUMENT_KEY,
    NARROW_ROW_BYTES,
    broadcast_if_small,
    select_with_document_key,
    compute_document_metrics,
    replicate_documents,
)
from sealbook.operators.joins import skew_join
from sealbook.operators.keys import repeated_keys
from sealbook.scratch import materialize_with_metric


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same SHA-256 digest."""


def content_digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    return F.unhex(F.sha2(content, 256))


def digest_documents(docs: DataFrame) -> DataFrame:
    """Compute each document's digest and character count for insertion into a `DigestIndex`."""
    text = null_to_empty("text")
    digest = content_digest(remove_whitespace(text))
    return compute_document_metrics(docs, digest=digest, n_chars=F.length(text))[0]


def find_exact_duplicates(docs: DataFrame, compare_texts: bool = True) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Each duplicate group keeps the text with the most code points, breaking ties by lowest id
    (nulls last). Null, empty and whitespace-only texts form one group, and texts are never
    truncated. Rows with the same id and text are one document. Other columns are ignored, and
    empty input produces empty output.

    With `compare_texts`, duplicate texts are reread and compared byte for byte to detect hash
    collisions. If their keys are too many to broadcast, this shuffles the corpus once.
    """
    return _build_duplicate_groups(docs, compare_texts).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, compare_texts: bool = True) -> DataFrame:
    """Return one row per document kept by `find_exact_duplicates`, preserving all columns."""
    return replicate_documents(
        docs, _build_duplicate_groups(docs, compare_texts), F.col("kept")
    )


def _build_duplicate_groups(docs: DataFrame, compare_texts: bool) -> DataFrame:
    doc_digests = digest_documents(docs)
    index = DigestIndex.empty(docs.sparkSession).insert(doc_digests)
    groups, n_duplicates = materialize_with_metric(
        skew_join(doc_digests, index.entries, ["digest"]),
        F.expr("count_if(group_size > 1)"),
    )
    if compare_texts and n_duplicates:
        duplicate_keys = groups.filter("group_size > 1").select(*DOCUMENT_KEY)
        _check_digest_collisions(
            docs, broadcast_if_small(duplicate_keys, n_duplicates * NARROW_ROW_BYTES)
        )
    return groups.withColumn(
        "kept", F.expr("doc_id <=> keep_id AND text_hash = keep_hash")
    )


def _check_digest_collisions(docs: DataFrame, duplicate_keys: DataFrame) -> None:
    """Raise if documents in `duplicate_keys` share a digest but differ beyond whitespace."""
    texts = skew_join(
        select_with_document_key(docs, text=null_to_empty("text")),
        duplicate_keys,
        DOCUMENT_KEY,
        nulls_match=True,
    )
    normalized_texts = texts.select(
        remove_whitespace(F.col("text")).alias("content")
    ).distinct()
    digests = normalized_texts.select(content_digest(F.col("content")).alias("digest"))
    if (
        colliding_digest := repeated_keys(digests, ["digest"])
        .agg(F.min("digest"))
        .first()[0]
    ):
        raise DigestCollisionError(
            f"different texts have the digest {colliding_digest.hex()}"
        )
