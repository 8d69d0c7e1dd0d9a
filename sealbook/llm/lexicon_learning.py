"""Extend a toxicity lexicon with words and stems learned from labelled documents."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealbook.llm.columns import readable
from sealbook.llm.documents import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    sample_per_class,
)
from sealbook.llm.folding import TextNormalizer
from sealbook.llm.tasks import iter_rows
from sealbook.llm.toxicity import Lexicon, Matcher
from sealbook.operators.frames import collect_small
from sealbook.scratch import materialize_with_metric, staged

STEM_LENGTHS = range(4, 9)
# Longer tokens are not real words and are unlikely to recur.
MAX_WORD_LENGTH = 40

# Candidate term thresholds: the number and the fraction of its documents that are toxic.
MIN_TOXIC_DOCUMENTS = 3
MIN_PRECISION = 0.4

# A document's toxicity is attributed to top terms totalling this multiple of its threshold.
ATTRIBUTION_MARGIN = 3

# A task flushes its counts at this many entries to limit memory use, even with long documents.
TERMS_AT_ONCE = 100_000


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    documents_per_label: int = 10_000,
    max_candidates: int = 20_000,
) -> Lexicon:
    """Return `base` plus terms learned from roughly `documents_per_label` documents per label.

    A term's weight is its smoothed precision: the fraction of its documents labelled `toxic`.
    Rare words that merely co-occur with abuse score just as high, so each document's toxicity is
    then attributed to its top contributing terms, and only terms selected for at least
    `MIN_TOXIC_DOCUMENTS` documents are kept. Base weights never decrease.

    Null ids and labels are skipped, and an id with conflicting labels counts as toxic. Duplicate
    texts count once. Returns `base` unchanged unless both labels are present.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels, class_counts = sample_per_class(
        doc_labels, "toxic", documents_per_label
    )
    if len(class_counts) < 2:
        return base
    sampled_labels, n_sampled = materialize_with_metric(sampled_labels, F.count("*"))
    texts = docs.select("doc_id", readable("text").alias("text"))
    examples = texts.join(
        broadcast_if_small(sampled_labels, n_sampled * NARROW_ROW_BYTES), "doc_id"
    )
    # Weight clean examples relative to toxic ones to correct for per-class sampling rates.
    clean_weight = max(class_counts[False], documents_per_label) / max(
        class_counts[True], documents_per_label
    )

    with staged(examples.select("text", "toxic").distinct()) as sample:
        candidates = _select_candidate_terms(sample, clean_weight, max_candidates)
        find_top_terms = partial(
            _top_contributing_terms, replace(base, weights=candidates)
        )
        top_terms = (
            sample.filter("toxic")
            .select("text")
            .mapInArrow(find_top_terms, "term string")
        )
        frequent_terms = (
            top_terms.groupBy("term")
            .count()
            .filter(F.col("count") >= MIN_TOXIC_DOCUMENTS)
        )
        terms = sorted(
            row.term for row in collect_small(frequent_terms, max_candidates, "terms")
        )
    learned_weights = {
        term: max(candidates[term], base.weights.get(term, 0.0)) for term in terms
    }
    return replace(base, weights={**base.weights, **learned_weights})


def _select_candidate_terms(
    sample: DataFrame, clean_weight: float, max_candidates: int
) -> dict[str, float]:
    counts = (
        sample.mapInArrow(_count_terms, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    precision = F.col("toxic") / (F.col("toxic") + clean_weight * F.col("clean") + 1)
    ranked_terms = (
        counts.filter(
            (F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (precision >= MIN_PRECISION)
        )
        .select("term", precision.alias("weight"))
        .orderBy(F.desc("weight"), "term")
    )
    return dict(ranked_terms.limit(max_candidates).collect())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial toxic and clean document frequencies for each word and stem in a partition."""
    normalizer = TextNormalizer()
    schema = pa.schema({"term": pa.string(), "toxic": pa.int64(), "clean": pa.int64()})
    toxic_counts, clean_counts = Counter(), Counter()

    def build_batch() -> pa.RecordBatch:
        terms = list(toxic_counts.keys() | clean_counts.keys())
        counts = (
            [counter[term] for term in terms]
            for counter in (toxic_counts, clean_counts)
        )
        return pa.record_batch([terms, *counts], schema)

    for text, is_toxic in iter_rows(batches):
        words = {
            word
            for word in normalizer.fold(text).split()
            if len(word) <= MAX_WORD_LENGTH
        }
        stems = {
            f"{word[:n]}*" for n in STEM_LENGTHS for word in words if len(word) >= n
        }
        (toxic_counts if is_toxic else clean_counts).update(words | stems)
        if len(toxic_counts) + len(clean_counts) >= TERMS_AT_ONCE:
            yield build_batch()
            toxic_counts.clear()
            clean_counts.clear()
    yield build_batch()


def _top_contributing_terms(
    candidates: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select each toxic document's highest-weighted terms until the attribution margin is met."""
    matcher, top_terms = Matcher(candidates), []
    for (text,) in iter_rows(batches):
        matches, n_words = matcher.match(text)
        remaining_weight = ATTRIBUTION_MARGIN * candidates.limit(n_words)
        for (weight, term), count in sorted(Counter(matches).items(), reverse=True):
            if remaining_weight > 0:
                top_terms.append(term)
                remaining_weight -= weight * count
    yield pa.record_batch({"term": pa.array(top_terms, pa.string())})
