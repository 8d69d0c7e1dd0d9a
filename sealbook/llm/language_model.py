"""Naive Bayes language identification model over hashed byte n-grams."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealbook.llm.columns import readable
from sealbook.llm.documents import sample_per_class
from sealbook.llm.tasks import iter_rows

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16

# Interpolation weight of the all-language n-gram distribution, to account for names and quotes.
SMOOTHING_WEIGHT = 0.05

# Each byte appears in this many n-grams, which would otherwise count as independent evidence.
_NGRAMS_PER_BYTE = MAX_NGRAM_LENGTH * (MAX_NGRAM_LENGTH + 1) // 2
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


class LanguageModel(NamedTuple):
    """Log probabilities of the n-gram hash buckets, with one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: str | None) -> np.ndarray:
        """Return one log likelihood per language, shifted so that the maximum is 0.

        All values are 0 if the text has no letters.
        """
        buckets, counts = np.unique(_hash_ngrams(text), return_counts=True)
        scores = (self.log_probabilities[:, buckets] * counts).sum(axis=1)
        return (scores - scores.max(initial=-np.inf)) / _NGRAMS_PER_BYTE


def train_language_model(
    docs: DataFrame, documents_per_language: int = 5_000
) -> LanguageModel:
    """Train on the full text of roughly `documents_per_language` documents per `lang`.

    Rows without a language are skipped. Model size depends only on the number of languages.
    """
    labelled = docs.select("doc_id", "lang", "text")
    sample, class_counts = sample_per_class(labelled, "lang", documents_per_language)
    languages = sorted(class_counts)
    sparse_counts = (
        sample.select("lang", readable("text").alias("text"))
        .mapInArrow(partial(_count_ngrams, languages), "cell bigint, grams bigint")
        .groupBy("cell")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["grams"].to_numpy()
    language_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background_probs = (language_probs.sum(axis=0) + 2.0**-BUCKET_BITS) / (
        len(languages) + 1
    )
    smoothed_probs = (
        1 - SMOOTHING_WEIGHT
    ) * language_probs + SMOOTHING_WEIGHT * background_probs
    return LanguageModel(languages, np.log(smoothed_probs).astype(np.float32))


def _hash_ngrams(text: str | None) -> np.ndarray:
    words = (text or "").lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    text_bytes = np.frombuffer(
        b" ".join([b"", *words, b""]) if words else b"", np.uint8
    )
    ngrams = [text_bytes.astype(np.uint32)]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | text_bytes[length:])
    return np.concatenate(ngrams) * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)


def _count_ngrams(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
    for language, text in iter_rows(batches):
        np.add.at(counts[languages.index(language)], _hash_ngrams(text), 1)
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "grams": counts.ravel()[nonzero_indices]}
    )
