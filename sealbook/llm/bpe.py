"""Byte-level BPE encoding and decoding of text columns. Neither requires a shuffle."""

import hashlib
import re
import unicodedata
from collections.abc import Buffer, Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from sealbook.llm.bpe_vocabulary import Vocabulary, concatenated_bytes
from sealbook.llm.columns import readable
from sealbook.llm.tasks import slice_batches

# Byte-level pre-tokenization pattern. Merges never cross the word boundaries it produces.
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Larger batches benefit more from word deduplication but use more memory.
BATCH_BYTES = 4 << 20

_TOKEN_ID_DTYPE = np.dtype("<i4")


class Tokenizer:
    """A tokenizer that loads and broadcasts its vocabulary once, regardless of corpus size."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(tuple(Vocabulary.from_file(path)))

    def encode(
        self, df: DataFrame, text_col: str = "text", ids_col: str = "token_ids"
    ) -> DataFrame:
        """Add or replace `ids_col` with the token ids of each text, without truncation.

        Null or empty text produces no tokens. Special tokens are not inserted, but any that
        appear literally in the text map to their ids. Every row is encoded, including
        duplicates, and all other columns are preserved.
        """
        broadcast_vocab = self._shared

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in _rebatch_by_bytes(batches):
                yield _encode(Vocabulary(*broadcast_vocab.value), texts)

        # Mark the UDF nondeterministic so Spark does not rerun it for each reference to the ids.
        return df.withColumn(
            ids_col, encode_udf.asNondeterministic()(readable(text_col))
        )

    def decode(
        self, df: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded"
    ) -> DataFrame:
        """Add or replace `text_col` with the decoded token ids, including special tokens.

        Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid
        UTF-8, such as from a list truncated mid-character, is replaced with U+FFFD.
        """
        broadcast_vocab = self._shared

        @F.arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(*broadcast_vocab.value)
            for id_lists in slice_batches(batches):
                yield pa.array(
                    [_decode(vocabulary, _ids_to_numpy(ids)) for ids in id_lists],
                    pa.string(),
                )

        return df.withColumn(text_col, decode_udf(ids_col))

    def round_trip(self, docs: DataFrame, with_ids: bool = True) -> DataFrame:
        """Encode and decode in one pass, returning only the columns needed for validation.

        Each row has `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and, if `with_ids` is
        set, `token_ids`. Ids are hashed as little-endian int32, matching the token file format.
        """
        broadcast_vocab = self._shared
        schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        schema = StructType.fromDDL(
            f"{schema}, token_ids array<int>" if with_ids else schema
        )

        @F.arrow_udf(schema)
        def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(*broadcast_vocab.value)
            for texts in _rebatch_by_bytes(batches):
                id_lists = _encode(vocabulary, texts)
                id_arrays = [
                    _ids_to_numpy(ids).astype(_TOKEN_ID_DTYPE) for ids in id_lists
                ]
                decoded = (_decode(vocabulary, ids).encode() for ids in id_arrays)
                fields = [
                    pa.array(list(map(len, id_arrays))),
                    _sha256(id_arrays),
                    _sha256(decoded),
                    id_lists,
                ]
                yield pa.StructArray.from_arrays(fields[: len(schema)], schema.names)

        result_df = docs.select(
            "doc_id", round_trip_udf(readable("text")).alias("checked")
        )
        return result_df.select("doc_id", "checked.*")


def _rebatch_by_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield batches of complete texts that exceed `BATCH_BYTES` by at most one text."""
    for texts in batches:
        batch_ids = pc.binary_length(texts).to_numpy().cumsum() // BATCH_BYTES
        _, starts, counts = np.unique(batch_ids, return_index=True, return_counts=True)
        yield from map(texts.slice, starts, counts)


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode texts by splitting them into segments, then words, deduplicating at each level."""
    longest_first = sorted(vocabulary.added_ids, key=len, reverse=True)
    split_on_added_tokens = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    ).split

    def pre_tokenize(segment: str) -> list[str]:
        first, *rest = split_on_added_tokens(segment)
        words = _split_words(first)
        for added_token, following_text in batched(rest, 2):
            words += [added_token, *_split_words(following_text)]
        return words

    def encode_segments(segments: pa.Array) -> pa.ListArray:
        word_lists = pa.array(
            list(map(pre_tokenize, segments.to_numpy(False))), pa.list_(pa.string())
        )
        return _encode_string_lists(word_lists, vocabulary.encode_words)

    return _encode_string_lists(_split_segments(texts), encode_segments)


def _encode_string_lists(
    string_lists: pa.ListArray, encode: Callable[..., pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids of each list, encoding each distinct string once."""
    strings = string_lists.values.dictionary_encode()
    ids = encode(strings.dictionary).take(strings.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(string_lists.offsets), ids.values)


def _split_segments(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space adjacent to visible ASCII. This never splits a word."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    text_offsets = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_offsets), segments)


def _split_words(text: str) -> list[str]:
    """Split a text into words.

    Regex engines disagree on which of the newest Unicode characters are letters, so the rare
    text containing one falls back to the slower pre-tokenizer from the `tokenizers` library.
    """
    if text.replace("\n", "").isprintable() or "Cn" not in map(
        unicodedata.category, set(text)
    ):
        return _WORD.findall(text)
    pre_tokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pre_tokens]


def _ids_to_numpy(ids: pa.ListScalar) -> np.ndarray:
    return (
        ids.values.drop_null().to_numpy()
        if ids.is_valid
        else np.empty(0, _TOKEN_ID_DTYPE)
    )


def _decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    valid_ids = ids[(ids >= 0) & (ids < len(vocabulary.token_bytes))]
    return str(
        concatenated_bytes(vocabulary.token_bytes.take(valid_ids)), "utf-8", "replace"
    )


def _sha256(buffers: Iterable[Buffer]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )
