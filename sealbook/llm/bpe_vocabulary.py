"""Byte-level BPE vocabulary loading and merge algorithms."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scanning merge ranks is quadratic, but fastest for words up to this many bytes.
SHORT_WORD_BYTES = 256

# Sentinels for the rank of an unmergeable pair and for the padding at both ends of a word.
_NO_MERGE = _EDGE = np.iinfo(np.int32).max

# Bytes that represent themselves in a vocabulary file. The rest map to U+0100 onward, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}


class Vocabulary(NamedTuple):
    """The tokens and merge rules of a pretrained tokenizer.

    `pairs` holds the sorted codes of mergeable pairs, `ranks` holds their merge ranks, and
    `merged_ids` maps each rank to the resulting token id.
    """

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray
    added_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a tokenizer JSON file. Raise `ValueError` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text("utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in added_ids
                else bytes(map(_CHAR_TO_BYTE.get, token))
            )
            for token, token_id in (vocab | added_ids).items()
        }
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        pairs = _pair_codes(
            *np.array([[vocab[left], vocab[right]] for left, right in merges]).T
        )
        return cls(
            token_bytes=pa.array(tokens, pa.large_binary()),
            byte_ids=np.int32(
                [
                    vocab[symbol]
                    for symbol in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
                ]
            ),
            pairs=np.sort(pairs),
            ranks=np.argsort(pairs).astype(np.int32),
            merged_ids=np.int32([vocab[left + right] for left, right in merges]),
            added_ids=added_ids,
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word by repeatedly merging its lowest-rank pair, leftmost first on ties."""
        lengths = pc.binary_length(words).to_numpy()
        is_added = pc.is_in(words, pa.array(list(self.added_ids), words.type)).to_numpy(
            False
        )
        is_short = (lengths <= SHORT_WORD_BYTES) & ~is_added
        rare_indices = np.flatnonzero(~is_short)
        encoded = [
            (rare_indices, self._encode_rare(words.take(rare_indices).to_pylist()))
        ]
        encoded += self._merge_short(words, np.where(is_short, lengths, -1))
        indices, ids = zip(*encoded)
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(indices)))

    def _merge_short(
        self, words: pa.Array, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        """Yield batches of fully merged words as (word indices, token ids).

        Each word has a contiguous row in `tokens` and a row of adjacent-pair ranks in `ranks`.
        Each iteration merges the lowest-rank pair and recomputes the two neighbouring ranks.
        Words with the same token count are processed together as one matrix.
        """
        max_length = lengths.max(initial=0)
        indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_length + 2), np.int32)
        ranks = np.empty((0, max_length + 1), np.int32)
        for length in range(max_length, -1, -1):
            new_indices = np.flatnonzero(lengths == length)
            new_tokens = np.full((len(new_indices), length + 2), _EDGE, np.int32)
            word_bytes = np.frombuffer(
                concatenated_bytes(words.take(new_indices)), np.uint8
            )
            new_tokens[:, 1:-1] = self.byte_ids[word_bytes].reshape(
                len(new_indices), length
            )
            indices = np.concatenate([indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks_of(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            done = ranks.min(axis=1) == _NO_MERGE
            offsets = np.arange(done.sum() + 1) * length
            yield indices[done], pa.ListArray.from_arrays(
                offsets, tokens[done, 1:-1].ravel()
            )
            indices = indices[~done]
            tokens = tokens[~done]
            ranks = ranks[~done]

            rows = np.arange(len(indices))
            merge_pos = ranks.argmin(axis=1)
            tokens[rows, merge_pos] = self.merged_ids[ranks[rows, merge_pos]]
            tokens = _delete_per_row(tokens, merge_pos + 1)
            ranks = _delete_per_row(ranks, merge_pos)
            for pair_pos in (merge_pos - 1, merge_pos):
                ranks[rows, pair_pos] = self._ranks_of(
                    tokens[rows, pair_pos], tokens[rows, pair_pos + 1]
                )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = _pair_codes(left, right)
        indices = np.searchsorted(self.pairs[:-1], codes)
        return np.where(self.pairs[indices] == codes, self.ranks[indices], _NO_MERGE)

    def _encode_rare(self, words: list[str]) -> pa.ListArray:
        """Encode added tokens and long words one at a time."""
        ranks = dict(zip(self.pairs.tolist(), self.ranks.tolist())) if words else {}
        ids = [
            (
                [self.added_ids[word]]
                if word in self.added_ids
                else self._merge_long(word, ranks)
            )
            for word in words
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _merge_long(self, word: str, ranks: dict[int, int]) -> list[int]:
        """Apply BPE merges to a long word using a min-heap and a doubly linked list of tokens."""
        tokens = [_EDGE, *self.byte_ids[list(word.encode())].tolist(), _EDGE]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int:
            return ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]], _NO_MERGE)

        heap = sorted((get_pair_rank(pos), pos) for pos in range(1, len(tokens) - 2))
        while heap and heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self.merged_ids[rank]), _EDGE
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for pair_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(pair_pos), pair_pos))
        return [token for token in tokens if token != _EDGE]


def concatenated_bytes(strings: pa.Array) -> pa.Buffer:
    """Return the concatenated bytes of a `take` result, which Arrow stores contiguously."""
    return strings.buffers()[2][
        : pc.sum(pc.binary_length(strings), min_count=0).as_py()
    ]


def _pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _delete_per_row(matrix: np.ndarray, col_indices: np.ndarray) -> np.ndarray:
    """Return the matrix with element `col_indices[i]` removed from each row `i`."""
    n_rows, n_cols = matrix.shape
    return matrix[np.arange(n_cols) != col_indices[:, None]].reshape(n_rows, n_cols - 1)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
    )
