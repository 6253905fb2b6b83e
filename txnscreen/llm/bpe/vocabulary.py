"""Byte-level BPE vocabulary and merge rules, with exact word encoding and token id decoding."""

import heapq
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from txnscreen.llm.text.words import (
    as_lists,
    split_bytes,
    counts_to_offsets,
    get_bytes_and_offsets,
)

# Vectorized merge rounds are quadratic in word length, so longer words use a heap.
MAX_BYTES_MERGED_IN_ROUNDS = 64


def default_tokenizer_path() -> str:
    """Return the path of the 50k byte-level vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer_file(path: str | None = None) -> dict:
    """Load a `tokenizers` JSON config, raising ValueError unless it describes plain byte-level BPE."""
    config = json.loads(
        Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
    )
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return config


def byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table. Visible bytes map to themselves, the rest to U+0100 onwards."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


class Vocabulary:
    """Array-backed vocabulary and merge rules loaded from a tokenizer file.

    Attributes:
        special_ids: Mapping from special token to token id.
    """

    def __init__(self, path: str | None = None) -> None:
        config = read_tokenizer_file(path)
        vocab = config["model"]["vocab"]
        alphabet = byte_alphabet()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = np.array(
            [vocab[character] for character in alphabet], np.int64
        )
        self._pairs = pd.Index(
            np.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            )
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each piece's bytes as token ids by repeatedly merging the leftmost pair with the lowest rank."""
        special_tokens = pa.array(self.special_ids, words.type)
        is_long = pc.greater(pc.binary_length(words), MAX_BYTES_MERGED_IN_ROUNDS)
        needs_fallback = pc.or_(is_long, pc.is_in(words, special_tokens)).to_numpy(
            zero_copy_only=False
        )
        fallback_ids = [
            (
                [self.special_ids[word]]
                if word in self.special_ids
                else self._merge_by_heap(word.encode())
            )
            for word in words.filter(needs_fallback).to_pylist()
        ]
        batch_ids = self._merge_in_rounds(words.filter(~needs_fallback))
        return interleave(
            batch_ids, pa.array(fallback_ids, batch_ids.type), needs_fallback
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each sequence to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        data, token_offsets = get_bytes_and_offsets(self._spellings.take(valid_ids))
        texts = split_bytes(
            data,
            token_offsets[
                counts_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _ranks(self, ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each adjacent pair along the last axis, or max rank + 1 if it has none."""
        pairs = ids[..., :-1] << 32 | ids[..., 1:]
        ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def _merge_in_rounds(self, words: pa.Array) -> pa.ListArray:
        """Merge words in batches of equal token count. Each merge moves a word to the next shorter batch."""
        data, offsets = get_bytes_and_offsets(words)
        lengths, starts = np.diff(offsets), offsets[:-1]
        final_ids = np.full(len(data), -1, np.int32)
        final_counts = np.zeros(len(words), np.int64)
        max_width = int(lengths.max(initial=0))
        rows = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_rows = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new_rows])
            ids = np.concatenate(
                [ids, self._byte_ids[data[starts[new_rows, None] + columns]]]
            )
            ranks = self._ranks(ids)
            min_ranks = ranks.min(axis=1, initial=len(self._pairs))
            done = min_ranks == len(self._pairs)
            final_ids[starts[rows[done], None] + columns], final_counts[rows[done]] = (
                ids[done],
                width,
            )
            if width > 1:
                rows = rows[~done]
                ids = ids[~done]
                merge_positions = ranks[~done].argmin(axis=1)
                ids = np.where(
                    columns[:-1] < merge_positions[:, None], ids[:, :-1], ids[:, 1:]
                )
                ids[np.arange(len(ids)), merge_positions] = self._merged_ids[
                    min_ranks[~done]
                ]
        return as_lists(counts_to_offsets(final_counts), final_ids[final_ids >= 0])

    def _merge_by_heap(self, word: bytes) -> list[int]:
        """Merge a single word of any length using a linked list and a min-heap of candidate pairs."""
        byte_ids = self._byte_ids[np.frombuffer(word, np.uint8)]
        no_merge = len(self._pairs)
        ids = byte_ids.tolist()
        ranks = [*self._ranks(byte_ids).tolist(), no_merge]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank < no_merge]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos], ranks[removed_pos] = (
                int(self._merged_ids[rank]),
                None,
                no_merge,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            ranks[pos] = no_merge
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if left >= 0 and right < len(ids):
                    pair = ids[left] << 32 | ids[right]
                    ranks[left] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else no_merge
                    )
                    if ranks[left] < no_merge:
                        heapq.heappush(heap, (ranks[left], left))
        return [token_id for token_id in ids if token_id is not None]


def interleave(first: pa.Array, second: pa.Array, from_second: np.ndarray) -> pa.Array:
    """Interleave two arrays, taking the next value from `second` where `from_second` is true, else from `first`."""
    positions = (
        np.where(
            from_second, len(first) + np.cumsum(from_second), np.cumsum(~from_second)
        )
        - 1
    )
    return pa.concat_arrays([first, second]).take(positions)
