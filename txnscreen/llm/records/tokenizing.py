"""Tokenization with the tokenizers library, caching the token ids of each distinct piece of text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from txnscreen.llm.bpe.codec import group_ids_by_text
from txnscreen.llm.bpe.pieces import split_pieces
from txnscreen.llm.bpe.vocabulary import byte_alphabet
from txnscreen.llm.text.words import as_lists, counts_to_offsets, get_bytes_and_offsets

MAX_CACHED_PIECES = 500_000
_PIECES_PER_CALL = 500


class CachingTokenizer:
    """Encodes batches of texts like `Tokenizer.encode`, without adding tokens, truncating or padding.

    BPE merges never cross piece boundaries, so token ids can be cached per piece. When the cache exceeds
    `capacity` pieces, the newer half is evicted, because frequent pieces tend to appear early.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int = MAX_CACHED_PIECES) -> None:
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._model = tokenizer.model
        self._alphabet = byte_alphabet()
        self._special_tokens = [token.content for token in added_tokens.values()]
        self._capacity = max(capacity, 2 * len(added_tokens))
        self._pieces = pa.array(self._special_tokens, pa.large_string())
        self._ids = pa.array(
            [[token_id] for token_id in added_tokens], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._pieces) > self._capacity:
            self._pieces, self._ids = (
                self._pieces[: self._capacity // 2],
                self._ids[: self._capacity // 2],
            )
        pieces = split_pieces(texts, self._special_tokens)
        # Hashing the batch's pieces and probing with the cached ones is faster than the reverse.
        batch_indices = (
            pc.index_in(self._pieces, pieces.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces.distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_miss = cache_indices < 0
        misses = pieces.distinct.filter(is_miss)
        cache_indices[is_miss] = len(self._pieces) + np.arange(len(misses))
        new_ids = [
            self._ask(misses[i : i + _PIECES_PER_CALL])
            for i in range(0, len(misses), _PIECES_PER_CALL)
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return group_ids_by_text(pieces, self._ids.take(cache_indices))

    def _ask(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(pieces)
        byte_chars = data.tobytes().decode("latin-1").translate(self._alphabet)
        tokenized = [
            self._model.tokenize(byte_chars[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        ids = np.array([token.id for tokens in tokenized for token in tokens], np.int32)
        return as_lists(counts_to_offsets(list(map(len, tokenized))), ids)
