"""Encoders that embed text and score the similarity between transfers and knowledge base entries."""

import string
import zlib
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

_WORD_COUNTS_TYPE = (
    "struct<words: array<string>, word_counts: array<int>, vector_norm: double>"
)
_WORDS_PER_TILE = 2048
_HASHED_DIMENSIONS = 251
# Words in at least this fraction of the entries use dense matrix products; the rest are multiplied pairwise.
_COMMON_WORD_FRACTION = 1 / 32
_WORD_CHARACTERS = string.ascii_letters + string.digits
# Maps each UTF-8 byte to its lowercase form if it is a word character, and to a space otherwise.
_WORD_TRANSLATION_TABLE = bytes(
    ord(chr(byte).lower() if chr(byte) in _WORD_CHARACTERS else " ")
    for byte in range(256)
)


class Encoder(Protocol):
    """Text embedding interface. Transfers and entries are only comparable if the same encoder embedded both.

    Attributes:
        name: The encoder identifier stored with every entry.
        query_column: The transfer column used as the search query: `embedding` if encoding is expensive and
            should run only once, or `transaction_text` if re-encoding is cheaper than carrying the embedding.
    """

    name: str
    query_column: str

    def encode(self, text: Column) -> Column:
        """Return the embedding of `text`. Null input returns null at no encoding cost."""

    def prepare(self, values: pa.Array) -> Any:
        """Convert queries or embeddings to the format `similarities` reads fastest. Runs inside a task."""

    def similarities(self, queries: Any, entries: Any) -> np.ndarray:
        """Return the similarity matrix of non-null `query_column` values and embeddings, inside a task."""

    def points(self, values: pa.Array) -> np.ndarray:
        """Convert non-null queries or embeddings to the points used to partition a large index.

        Runs inside a task. Except for word counts, similarity must equal 1 minus half the squared distance
        between the points.
        """


def with_query_column(transfers: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the encoder's `query_column`, computed from `transaction_text`, if it is missing."""
    if encoder.query_column in transfers.columns:
        return transfers
    return transfers.withColumn(
        encoder.query_column, encoder.encode(col("transaction_text"))
    )


class WordCountEncoder:
    """Bag-of-words encoder scored by cosine similarity. Its embeddings need no model or feature hashing."""

    name = "word-counts"
    query_column = "transaction_text"

    def encode(self, text: Column) -> Column:
        return arrow_udf(count_words, _WORD_COUNTS_TYPE)(text)

    def prepare(self, values: Any) -> "_SparseCounts":
        if isinstance(values, _SparseCounts):
            return values
        is_embedded = pa.types.is_struct(values.type)
        return (
            _SparseCounts.of_embeddings(values)
            if is_embedded
            else _SparseCounts.of_texts(values)
        )

    def similarities(self, queries: Any, entries: Any) -> np.ndarray:
        return self.prepare(queries).cosines(self.prepare(entries))

    def points(self, values: pa.Array) -> np.ndarray:
        return self.prepare(values).hashed(_HASHED_DIMENSIONS)


WORD_COUNT_ENCODER = WordCountEncoder()


def count_words(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words in code point order, their counts, and the L2 norm of the counts."""
    sparse_counts = _SparseCounts.of_texts(texts)
    offsets = pa.array(
        np.searchsorted(sparse_counts.rows, np.arange(len(texts) + 1)), pa.int32()
    )
    fields = {
        "words": pa.ListArray.from_arrays(
            offsets, sparse_counts.words.take(sparse_counts.columns)
        ),
        "word_counts": pa.ListArray.from_arrays(
            offsets, pa.array(sparse_counts.counts, pa.int32())
        ),
        "vector_norm": pa.array(sparse_counts.norms),
    }
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=texts.is_null()
    )


@dataclass(frozen=True)
class _SparseCounts:
    """Sparse word counts for `size` texts, in coordinate (COO) format.

    The word `words[columns[i]]` occurs `counts[i]` times in text `rows[i]`.
    """

    size: int
    words: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Tokenize `texts` and return the word counts, ordered by text and then by word."""
        # Concatenating copies a sliced array into its own buffers.
        validity, offsets, data = pa.concat_arrays([texts]).buffers()
        normalized = pa.py_buffer(bytes(data or b"").translate(_WORD_TRANSLATION_TABLE))
        split = pc.ascii_split_whitespace(
            pa.Array.from_buffers(
                texts.type, len(texts), [validity, offsets, normalized]
            )
        )
        tokens = split.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()

        width = max(len(order), 1)
        keys = (
            pc.list_parent_indices(split).to_numpy() * width
            + np.argsort(order)[encoded.indices.to_numpy()]
        )
        unique_keys, counts = np.unique(keys[is_word], return_counts=True)
        return cls(
            len(texts),
            encoded.dictionary.take(order),
            *np.divmod(unique_keys, width),
            counts
        )

    @classmethod
    def of_embeddings(cls, embeddings: pa.Array) -> Self:
        words = embeddings.field("words")
        encoded = words.flatten().dictionary_encode()
        rows = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
        counts = embeddings.field("word_counts").flatten().to_numpy()
        return cls(
            len(words), encoded.dictionary, rows, encoded.indices.to_numpy(), counts
        )

    @cached_property
    def norms(self) -> np.ndarray:
        return np.sqrt(
            np.bincount(
                self.rows, np.square(self.counts, dtype=float), minlength=self.size
            )
        )

    @cached_property
    def weights(self) -> np.ndarray:
        """The counts, L2-normalized per text."""
        return self.counts / self.norms[self.rows]

    def cosines(self, other: Self) -> np.ndarray:
        """Return the cosine similarity matrix between these texts and those of `other`."""
        document_frequency = np.bincount(other.columns, minlength=len(other.words))
        is_shared = pc.is_in(other.words, self.words).to_numpy(zero_copy_only=False)
        is_common = document_frequency >= other.size * _COMMON_WORD_FRACTION

        scores = np.zeros((self.size, other.size))
        common_words = other.words.filter(is_shared & is_common)
        for start in range(0, len(common_words), _WORDS_PER_TILE):
            words = common_words.slice(start, _WORDS_PER_TILE)
            scores += self._matrix(words) @ other._matrix(words).T

        rare_words = other.words.filter(is_shared & ~is_common)
        if len(rare_words):
            left_idx, right_idx = _equi_join_indices(
                self._places(rare_words), other._places(rare_words)
            )
            products = self.weights[left_idx] * other.weights[right_idx]
            np.add.at(scores, (self.rows[left_idx], other.rows[right_idx]), products)
        return scores

    def hashed(self, dimensions: int) -> np.ndarray:
        """Return a dense vector per text by feature hashing: a word's hash sets its dimension and sign."""
        hashes = np.array(
            [zlib.crc32(word.encode()) for word in self.words.to_pylist()], np.int64
        )
        signs, buckets = np.divmod(hashes[self.columns] % (2 * dimensions), dimensions)
        points = np.zeros((self.size, dimensions))
        np.add.at(points, (self.rows, buckets), self.weights * (1 - 2 * signs))
        return points

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the index in `words` of each count's word, or -1 if it is absent."""
        return pc.index_in(self.words, words).fill_null(-1).to_numpy()[self.columns]

    def _matrix(self, words: pa.Array) -> np.ndarray:
        """Return the dense text-by-word weights for `words`. Other words go to an extra, discarded column."""
        matrix = np.zeros((self.size, len(words) + 1))
        matrix[self.rows, self._places(words)] = self.weights
        return matrix[:, :-1]


def _equi_join_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `left` and `right` of all pairs with equal values, excluding -1."""
    left_idx = np.flatnonzero(left >= 0)
    order = np.argsort(right)
    starts, ends = (
        np.searchsorted(right[order], left[left_idx], side)
        for side in ("left", "right")
    )
    sizes = ends - starts
    return (
        left_idx.repeat(sizes),
        order[(ends - sizes.cumsum()).repeat(sizes) + np.arange(sizes.sum())],
    )
