"""Vectorized tokenization of text batches without allocating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        distinct: The unique words, so expensive operations run once per word rather than per occurrence.
        codes: The words in their original order, as indices into `distinct`.
        offsets: The start offset of each text in `codes`, followed by the final end offset.
    """

    distinct: pa.LargeStringArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_group_ids(self.counts)


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `counts` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, boundaries: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of `data` between consecutive `boundaries`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(boundaries, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each UTF-8 byte, calling `classify` once per distinct character."""
    ascii_classes = bytes(classify(chr(code)) for code in range(128)).ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    if len(non_ascii):
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lookup = np.zeros(codepoints.max() + 1, np.uint8)
        distinct_codepoints = np.flatnonzero(np.bincount(codepoints))
        lookup[distinct_codepoints] = [
            classify(chr(codepoint)) for codepoint in distinct_codepoints
        ]
        classes[non_ascii] = np.repeat(
            lookup[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
        )
    return classes


def split_words(texts: pa.Array, is_word_char: Callable[[str], bool]) -> TokenizedTexts:
    """Tokenize `texts` into maximal runs of characters that satisfy `is_word_char`."""
    data, offsets = get_bytes_and_offsets(texts)
    is_word_byte = classify_bytes(data, is_word_char).view(bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = is_word_byte[boundaries[:-1]]
    words = split_bytes(data, boundaries).filter(is_word)
    return encode_words(words, np.searchsorted(boundaries[:-1][is_word], offsets))


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize `texts` on ASCII whitespace."""
    return split_words(texts, lambda char: char not in WHITE_SPACE)


def encode_words(words: pa.LargeBinaryArray, offsets: np.ndarray) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.view(pa.large_string()), encoded.indices.to_numpy(), offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram in `values`, indexed by start position."""
    hashes = np.full(max(len(values) - ngram_size + 1, 0), ngram_size, np.uint64)
    hashes <<= np.uint64(48)
    for i in range(ngram_size):
        hashes += values[i : i + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes
