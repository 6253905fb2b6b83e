r"""Byte-level BPE pre-tokenization: split texts into pieces that are merged independently.

Equivalent to the pattern `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`,
expressed as rules on adjacent characters so that it can be vectorized.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from txnscreen.llm.text.words import (
    TokenizedTexts,
    classify_bytes,
    split_bytes,
    encode_words,
    get_bytes_and_offsets,
)

# Contraction suffixes in the pattern, without the leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One example per character class: letter, number and symbol. A character in none of these is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_SPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)


def split_pieces(
    texts: pa.Array, special_tokens: Collection[str] = ()
) -> TokenizedTexts:
    """Split each text losslessly into pieces. A special token is one piece and acts as a text boundary."""
    data, offsets = get_bytes_and_offsets(texts)
    special_spans = _find_special_tokens(data, offsets, special_tokens)
    is_segment_end = np.zeros(len(data) + 1, bool)
    is_segment_end[offsets] = True
    is_segment_end[[boundary for span in special_spans for boundary in span]] = True

    classes = classify_bytes(data, _classify_character)
    is_boundary = is_segment_end.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run, and attach it to the next piece if it is an ASCII space.
    word_starts = (
        np.flatnonzero(
            (classes[:-1] == _SPACE_CLASS)
            & (classes[1:] != _SPACE_CLASS)
            & ~is_segment_end[1:-1]
        )
        + 1
    )
    last_spaces = word_starts - 1
    while (is_continuation_byte := (data[last_spaces] & 0xC0) == 0x80).any():
        last_spaces = last_spaces - is_continuation_byte
    is_boundary[last_spaces] = True
    is_boundary[word_starts[data[last_spaces] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(data)]
        for step, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + step] == byte) & ~is_segment_end[matches + step]
            ]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    boundaries = np.flatnonzero(is_boundary)
    return encode_words(
        split_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode tables may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matching_classes = (
        i
        for i, example in enumerate(_CHAR_CLASS_EXAMPLES)
        if len(pre_tokenize(example + character)) == 1
    )
    return next(matching_classes, _SPACE_CLASS)


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, tokens: Collection[str]
) -> list[tuple[int, int]]:
    pattern = re.compile(
        "|".join(map(re.escape, sorted(tokens, key=len, reverse=True))).encode()
    )
    if not tokens or not pattern.search(data.data):
        return []
    text_spans = pairwise(offsets.tolist())
    return [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(data.data, start, end)
    ]
