"""Sort key encoding for scored pairs, and a single-pass sweep over a sorted partition.

A key packs the anchor id, inverted score and row id, so byte order matches each anchor's ranking.
Each positive defines a score window below its own score, which collects negatives as the sweep proceeds.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

_KEY_FORMAT = ">3Q"
_SIGN_OFFSET = 2**63
_ANCHOR_BYTES = 8


@dataclass(frozen=True)
class MiningSettings:
    """Settings for selecting an anchor's positives and negatives.

    Attributes:
        positives: Number of top-scoring rows with the anchor's label to use as positives, excluding itself.
        negatives: Maximum number of negatives per positive.
        floor_percent: Minimum negative score, as a percentage of the positive's. Lower ones are too easy.
        ceiling_percent: Maximum negative score, on the same scale. Higher ones are likely mislabelled positives.
        scale: Quantization factor. Components are multiplied by it and floored, so scores are exact integers.
    """

    positives: int = 5
    negatives: int = 5
    floor_percent: int = 80
    ceiling_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1")
        if not 0 <= self.floor_percent < self.ceiling_percent <= 100:
            raise ValueError(
                "floor_percent must lie below ceiling_percent, and both between 0 and 100"
            )

    def window(self, positive_score: int) -> range:
        """Return the allowed score range for negatives, which is empty if `positive_score` is below 0."""
        min_score = -(-positive_score * self.floor_percent // 100)
        return range(min_score, positive_score * self.ceiling_percent // 100 + 1)


class ScoredPair(NamedTuple):
    anchor_id: int
    score: int
    vec_id: int
    is_positive: bool


def pack_sort_key(anchor_id: int, score: int, vec_id: int) -> bytes:
    return struct.pack(
        _KEY_FORMAT,
        anchor_id + _SIGN_OFFSET,
        _SIGN_OFFSET - 1 - score,
        vec_id + _SIGN_OFFSET,
    )


def unpack_sort_key(key: bytes) -> tuple[int, int, int]:
    anchor_id, inverted_score, vec_id = struct.unpack(_KEY_FORMAT, key)
    return (
        anchor_id - _SIGN_OFFSET,
        _SIGN_OFFSET - 1 - inverted_score,
        vec_id - _SIGN_OFFSET,
    )


def anchor_hash(key: bytes) -> int:
    """Hash the anchor prefix of a key, so all keys for an anchor go to the same partition."""
    return zlib.crc32(key[:_ANCHOR_BYTES])


@dataclass
class _NegativeWindow:
    positive: ScoredPair
    scores: range
    taken: int = 0

    def take(self, negative: ScoredPair) -> tuple:
        self.taken += 1
        anchor_id, score, vec_id, _ = self.positive
        return anchor_id, vec_id, self.taken, negative.vec_id, score, negative.score


def sweep(
    settings: MiningSettings, records: Iterable[tuple[bytes, bool]]
) -> Iterator[tuple]:
    """Yield triplet rows from a sorted partition of `(key, is_positive)` records. Runs on executors.

    Only the open windows and the first negatives at the current score are buffered, regardless of ranking size.
    """
    pairs = (
        ScoredPair(*unpack_sort_key(key), is_positive) for key, is_positive in records
    )
    for _, anchor_pairs in groupby(pairs, lambda pair: pair.anchor_id):
        windows = []
        for score, tied_pairs in groupby(anchor_pairs, lambda pair: pair.score):
            # Buffer tied negatives: those with a lower id sort before the positive, so its window isn't open yet.
            tied_negatives = []
            for pair in tied_pairs:
                if pair.is_positive:
                    windows.append(
                        new_window := _NegativeWindow(pair, settings.window(score))
                    )
                    yield from map(
                        new_window.take,
                        tied_negatives if score in new_window.scores else (),
                    )
                else:
                    yield from (
                        window.take(pair)
                        for window in windows
                        if score in window.scores
                    )
                    tied_negatives = [*tied_negatives, pair][: settings.negatives]
                windows = [
                    w
                    for w in windows
                    if w.taken < settings.negatives and w.scores.start <= score
                ]
