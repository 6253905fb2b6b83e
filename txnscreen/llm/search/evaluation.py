"""Top-k retrieval for one query on one shard, using hybrid evaluation (Fontoura et al., 2011).

Short posting lists are accumulated term-at-a-time into a single list with a known upper bound, which also
provides the initial threshold. That list and the long lists are then traversed document-at-a-time with
MaxScore (Turtle and Flood, 1995). Lists whose combined upper bound is below the threshold are non-essential:
they generate no candidates and are only probed for candidates from the essential lists.
"""

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np

_EXHAUSTED = 2**63


class ScoredPostingList(NamedTuple):
    """A term's `documents` in ascending order, their `scores`, and the maximum score (`bound`)."""

    documents: np.ndarray
    scores: np.ndarray
    bound: int

    @classmethod
    def of(cls, documents: np.ndarray, scores: np.ndarray) -> Self:
        return cls(documents, scores, int(scores.max(initial=0)))

    def scores_of(self, documents: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self.documents, documents).clip(
            max=len(self.documents) - 1
        )
        return np.where(
            self.documents[positions] == documents, self.scores[positions], 0
        )


class PostingCursor:
    """Forward-only cursor over a posting list. `document` is the current document."""

    __slots__ = "_documents", "_scores", "_at", "document"

    def __init__(self, postings: ScoredPostingList) -> None:
        self._documents = memoryview(postings.documents)
        self._scores = memoryview(postings.scores)
        self._move_to(0)

    def take(self, document: int) -> int:
        """Advance past `document` and return its score in this list, or 0 if it is absent."""
        if self.document < document:
            self._move_to(bisect_left(self._documents, document, self._at))
        if self.document != document:
            return 0
        self._move_to(self._at + 1)
        return self._scores[self._at - 1]

    def _move_to(self, position: int) -> None:
        self._at, self.document = position, (
            self._documents[position] if position < len(self._documents) else _EXHAUSTED
        )


def top_k_documents(
    posting_lists: Sequence[ScoredPostingList], k: int, max_short_length: float
) -> list[tuple[int, int]]:
    """Return the top `k` (document, score) pairs with positive scores. Ties go to the lower document number."""
    long_lists = [
        postings
        for postings in posting_lists
        if len(postings.documents) > max_short_length
    ]
    merged = _merge_short_lists(
        [
            postings
            for postings in posting_lists
            if len(postings.documents) <= max_short_length
        ]
    )
    threshold = _initial_threshold(merged, long_lists, k)
    is_candidate = (
        merged.scores + sum(postings.bound for postings in long_lists) >= threshold
    )
    return _max_score_top_k(
        [
            ScoredPostingList.of(
                merged.documents[is_candidate], merged.scores[is_candidate]
            ),
            *long_lists,
        ],
        k,
        threshold,
    )


def _merge_short_lists(short_lists: Sequence[ScoredPostingList]) -> ScoredPostingList:
    accumulators = np.zeros(
        max((postings.documents[-1] + 1 for postings in short_lists), default=0),
        np.int64,
    )
    for postings in short_lists:
        accumulators[postings.documents] += postings.scores
    documents = np.flatnonzero(accumulators)
    return ScoredPostingList.of(documents, accumulators[documents])


def _initial_threshold(
    merged: ScoredPostingList, long_lists: Sequence[ScoredPostingList], k: int
) -> int:
    """Return a lower bound on the k-th best score: the minimum full score of the top `k` accumulators."""
    if len(merged.scores) < k:
        return 1
    top_indices = np.argpartition(merged.scores, -k)[-k:]
    return int(
        sum(
            (
                postings.scores_of(merged.documents[top_indices])
                for postings in long_lists
            ),
            merged.scores[top_indices],
        ).min()
    )


def _max_score_top_k(
    posting_lists: Sequence[ScoredPostingList], k: int, threshold: int
) -> list[tuple[int, int]]:
    posting_lists = sorted(posting_lists, key=lambda postings: postings.bound)
    cursors = [*map(PostingCursor, posting_lists)]
    cumulative_bounds = [*accumulate(postings.bound for postings in posting_lists)]
    heap, first_essential = [], bisect_left(cumulative_bounds, threshold)
    while (
        document := min(
            [cursor.document for cursor in cursors[first_essential:]],
            default=_EXHAUSTED,
        )
    ) < _EXHAUSTED:
        score = sum([cursor.take(document) for cursor in cursors[first_essential:]])
        for i in reversed(range(first_essential)):
            if score + cumulative_bounds[i] < threshold:
                break
            score += cursors[i].take(document)
        if score >= threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -document)
            )
            if len(heap) == k:
                # Ties go to the earlier document, so later ones must score strictly higher.
                threshold = heap[0][0] + 1
                first_essential = bisect_left(cumulative_bounds, threshold)
    return [
        (-negated_document, score)
        for score, negated_document in sorted(heap, reverse=True)
    ]
