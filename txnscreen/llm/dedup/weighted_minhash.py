"""Improved consistent weighted sampling (Ioffe, 2010) and the exact weighted Jaccard similarity it estimates.

For each sample and shingle of weight w, draw r and c from Gamma(2, 1) and b from Uniform(0, 1), then compute
t = floor(ln w / r + b) and a = c / exp(r * (t - b + 1)). A text's sample is the shingle that minimizes a,
paired with its t. The probability that two texts' samples collide equals their weighted Jaccard similarity.
"""

import numpy as np

from txnscreen.llm.dedup.shingles import Bags, Weighting, term_weight
from txnscreen.llm.text.words import expand_ranges, counts_to_offsets

_DRAW_BITS = 16
_CELLS_PER_PRODUCT = 1 << 21


class WeightedMinHasher:
    """Hashes weighted bags of shingles into `bands` LSH bands of `rows` samples each.

    A shingle's per-sample hash indexes a precomputed table of (r, c, b) draws. The table is sorted by the
    value of a at weight 1, the weight of most shingles, so among those the minimum hash also minimizes a.
    The formula is therefore evaluated only for that shingle and for shingles with non-unit weights.
    """

    def __init__(self, bands: int, rows: int, seed: int) -> None:
        self._bands, self._rows = bands, rows
        rng = np.random.default_rng(seed)
        (r, c), b = rng.gamma(2.0, size=(2, 1 << _DRAW_BITS)), rng.uniform(
            0, 1 - 1e-6, 1 << _DRAW_BITS
        )
        order = np.argsort(np.log(c) - r * (1 - b))
        self._r, self._c, self._b = (
            values[order].astype(np.float32) for values in (r, c, b)
        )
        self._factors, self._masks = rng.integers(
            0, 1 << 32, (2, bands * rows), np.uint32
        ) | np.uint32(1)

    def samples(self, bags: Bags, weights: np.ndarray) -> np.ndarray:
        """Return a 32-bit hash of the selected (shingle, t) pair for each sample and text."""
        keys = bags.shingles.astype(np.uint32)
        text_ids = bags.owners
        is_unit_weight = weights == 1
        unit_keys = keys[is_unit_weight]
        non_unit_keys = keys[~is_unit_weight]
        unit_starts = np.flatnonzero(np.diff(text_ids[is_unit_weight], prepend=-1))

        candidate_text_ids = np.concatenate(
            [text_ids[is_unit_weight][unit_starts], text_ids[~is_unit_weight]]
        )
        text_order = np.argsort(candidate_text_ids, kind="stable")
        starts = counts_to_offsets(np.bincount(candidate_text_ids))[:-1]
        log_weights = np.log(
            np.concatenate([np.ones(len(unit_starts)), weights[~is_unit_weight]])
        )[text_order]
        log_weights = log_weights.astype(np.float32)

        signatures = np.empty((len(self._factors), len(starts)), np.uint32)
        for sample, (factor, mask) in enumerate(zip(self._factors, self._masks)):
            min_unit_hashes = np.minimum.reduceat(
                (unit_keys ^ mask) * factor, unit_starts
            )
            hashes = np.concatenate([min_unit_hashes, (non_unit_keys ^ mask) * factor])[
                text_order
            ]
            draw_indices = (hashes >> (32 - _DRAW_BITS)).astype(np.intp)
            r = self._r[draw_indices]
            c = self._c[draw_indices]
            b = self._b[draw_indices]
            t = np.floor(log_weights / r + b)
            a = c * np.exp(r * (b - t - 1))
            sample_hashes = hashes + t.astype(np.int32).view(np.uint32) * np.uint32(
                0x9E3779B9
            )
            # Positive floats sort like their bit patterns, so one reduction finds the minimum a and its hash.
            packed = (
                a.view(np.uint32).astype(np.uint64) << np.uint64(32) | sample_hashes
            )
            signatures[sample] = np.minimum.reduceat(packed, starts).astype(np.uint32)
        return signatures

    def buckets(self, bags: Bags, weights: np.ndarray) -> np.ndarray:
        """Return the LSH bucket for each text and band: a 64-bit hash of the band's index and samples."""
        hashes = np.arange(self._bands, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in self.samples(bags, weights).reshape(self._rows, self._bands, -1):
            hashes = (hashes + row) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        return hashes.view(np.int64).T


def weighted_jaccard(bags: Bags, weighting: Weighting) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights.

    The n-th occurrence of a shingle is a separate feature, weighted by its marginal contribution to the
    shingle's weight. The sum of minimums is then the total weight of shared features, a matrix product.
    """
    num_texts = len(bags.offsets) - 1
    occurrence = expand_ranges(np.ones_like(bags.counts), bags.counts)
    text_ids = np.repeat(bags.owners, bags.counts)
    shingles = np.repeat(bags.shingles, bags.counts)
    weights = (term_weight(occurrence) - term_weight(occurrence - 1)) * weighting.idf(
        shingles
    )
    totals = np.bincount(text_ids, weights)

    features = shingles + occurrence * 0x1E3779B97F4A7C15
    order = np.argsort(features)
    equals_previous = np.concatenate([[False], np.diff(features[order]) == 0, [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    shared_indices = order[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersection = np.zeros((num_texts, num_texts))
    chunk_size = max(_CELLS_PER_PRODUCT // num_texts, 1)
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        sqrt_weights = np.zeros((num_texts, columns[chunk][-1] - start + 1))
        sqrt_weights[text_ids[shared_indices[chunk]], columns[chunk] - start] = np.sqrt(
            weights[shared_indices[chunk]]
        )
        intersection += sqrt_weights @ sqrt_weights.T
    np.fill_diagonal(intersection, totals)
    return intersection / (totals[:, None] + totals - intersection)
