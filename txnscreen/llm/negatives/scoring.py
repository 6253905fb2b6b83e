"""Executor-side scoring of an anchor block against a row block, pruned to the top-k candidate pairs.

Both blocks have `vec_id`, `label` and `embedding` columns.
"""

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnscreen.llm.negatives.windows import MiningSettings
from txnscreen.llm.text.words import expand_ranges, counts_to_offsets

PAIRS_SCHEMA = "anchor_id long, score long, vec_id long"

_MAX_SCORES_PER_CHUNK = 1 << 21
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# The float64 inner product of two integer vectors is exact if the product of their norms is below this limit.
_FLOAT64_EXACT_LIMIT = 2.0**52


def best_of_same_label(
    settings: MiningSettings, anchors: pa.Table, rows: pa.Table
) -> pa.Table:
    """Return each anchor's top-scoring rows in the block with the same label, excluding the anchor itself."""
    rows, candidates = rows.sort_by("vec_id"), []
    ids = rows["vec_id"].to_numpy()
    anchor_ids = anchors["vec_id"].to_pylist()
    for anchor_id, (scores, same_label) in zip(
        anchor_ids, _iter_anchor_scores(anchors, rows, settings.scale)
    ):
        top_k = _top_k_indices(
            scores, np.flatnonzero(same_label & (ids != anchor_id)), settings.positives
        )
        candidates.append((anchor_id, scores[top_k], ids[top_k]))
    return _to_pairs_table(candidates)


def best_in_windows(
    settings: MiningSettings, anchors: pa.Table, rows: pa.Table
) -> pa.Table:
    """Return each anchor's top-scoring negatives within the score window of each of its `positive_scores`."""
    rows, candidates = rows.sort_by("vec_id"), []
    ids = rows["vec_id"].to_numpy()
    anchor_records = anchors.select(["vec_id", "positive_scores"]).to_pylist()
    for anchor, (scores, same_label) in zip(
        anchor_records, _iter_anchor_scores(anchors, rows, settings.scale)
    ):
        windows = [settings.window(score) for score in anchor["positive_scores"]]
        eligible = np.flatnonzero(
            ~same_label & (scores >= min(window.start for window in windows))
        )
        per_window = (
            eligible[(scores[eligible] >= w.start) & (scores[eligible] < w.stop)]
            for w in windows
        )
        top_k = np.unique(
            np.concatenate(
                [
                    _top_k_indices(scores, indices, settings.negatives)
                    for indices in per_window
                ]
            )
        )
        candidates.append((anchor["vec_id"], scores[top_k], ids[top_k]))
    return _to_pairs_table(candidates)


def _iter_anchor_scores(
    anchors: pa.Table, rows: pa.Table, scale: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each anchor's scores against all rows, with a mask of the rows that share its label."""
    if not len(anchors) or not len(rows):
        return
    dim = min(
        pc.max(pc.list_value_length(block["embedding"])).as_py()
        for block in (anchors, rows)
    )
    left, right = (
        _quantize_vectors(block["embedding"].combine_chunks(), dim, scale)
        for block in (anchors, rows)
    )
    right_norms = np.linalg.norm(right, axis=1)
    labels = rows["label"].combine_chunks().dictionary_encode()
    anchor_labels = (
        pc.index_in(anchors["label"], labels.dictionary).fill_null(-1).to_numpy()
    )
    row_labels = labels.indices.to_numpy()
    chunk_size = max(_MAX_SCORES_PER_CHUNK // len(rows), 1)
    for start in range(0, len(anchors), chunk_size):
        chunk = slice(start, start + chunk_size)
        for scores, label in zip(
            _inner_products(left[chunk], right, right_norms), anchor_labels[chunk]
        ):
            yield scores, row_labels == label


def _quantize_vectors(vectors: pa.ListArray, dim: int, scale: int) -> np.ndarray:
    """Quantize the vectors into a matrix, truncating or zero-padding to `dim`, the dimension both blocks share."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim))
    clipped_lengths = np.minimum(lengths, dim)
    values = vectors.flatten().to_numpy()
    matrix[np.arange(dim) < clipped_lengths[:, None]] = values[
        expand_ranges(counts_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return np.floor(matrix * scale, out=matrix)


def _inner_products(
    left: np.ndarray, right: np.ndarray, right_norms: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, falling back to Python integers for rare pairs too large for float64."""
    products = left @ right.T
    left_norms = np.linalg.norm(left, axis=1)
    if left_norms.max() * right_norms.max() < _FLOAT64_EXACT_LIMIT:
        return products.astype(np.int64)
    needs_fallback = np.outer(left_norms, right_norms) >= _FLOAT64_EXACT_LIMIT
    scores = np.where(needs_fallback, 0, products).astype(np.int64)
    for anchor_idx, row_idx in np.argwhere(needs_fallback):
        exact_score = sum(
            map(operator.mul, map(int, left[anchor_idx]), map(int, right[row_idx]))
        )
        scores[anchor_idx, row_idx] = min(max(exact_score, _LOWEST), _HIGHEST)
    return scores


def _top_k_indices(scores: np.ndarray, indices: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` highest-scoring `indices`, which must be sorted ascending. Ties go to the lowest index."""
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(~scores[indices], kind="stable")[:k]]


def _to_pairs_table(candidates: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    arrays = [
        np.stack([np.full(len(ids), anchor_id), scores, ids])
        for anchor_id, scores, ids in candidates
    ]
    return pa.table(
        [*np.hstack([np.zeros((3, 0), np.int64), *arrays])],
        ["anchor_id", "score", "vec_id"],
    )
