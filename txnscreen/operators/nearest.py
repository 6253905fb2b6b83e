"""Exact nearest-neighbour search within a task, and the tie-breaking rule for merging partial results.

Tasks compare tiles of queries and entries as matrices and keep only the top k, so query-entry pairs are never
materialized as rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    concat,
    sort_array,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from txnscreen.operators.encoders import Encoder

# Similarities this close count as equal, so floating-point error cannot affect ties or threshold checks.
TOLERANCE = 1e-12
# Entry columns used by the search. All other columns are returned in the output and break ties in column order.
SEARCH_COLUMNS = ("embedding", "visible_after")

_TILE_SIZE = 1024
_NULL_TIMESTAMP = np.iinfo(np.int64).min


def neighbours_type(entry_schema: StructType) -> ArrayType:
    output_fields = [
        field for field in entry_schema if field.name not in SEARCH_COLUMNS
    ]
    return ArrayType(StructType(output_fields).add("similarity", "double").toNullable())


def merge_top_k(neighbours: Column, k: int) -> Column:
    """Return the top `k` neighbours from several partial searches, breaking ties as `TopK` does."""

    def append_next_best(selected: Column, _: Column) -> Column:
        remaining = F.filter(
            neighbours, lambda neighbour: ~array_contains(selected, neighbour)
        )

        def break_tie(max_similarity: Column) -> Column:
            tied = F.filter(
                remaining,
                lambda neighbour: neighbour["similarity"] >= max_similarity - TOLERANCE,
            )
            return F.slice(sort_array(tied), 1, 1)

        # Wrap the maximum similarity in an array so it is evaluated once rather than for every neighbour.
        return concat(
            selected, transform(array(array_max(remaining["similarity"])), break_tie)[0]
        )

    return aggregate(
        F.slice(neighbours, 1, k), F.slice(neighbours, 1, 0), append_next_best
    )


class TopK:
    """Tracks the top `k` entries for each query across tiles. Ties go to the lowest entry index."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.full((num_queries, k), -np.inf)
        self.entries = np.zeros((num_queries, k), dtype=np.int64)

    def offer(
        self, query_indices: np.ndarray, entry_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a `query_indices` by `entry_indices` score matrix into the top k. Mutates `scores`."""
        k = self.scores.shape[1]
        tile_scores, columns = _pop_top_k(scores, min(k, len(entry_indices)))
        candidates = np.hstack([self.entries[query_indices], entry_indices[columns]])
        sort_order = np.arange(len(query_indices))[:, None], candidates.argsort(axis=1)
        self.scores[query_indices], top_columns = _pop_top_k(
            np.hstack([self.scores[query_indices], tile_scores])[sort_order], k
        )
        self.entries[query_indices] = np.take_along_axis(
            candidates[sort_order], top_columns, axis=1
        )

    def neighbours(self, entry_metadata: pa.Table) -> pa.Array:
        """Return each query's top entries as a list of `entry_metadata` rows with their similarity."""
        is_found = self.scores > -np.inf
        rows = entry_metadata.take(self.entries[is_found]).append_column(
            "similarity", pa.array(self.scores[is_found])
        )
        fields = [column.combine_chunks() for column in rows.columns]
        offsets = pa.array(np.append(0, is_found.sum(axis=1).cumsum()), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, rows.column_names)
        )


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top `k` scores and their columns in rank order, setting them to -inf in `scores`."""
    rows = np.arange(len(scores))
    top_scores = np.empty((len(scores), k))
    top_columns = np.empty((len(scores), k), dtype=np.int64)
    for rank in range(k):
        column = (scores >= scores.max(axis=1, keepdims=True) - TOLERANCE).argmax(
            axis=1
        )
        top_scores[:, rank], top_columns[:, rank] = scores[rows, column], column
        scores[rows, column] = -np.inf
    return top_scores, top_columns


class TiledEntries:
    """Entries prepared once per task and reused for all of its queries.

    Entries and queries are both tiled in time order, so a pair of tiles is skipped when none of the entries
    is visible yet to any of the queries.
    """

    def __init__(self, entries: pa.Table, encoder: Encoder) -> None:
        output_cols = [
            name for name in entries.column_names if name not in SEARCH_COLUMNS
        ]
        entries = entries.sort_by([(name, "ascending") for name in output_cols])
        embeddings, visible_after = (
            entries[name].combine_chunks() for name in SEARCH_COLUMNS
        )
        self._encoder = encoder
        self._reported = entries.select(output_cols)
        self._always_visible = visible_after.null_count
        self._arrivals = np.sort(to_int_timestamps(visible_after.drop_null()))
        self._tiles = [
            (
                indices,
                encoder.prepare(embeddings.take(indices)),
                visible_after.take(indices),
            )
            for indices in map(
                np.sort,
                split_into_tiles(
                    np.argsort(to_int_timestamps(visible_after), kind="stable")
                ),
            )
        ]

    def nearest(self, queries: pa.Array, as_of: pa.Array, k: int) -> pa.Array:
        """Return the `k` nearest visible entries for each query, with their similarity."""
        timestamps = to_int_timestamps(as_of)
        top_k = TopK(len(queries), k)
        valid_indices = np.flatnonzero(
            queries.is_valid().to_numpy(zero_copy_only=False)
        )
        for query_indices in split_into_tiles(
            valid_indices[np.argsort(timestamps[valid_indices], kind="stable")]
        ):
            prepared_queries = self._encoder.prepare(queries.take(query_indices))
            for entry_indices, embeddings, visible_after in self._tiles:
                visible_to_first, visible_to_last = visibility_mask(
                    timestamps[query_indices[[0, -1]]], visible_after
                )
                if visible_to_last.any():
                    scores = self._encoder.similarities(prepared_queries, embeddings)
                    if not visible_to_first.all():
                        np.putmask(
                            scores,
                            ~visibility_mask(timestamps[query_indices], visible_after),
                            -np.inf,
                        )
                    top_k.offer(query_indices, entry_indices, scores)
        return top_k.neighbours(self._reported)

    def count_visible(self, as_of: pa.Array) -> pa.Array:
        return pa.array(
            self._always_visible
            + np.searchsorted(self._arrivals, to_int_timestamps(as_of))
        )


def to_int_timestamps(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast numbers or timestamps to int64, replacing nulls with a sentinel that sorts first."""
    return values.cast(pa.int64()).fill_null(_NULL_TIMESTAMP).to_numpy()


def visibility_mask(
    timestamps: np.ndarray, visible_after: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return a timestamp-by-entry mask that is true where `visible_after` is null or before the timestamp."""
    always_visible = visible_after.is_null().to_numpy(zero_copy_only=False)
    return always_visible | (to_int_timestamps(visible_after) < timestamps[:, None])


def split_into_tiles(indices: np.ndarray) -> list[np.ndarray]:
    """Split indices into chunks small enough for one dimension of a similarity matrix."""
    return [
        indices[start : start + _TILE_SIZE]
        for start in range(0, len(indices), _TILE_SIZE)
    ]
