"""Utilities for dense embedding vectors produced by a sentence encoder."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_max, col, lit, size, when

from txnscreen.functions.numbers import INFINITY, is_finite

DIMENSIONS = 64


def filter_valid_embeddings(df: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return the rows whose `embedding` has exactly `dimensions` values, all finite."""
    # array_contains returns null, not false, if the value is absent and the array contains a null.
    no_nulls = ~array_contains("embedding", lit(-INFINITY).cast("float"))
    return df.filter(
        (size("embedding") == dimensions) & no_nulls & is_finite(array_max("embedding"))
    )


def deduplicate_transfer_vectors(
    transfer_vectors: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Drop rows with invalid embeddings and deduplicate the rest by `txn_id`."""
    return filter_valid_embeddings(transfer_vectors, dimensions).dropDuplicates(
        ["txn_id"]
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a float64 matrix, one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, one list per row."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def matrix_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return 1 - squared distance / 2 for each pair of rows (the cosine similarity for unit vectors)."""
    scores = left @ right.T
    scores -= np.einsum("ij,ij->i", right, right) / 2
    scores += (1 - np.einsum("ij,ij->i", left, left) / 2)[:, None]
    return scores


class DenseEncoder:
    """Base class for encoders that produce fixed-length embedding vectors."""

    query_column = "embedding"

    def prepare(self, values: pa.Array | np.ndarray) -> np.ndarray:
        return values if isinstance(values, np.ndarray) else to_matrix(values)

    def similarities(
        self, queries: pa.Array | np.ndarray, entries: pa.Array | np.ndarray
    ) -> np.ndarray:
        return matrix_similarities(self.prepare(queries), self.prepare(entries))

    def points(self, values: pa.Array) -> np.ndarray:
        return to_matrix(values)


class PrecomputedEncoder(DenseEncoder):
    """Pass-through encoder for rows that already have an `embedding` column.

    Any non-null text maps to the row's own embedding, so a learned entry keeps its transfer's vector.
    """

    name = "delivered-vectors"

    def encode(self, text: Column) -> Column:
        return when(text.isNotNull(), col("embedding"))


PRECOMPUTED_ENCODER = PrecomputedEncoder()
