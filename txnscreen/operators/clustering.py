"""k-means clustering over the `embedding` column.

Initial centres are sampled by vector hash rather than by position, so that, unlike with MLlib, the
result does not depend on how the input is partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, posexplode, xxhash64

from txnscreen.operators.nearest import TopK, split_into_tiles
from txnscreen.operators.vectors import matrix_similarities, to_matrix, to_vectors
from txnscreen.scratch import share


@dataclass(frozen=True)
class Assignment:
    """The result of assigning every vector to its nearest centre.

    Attributes:
        means: The mean vector of each cluster; an empty cluster keeps its centre.
        sizes: The number of vectors in each cluster.
        moved: The number of vectors that were in a different cluster under the previous centres.
    """

    means: np.ndarray
    sizes: np.ndarray
    moved: int


def sample_distinct_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    """Return up to `size` distinct vectors as the rows of a matrix."""
    deduplicated = vectors.select(
        "embedding", xxhash64("embedding").alias("draw")
    ).dropDuplicates(["draw"])
    sample = (
        deduplicated.orderBy("draw").limit(size).toArrow()["embedding"].combine_chunks()
    )
    return to_matrix(sample) if len(sample) else np.zeros((0, 0))


def nearest_centres(
    points: np.ndarray, centres: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the indices of each point's `count` nearest centres, nearest first. Runs inside a task."""
    top_k = TopK(len(points), count)
    for columns in split_into_tiles(np.arange(len(centres))):
        for rows in split_into_tiles(np.arange(len(points))):
            top_k.offer(
                rows, columns, matrix_similarities(points[rows], centres[columns])
            )
    return top_k.entries


def nearest_clusters(
    spark: SparkSession, centres: np.ndarray, count: int = 1
) -> Column:
    """Return an array column with the indices of the `count` centres nearest to `embedding`."""
    broadcast_centres = share(spark, centres)

    def find_clusters(vectors: pa.Array) -> pa.Array:
        return to_vectors(
            nearest_centres(to_matrix(vectors), broadcast_centres.value, count)
        )

    return arrow_udf(find_clusters, "array<bigint>").asNondeterministic()("embedding")


def assign(
    vectors: DataFrame, centres: np.ndarray, previous_centres: np.ndarray | None = None
) -> Assignment:
    """Run one iteration of Lloyd's algorithm. Each task emits one partial sum per cluster."""
    broadcast_centres = vectors.sparkSession.sparkContext.broadcast(
        (centres, previous_centres)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = broadcast_centres.value
        totals = np.zeros((len(current), 2 + current.shape[1]))
        for batch in batches:
            points = to_matrix(batch["embedding"])
            labels = nearest_centres(points, current)
            reassigned = labels != (
                labels if previous is None else nearest_centres(points, previous)
            )
            np.add.at(
                totals,
                labels[:, 0],
                np.hstack([np.ones_like(labels), reassigned, points]),
            )
        non_empty = np.flatnonzero(totals[:, 0])
        yield pa.record_batch(
            {"cluster": non_empty, "totals": to_vectors(totals[non_empty])}
        )

    summed = (
        vectors.select("embedding")
        .mapInArrow(compute_partial_sums, "cluster bigint, totals array<double>")
        .select("cluster", posexplode("totals"))
        .groupBy("cluster", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    broadcast_centres.destroy()
    totals = np.zeros((len(centres), 2 + centres.shape[1]))
    totals[summed["cluster"].to_numpy(), summed["pos"].to_numpy()] = summed[
        "total"
    ].to_numpy()
    sizes, reassigned, sums = np.hsplit(totals, [1, 2])
    means = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
    return Assignment(means, sizes[:, 0].astype(np.int64), int(reassigned.sum()))


def fit_sample(sample: np.ndarray, k: int, passes: int = 20) -> np.ndarray:
    """Fit `k` initial centres on a bounded sample, so that few passes over the full dataset are needed."""
    centres = sample[:k].copy()
    for _ in range(passes):
        labels = nearest_centres(sample, centres)[:, 0]
        sums = np.zeros_like(centres)
        sizes = np.bincount(labels, minlength=len(centres))[:, None]
        np.add.at(sums, labels, sample)
        np.divide(sums, sizes, out=centres, where=sizes > 0)
    return centres
