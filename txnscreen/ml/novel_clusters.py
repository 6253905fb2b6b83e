"""K-means clustering to discover candidate patterns in transfers that match no knowledge base entry."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, min_by, struct

from txnscreen.operators.clustering import (
    Assignment,
    assign,
    sample_distinct_vectors,
    fit_sample,
    nearest_centres,
)
from txnscreen.operators.nearest import TOLERANCE
from txnscreen.operators.vectors import matrix_similarities, to_matrix
from txnscreen.scratch import materialize
from txnscreen.sources.parquet_table import publish

_SAMPLE_SIZE = 8192
_MAX_ITERATIONS = 100
# K-means has converged once at most this fraction of transfers changes cluster in an iteration.
_CONVERGENCE_TOLERANCE = 0.02
_CENTRES_SCHEMA = "cluster int, cluster_no int, size bigint, example_txn_id bigint, centre array<double>"


def cluster_transfers(
    vectors: DataFrame, centres_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Group (txn_id, embedding) rows into non-empty clusters and write the centres to `centres_dir`.

    Clusters are numbered in order of their lowest txn_id. The transfer nearest each centre is flagged
    `is_example`, since a single LLM call for that transfer may explain the whole cluster.
    """
    vectors = materialize(vectors)
    assignment_centres, centres = _fit_kmeans(vectors, num_clusters)

    def assign_clusters(embeddings: pa.Array) -> pa.Array:
        points = to_matrix(embeddings)
        cluster = nearest_centres(points, assignment_centres)[:, 0]
        distance_sq = ((points - centres[cluster]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [cluster.astype(np.int32), distance_sq], ["cluster", "distance_sq"]
        )

    assignment = arrow_udf(
        assign_clusters, "struct<cluster: int, distance_sq: double>"
    )("embedding")
    assigned_df = materialize(
        vectors.select("txn_id", assignment.alias("position")).select(
            "txn_id", "position.*"
        )
    )
    cluster_stats = assigned_df.groupBy("cluster").agg(
        F.min("txn_id").alias("lowest"),
        count("*").alias("size"),
        min_by("txn_id", struct("distance_sq", "txn_id")).alias("example"),
    )
    centre_rows = [
        (row.cluster, cluster_no, row.size, row.example, centres[row.cluster].tolist())
        for cluster_no, row in enumerate(
            sorted(cluster_stats.collect(), key=lambda row: row.lowest), start=1
        )
    ]
    centres_df = publish(
        vectors.sparkSession.createDataFrame(centre_rows, _CENTRES_SCHEMA), centres_dir
    )
    is_example = (col("txn_id") == col("example_txn_id")).alias("is_example")
    # Safe to broadcast: there are at most `num_clusters` centres.
    numbered_df = assigned_df.join(broadcast(centres_df), "cluster")
    return numbered_df.select("txn_id", "cluster_no", "distance_sq", is_example)


def _fit_kmeans(vectors: DataFrame, num_clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means and return the centres used for assignment and the means of the resulting clusters."""
    sample = sample_distinct_vectors(vectors, max(_SAMPLE_SIZE, num_clusters))
    if not len(sample):
        return sample, sample
    centres = fit_sample(sample, num_clusters)
    previous_centres = None
    result = None
    for _ in range(_MAX_ITERATIONS):
        assignment = assign(vectors, centres, previous_centres)
        if (
            previous_centres is not None
            and assignment.moved <= _CONVERGENCE_TOLERANCE * assignment.sizes.sum()
        ):
            return result
        result = centres, assignment.means
        reseeded_centres = _reseed_empty_cluster(assignment, sample)
        previous_centres, centres = (
            result if reseeded_centres is None else (None, reseeded_centres)
        )
    raise RuntimeError(f"The clusters have not settled after {_MAX_ITERATIONS} passes")


def _reseed_empty_cluster(
    assignment: Assignment, sample: np.ndarray
) -> np.ndarray | None:
    """Return the means with one empty cluster reseeded to the sample vector farthest from non-empty clusters.

    Returns None if no cluster is empty or every sample vector matches an existing centre within tolerance.
    """
    max_similarities = matrix_similarities(
        sample, assignment.means[assignment.sizes > 0]
    ).max(axis=1)
    if assignment.sizes.all() or max_similarities.min() >= 1 - TOLERANCE:
        return None
    centres = assignment.means.copy()
    centres[assignment.sizes.argmin()] = sample[max_similarities.argmin()]
    return centres
