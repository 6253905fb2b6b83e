"""Partition entries into shards by time and embedding space, and route queries through a shard directory.

Entries are grouped into time buckets (`era`) by `visible_after`, then into cells by nearest centroid, and
range-partitioned in that order into evenly sized shards. A piece is the part of a cell within one shard. It
records its radius (maximum distance to the centroid) and earliest `visible_after`, which queries use to prune it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from txnscreen.operators.clustering import fit_sample, nearest_centres
from txnscreen.operators.encoders import Encoder
from txnscreen.operators.nearest import (
    SEARCH_COLUMNS,
    visibility_mask,
    to_int_timestamps,
)
from txnscreen.operators.vectors import matrix_similarities
from txnscreen.scratch import materialize, share

# Margin added to pruning bounds, well above rounding error and the tie tolerance.
BOUND_TOLERANCE = 1e-6
MAX_CELLS = 2048
MAX_TIME_BUCKETS = 32

_SAMPLE_PER_CELL = 16
_MIN_SAMPLE_SIZE = 64
_DISTANCES_PER_CHUNK = 1 << 21


def earliest_visibility() -> Column:
    """Aggregate to a group's minimum `visible_after`, or null if any of its entries is always visible."""
    return when(count("visible_after") == count("*"), F.min("visible_after")).alias(
        "visible_after"
    )


class ShardLayout:
    """Entries partitioned into `num_shards` shards, with a directory for routing queries.

    Only the centroids and time bucket boundaries come from a sample. Radii and visibility times are computed
    over all entries, so a poor sample can affect speed but not recall. The directory is small enough to
    broadcast: it has at most `num_shards + MAX_TIME_BUCKETS * MAX_CELLS` pieces.

    Args:
        size: The number of entries.
        max_sample_size: Approximate limit on the number of entries collected to the driver.

    Attributes:
        entries: The materialized entries, with a `shard` column.
    """

    def __init__(
        self,
        entries: DataFrame,
        encoder: Encoder,
        size: int,
        num_shards: int,
        max_sample_size: int,
    ) -> None:
        num_cells = min(max(math.isqrt(size), num_shards), MAX_CELLS)
        sample_size = max(
            min(_SAMPLE_PER_CELL * num_cells, max_sample_size), _MIN_SAMPLE_SIZE
        )
        sample_df = entries.select(*SEARCH_COLUMNS).sample(
            min(sample_size / size, 1.0), seed=0
        )
        sample = sample_df.limit(2 * sample_size).toArrow()
        centroids = _fit_centres(
            encoder.points(sample["embedding"].combine_chunks()), num_cells
        )
        timestamps = np.sort(to_int_timestamps(sample["visible_after"]))
        num_time_buckets = min(math.isqrt(num_shards) + 1, MAX_TIME_BUCKETS)
        time_boundaries = timestamps[
            np.arange(1, num_time_buckets) * len(timestamps) // num_time_buckets
        ]

        spark = entries.sparkSession
        assigned = materialize(
            entries.withColumn(
                "_place", _assign_cell(spark, encoder, centroids, time_boundaries)
            )
        )
        # Salt the range key so that entries with identical keys can span several shards.
        salt = xxhash64(*entries.drop(*SEARCH_COLUMNS).columns)
        range_keys = (
            "_place.era",
            "_place.cell",
            "visible_after",
            "_place.distance",
            salt,
        )
        partitioned = assigned.repartitionByRange(num_shards, *range_keys)
        sharded = materialize(partitioned.withColumn("shard", spark_partition_id()))
        piece_stats = (
            count("*").alias("size"),
            F.max("_place.distance").alias("radius"),
            earliest_visibility(),
        )
        pieces = sharded.groupBy("shard", "_place.cell").agg(*piece_stats).toArrow()

        self.entries = sharded.drop("_place")
        self._encoder = encoder
        self._directory = share(
            spark, (centroids, pieces.sort_by([("size", "descending")]))
        )

    def nearest_shard(self, query: Column, as_of: Column) -> Column:
        """Return an array with the shard of the nearest cell's largest visible piece, or empty if there is none."""
        return self._route(_ShardDirectory.nearest_piece, query, as_of, lit(None))

    def shards_in_reach(
        self, query: Column, as_of: Column, min_similarity: Column
    ) -> Column:
        """Return the shards that may contain a visible vector meeting `min_similarity` (null for no threshold)."""
        return self._route(
            _ShardDirectory.pieces_in_reach, query, as_of, min_similarity
        )

    def _route(
        self,
        select_pieces: Callable,
        query: Column,
        as_of: Column,
        min_similarity: Column,
    ) -> Column:
        encoder = self._encoder
        directory_bc = self._directory

        def route_queries(
            queries: pa.Array, timestamps: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            return _ShardDirectory(encoder, *directory_bc.value).route(
                select_pieces, queries, timestamps, thresholds
            )

        route_udf = arrow_udf(route_queries, "array<int>").asNondeterministic()
        return route_udf(query, as_of, min_similarity.cast("double"))


@dataclass(frozen=True)
class _ShardDirectory:
    """Executor-side directory of each piece's `shard`, `cell`, `radius` and `visible_after`, largest first."""

    encoder: Encoder
    centres: np.ndarray
    pieces: pa.Table

    def route(
        self,
        select_pieces: Callable,
        queries: pa.Array,
        as_of: pa.Array,
        thresholds: pa.Array,
    ) -> pa.Array:
        """For each query, return the distinct shards of the pieces that `select_pieces` picks by distance."""
        non_null_rows = np.flatnonzero(
            queries.is_valid().to_numpy(zero_copy_only=False)
        )
        timestamps = to_int_timestamps(as_of)
        thresholds = thresholds.fill_null(-np.inf).to_numpy()
        cells = self.pieces["cell"].to_numpy()
        shards = self.pieces["shard"].to_numpy()
        packed_pairs = [np.zeros(0, np.int64)]
        chunk_size = max(_DISTANCES_PER_CHUNK // max(len(cells), MAX_CELLS), 1)
        for rows in (
            non_null_rows[start : start + chunk_size]
            for start in range(0, len(non_null_rows), chunk_size)
        ):
            distances = _pairwise_distances(
                self.encoder.points(queries.take(rows)), self.centres
            )[:, cells]
            distances[
                ~visibility_mask(timestamps[rows], self.pieces["visible_after"])
            ] = np.inf
            query_indices, piece_indices = select_pieces(
                self, distances, thresholds[rows]
            )
            packed_pairs.append(
                np.unique(rows[query_indices] << 32 | shards[piece_indices])
            )
        rows, target_shards = np.divmod(np.concatenate(packed_pairs), 1 << 32)
        offsets = pa.array(
            np.searchsorted(rows, np.arange(len(queries) + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, pa.array(target_shards, pa.int32()))

    def nearest_piece(
        self, distances: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(distances.min(axis=1) < np.inf)
        return rows, distances[rows].argmin(axis=1)

    def pieces_in_reach(
        self, distances: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune pieces by the triangle inequality: no entry is closer than centroid distance minus radius."""
        magnitudes = (
            1 + np.linalg.norm(self.centres, axis=1)[self.pieces["cell"].to_numpy()]
        )
        min_dists = distances * (1 - BOUND_TOLERANCE) - (
            self.pieces["radius"].to_numpy() + BOUND_TOLERANCE * magnitudes
        )
        return np.nonzero(
            (distances < np.inf)
            & (1 - min_dists.clip(0) ** 2 / 2 >= thresholds[:, None] - BOUND_TOLERANCE)
        )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * matrix_similarities(left, right)).clip(0))


def _fit_centres(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to `max_centroids` centroids, ordered so that nearby ones are adjacent and usually share a shard.

    Seeds are chosen by farthest-first traversal, so that no cell has to span two distant clusters.
    """
    sq_norms = np.einsum("ij,ij->i", sample, sample)
    min_sq_dists = np.full(len(sample), np.inf)
    seeds = []
    for _ in range(min(max_centroids, len(sample))):
        seeds.append(seed := min_sq_dists.argmax())
        min_sq_dists = np.minimum(
            min_sq_dists, sq_norms + sq_norms[seed] - 2 * (sample @ sample[seed])
        )
    centroids = fit_sample(np.vstack([sample[seeds], sample]), len(seeds), passes=4)

    distances = _pairwise_distances(centroids, centroids)
    order = [0]
    while len(order) < len(centroids):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return centroids[order]


def _assign_cell(
    spark: SparkSession,
    encoder: Encoder,
    centroids: np.ndarray,
    time_boundaries: np.ndarray,
) -> Column:
    """Return a struct of each entry's time bucket (`era`), `cell` and `distance` to the cell's centroid."""
    centroids_bc = share(spark, centroids)

    def assign_entries(embeddings: pa.Array, visible_after: pa.Array) -> pa.Array:
        points = encoder.points(embeddings)
        cells = nearest_centres(points, centroids_bc.value)[:, 0]
        time_buckets = np.searchsorted(
            time_boundaries, to_int_timestamps(visible_after)
        )
        distances = np.linalg.norm(points - centroids_bc.value[cells], axis=1)
        return pa.StructArray.from_arrays(
            [time_buckets, cells, distances], ["era", "cell", "distance"]
        )

    return arrow_udf(assign_entries, "era long, cell long, distance double")(
        *SEARCH_COLUMNS
    )
