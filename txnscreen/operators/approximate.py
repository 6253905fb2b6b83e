"""Approximate nearest-neighbour search: entries are clustered into cells, and queries probe only the nearest."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    posexplode,
    row_number,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from txnscreen.index.segments import EntryIndex
from txnscreen.index.shards import ROWS_PER_BLOCK
from txnscreen.operators.call_log import get_usable_answers
from txnscreen.operators.clustering import (
    assign,
    sample_distinct_vectors,
    fit_sample,
    nearest_centres,
    nearest_clusters,
)
from txnscreen.operators.nearest import TopK, merge_top_k, split_into_tiles
from txnscreen.operators.partitioning import (
    explode_buckets,
    hash_bucket,
    prefilter_by_txn_id,
)
from txnscreen.operators.vector_matching import VectorMatcher
from txnscreen.operators.vectors import (
    PRECOMPUTED_ENCODER,
    matrix_similarities,
    to_matrix,
    filter_valid_embeddings,
)
from txnscreen.scratch import materialize, share
from txnscreen.settings import MATCH_THRESHOLD

MAX_ENTRIES_IN_TASK = 100_000
MAX_CELLS = 65_536
_SAMPLE_SIZE = 8192
# Neighbour pairs needed for a reliable recall estimate, and the factor the sample grows by until it has them.
_TRIAL_PAIRS = 1000
_TRIAL_GROWTH = 8


class CellIndex:
    """An inverted-file (IVF) index over entries with a unique `id` and a valid `embedding`.

    An index of n entries has about sqrt(n) cells and is broadcast if n is at most `max_entries`.
    Otherwise, queries are shuffled to the cells they probe, and skewed cells are salted on both sides.
    """

    def __init__(
        self, entries: DataFrame, max_entries: int = MAX_ENTRIES_IN_TASK
    ) -> None:
        self._spark = entries.sparkSession
        self._max_entries = max_entries
        neighbour_type = (
            StructType()
            .add("id", entries.schema["id"].dataType)
            .add("similarity", "double")
        )
        self._neighbours_type = ArrayType(neighbour_type)
        self._size = entries.count()
        if self._size:
            self._centres = _fit_cell_centres(entries, self._size)
            cell = nearest_clusters(self._spark, self._centres)[0]
            self._entries = materialize(
                entries.select("id", cell.alias("cell"), "embedding")
            )

    def search(
        self, rows: DataFrame, k: int, threshold: float, recall: float
    ) -> DataFrame:
        """Return txn_id and `neighbours`: the top `k` entries found, with their exact similarities.

        The number of cells to probe is calibrated against an exact search on a sample of `rows`, to reach
        the target `recall` of top-`k` entries at or above `threshold`. The rarer those entries are, the
        larger the sample grows, up to the full input.
        """
        if not self._size:
            return rows.select(
                "txn_id", array().cast(self._neighbours_type).alias("neighbours")
            )
        nprobe = self._visits_needed(rows, k, threshold, recall)
        search = (
            self._search_broadcast
            if self._size <= self._max_entries
            else self._search_cells
        )
        return search(rows, k, nprobe).select(
            "txn_id", merge_top_k(col("neighbours"), k).alias("neighbours")
        )

    def _visits_needed(
        self, rows: DataFrame, k: int, threshold: float, recall: float
    ) -> int:
        exact_index = EntryIndex(self._entries, PRECOMPUTED_ENCODER)
        row_count = rows.count()
        # Exclude entries identical to the query: they are always in its nearest cell and would inflate recall.
        is_eligible = (col("similarity") >= threshold) & (col("similarity") < 1 - 1e-9)
        sample_size = 2 * _TRIAL_PAIRS
        while True:
            sample = rows.filter(
                hash_bucket(max(row_count // sample_size, 1), "txn_id") == 0
            )
            results = exact_index.search(sample, col("embedding"), k)
            pairs = results.select("txn_id", "embedding", inline("neighbours"))
            ground_truth = (
                pairs.filter(is_eligible)
                .orderBy(xxhash64("id", "txn_id"))
                .limit(_TRIAL_PAIRS)
                .toArrow()
            )
            if len(ground_truth) == _TRIAL_PAIRS or row_count < 2 * sample_size:
                break
            sample_size *= _TRIAL_GROWTH
        if not len(ground_truth):
            return 1
        ranks = []
        for query, cell in zip(
            to_matrix(ground_truth["embedding"].combine_chunks()),
            ground_truth["cell"].to_pylist(),
        ):
            (similarities,) = matrix_similarities(query[None], self._centres)
            ranks.append((similarities >= similarities[cell]).sum())
        return int(np.quantile(ranks, recall, method="higher"))

    def _search_broadcast(self, rows: DataFrame, k: int, nprobe: int) -> DataFrame:
        sorted_entries = self._entries.toArrow().sort_by(
            [("cell", "ascending"), ("id", "ascending")]
        )
        broadcast_index = share(
            self._spark, (sorted_entries.combine_chunks(), self._centres)
        )

        def probe_cells(vectors: pa.Array) -> pa.Array:
            entries, centres = broadcast_index.value
            queries = to_matrix(vectors)
            top_k = TopK(len(vectors), k)
            probed_cells = nearest_centres(queries, centres, nprobe).ravel()
            probes_by_cell = _group_indices_by_cell(probed_cells, len(centres))
            entries_by_cell = _group_indices_by_cell(
                entries["cell"].to_numpy(), len(centres)
            )
            for cell in np.unique(probed_cells):
                _update_top_k(
                    top_k,
                    queries,
                    probes_by_cell[cell] // nprobe,
                    entries,
                    entries_by_cell[cell],
                )
            return top_k.neighbours(entries.select(["id"]))

        search_udf = arrow_udf(probe_cells, self._neighbours_type).asNondeterministic()
        return rows.select("txn_id", search_udf("embedding").alias("neighbours"))

    def _search_cells(self, rows: DataFrame, k: int, nprobe: int) -> DataFrame:
        def search_partition(block: pa.Table, shard: pa.Table) -> pa.Table:
            top_k = TopK(len(block), k)
            if len(block):
                queries = to_matrix(block["embedding"].combine_chunks())
                shard = shard.sort_by("id")
                _update_top_k(
                    top_k, queries, np.arange(len(block)), shard, np.arange(len(shard))
                )
            return pa.table(
                {
                    "txn_id": block["txn_id"],
                    "neighbours": top_k.neighbours(shard.select(["id"])),
                }
            )

        cells = nearest_clusters(self._spark, self._centres, nprobe)
        assigned_df = materialize(
            rows.select("txn_id", "embedding", cells.alias("cells"))
        )
        probes = assigned_df.select(
            "txn_id", "embedding", explode("cells").alias("cell")
        )
        block_counts = _count_partitions_per_cell(probes, ROWS_PER_BLOCK, "blocks")
        shard_counts = _count_partitions_per_cell(
            self._entries, self._max_entries, "shards"
        )
        partition_counts = materialize(
            block_counts.join(shard_counts, "cell", "left").fillna(1)
        )
        left = _with_partition_counts(probes, partition_counts).withColumns(
            {
                "block": hash_bucket(col("blocks"), "txn_id"),
                "shard": explode_buckets(col("shards")),
            }
        )
        right = _with_partition_counts(self._entries, partition_counts).withColumns(
            {
                "block": explode_buckets(col("blocks")),
                "shard": hash_bucket(col("shards"), "id"),
            }
        )
        group_keys = ["cell", "block", "shard"]
        schema = (
            StructType().add("txn_id", "long").add("neighbours", self._neighbours_type)
        )
        results = (
            left.groupBy(*group_keys)
            .cogroup(right.groupBy(*group_keys))
            .applyInArrow(search_partition, schema)
        )
        return results.groupBy("txn_id").agg(
            flatten(collect_list("neighbours")).alias("neighbours")
        )


def _fit_cell_centres(entries: DataFrame, size: int) -> np.ndarray:
    """Fit centres on a local sample, refining them in Spark if the sample is too small for the cell count."""
    num_cells = min(math.isqrt(size), MAX_CELLS)
    centres = fit_sample(
        sample_distinct_vectors(entries, max(num_cells, _SAMPLE_SIZE)),
        num_cells,
        passes=8,
    )
    min_sample_size = 32 * num_cells
    if min_sample_size > _SAMPLE_SIZE:
        training_df = materialize(
            entries.sample(min(1.0, 2 * min_sample_size / size), seed=0)
        )
        for _ in range(3):
            centres = assign(training_df, centres).means
    return centres


def _count_partitions_per_cell(
    rows: DataFrame, rows_per_partition: int, name: str
) -> DataFrame:
    return rows.groupBy("cell").agg(ceil(count("*") / rows_per_partition).alias(name))


def _with_partition_counts(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Add each cell's block and shard counts. `parts` has at most MAX_CELLS rows, so it is safe to broadcast."""
    return rows.join(broadcast(parts.toDF(*parts.columns)), "cell")


def _group_indices_by_cell(cells: np.ndarray, num_cells: int) -> list[np.ndarray]:
    """Return the indices at which each cell occurs in `cells`, in ascending order."""
    return np.split(
        np.argsort(cells, kind="stable"),
        np.bincount(cells, minlength=num_cells).cumsum(),
    )


def _update_top_k(
    top_k: TopK,
    queries: np.ndarray,
    query_indices: np.ndarray,
    entries: pa.Table,
    entry_indices: np.ndarray,
) -> None:
    for entry_tile in split_into_tiles(entry_indices):
        vectors = to_matrix(entries["embedding"].take(entry_tile).combine_chunks())
        for query_tile in split_into_tiles(query_indices):
            top_k.offer(
                query_tile,
                entry_tile,
                matrix_similarities(queries[query_tile], vectors),
            )


def nearest_entry(
    encoded_df: DataFrame, kb_entries: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Find each transfer's approximate nearest entry, with about 98% recall for transfers that have a match."""
    index = CellIndex(
        filter_valid_embeddings(kb_entries).select(
            col("entry_id").alias("id"), "embedding"
        )
    )
    results = index.search(encoded_df, k=1, threshold=threshold, recall=0.98)
    nearest = get("neighbours", 0)
    is_match = (nearest["similarity"] >= threshold).eqNullSafe(True)
    return results.select(
        "txn_id",
        nearest["id"].alias("entry_id"),
        nearest["similarity"].alias("similarity"),
        is_match.alias("is_match"),
    )


def find_similar_cases(
    encoded_df: DataFrame,
    kb_entries: DataFrame,
    model_calls: DataFrame,
    k: int = 5,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """For each transfer that matches no entry, find up to `k` similar transfers with a usable LLM answer.

    Recall is about 90% relative to an exact search.
    """
    encoded_df = materialize(encoded_df)
    unmatched_df = materialize(
        VectorMatcher(kb_entries, threshold).unmatched(encoded_df)
    )
    # Cases with identical embeddings tie, so keep only the lowest ids: k, plus one for a possible self-match.
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("txn_id")
    )
    answered_ids = (
        get_usable_answers(prefilter_by_txn_id(model_calls, encoded_df))
        .select("txn_id")
        .distinct()
    )
    cases = (
        encoded_df.join(answered_ids, "txn_id", "left_semi")
        .withColumn("copy_no", duplicate_rank)
        .filter(col("copy_no") <= k + 1)
        .select(col("txn_id").alias("id"), "embedding")
    )
    results = CellIndex(materialize(cases)).search(
        unmatched_df, k + 1, threshold, recall=0.92
    )
    similar_cases = F.filter(
        "neighbours",
        lambda case: (case["id"] != col("txn_id")) & (case["similarity"] >= threshold),
    )
    return results.select("txn_id", posexplode(F.slice(similar_cases, 1, k))).select(
        "txn_id",
        (col("pos") + 1).alias("match_rank"),
        col("col.id").alias("case_txn_id"),
        "col.similarity",
    )
