"""Exact hard negative mining using a secondary sort.

Anchors are scored against all rows by block matrix multiplication. Each block emits only its local top-k
candidates: first the rows with the anchor's label, which determine the score windows, and then the rows with
other labels in each window. Candidates are encoded as (anchor, descending score, id) keys, sorted in a single
shuffle and streamed per partition, so no task holds an anchor's full ranking in memory.
"""

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    forall,
    lit,
    row_number,
    size,
    struct,
    when,
)

from txnscreen.functions.numbers import is_finite
from txnscreen.llm.negatives import scoring
from txnscreen.llm.negatives.windows import (
    MiningSettings,
    anchor_hash,
    pack_sort_key,
    sweep,
)
from txnscreen.operators.partitioning import group_by_tile, explode_buckets, hash_bucket
from txnscreen.scratch import materialize, materialize_with_metrics

# These limit per-task memory and do not affect results.
COMPONENTS_PER_BLOCK = 3_000_000
PAIRS_PER_PARTITION = 500_000

# Per-row memory overhead, expressed as a number of vector components.
_ROW_OVERHEAD_COST = 32
_TRIPLETS_SCHEMA = """
    anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long
"""


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """For each anchor-positive pair, find the rows with a different label that score just below the positive.

    Scores are inner products of the quantized vectors, ranked in descending order with ties broken by lowest
    id. Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id` and both scores.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are deduplicated
    by id, preferring anchors and then the greatest label and vector. Shorter vectors are zero-padded, and
    scores are clamped to the int64 range. An anchor with no positives or no negatives produces no rows, and
    empty input returns an empty result.

    Args:
        embeddings: Rows with `vec_id`, `label` and `embedding`. Other columns are only used by `is_anchor`.
        is_anchor: Predicate that selects the anchor rows; null is treated as false.
    """
    cost = size("embedding") + _ROW_OVERHEAD_COST
    rows, row_cost, anchor_cost = materialize_with_metrics(
        _select_eligible_rows(embeddings, is_anchor),
        F.sum(cost),
        F.sum(when(col("is_anchor"), cost)),
    )
    grid = _BlockGrid(rows, row_cost or 0, anchor_cost or 0, settings)
    anchors = rows.filter("is_anchor")

    rank = row_number().over(
        Window.partitionBy("anchor_id").orderBy(desc("score"), "vec_id")
    )
    ranked = grid.pairs(anchors, scoring.best_of_same_label).withColumn("place", rank)
    positives = materialize(
        ranked.filter(col("place") <= settings.positives).drop("place")
    )
    positive_scores = (
        positives.groupBy("anchor_id")
        .agg(collect_set("score"))
        .toDF("vec_id", "positive_scores")
    )
    negatives = grid.pairs(
        anchors.join(positive_scores, "vec_id"), scoring.best_in_windows
    )

    pairs = positives.select("*", lit(True).alias("is_positive")).union(
        negatives.select("*", lit(False))
    )
    pairs, num_pairs = materialize_with_metrics(pairs, count("*"))
    spark = embeddings.sparkSession
    num_partitions = max(
        math.ceil(num_pairs / PAIRS_PER_PARTITION),
        spark.sparkContext.defaultParallelism,
    )
    triplets = (
        pairs.rdd.map(
            lambda pair: (
                pack_sort_key(pair.anchor_id, pair.score, pair.vec_id),
                pair.is_positive,
            )
        )
        .repartitionAndSortWithinPartitions(num_partitions, anchor_hash)
        .mapPartitions(partial(sweep, settings))
    )
    return spark.createDataFrame(triplets, _TRIPLETS_SCHEMA, verifySchema=False)


def _select_eligible_rows(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    is_valid_vector = forall("embedding", is_finite)
    preferred_row = F.max(struct("is_anchor", "label", "embedding")).alias("chosen")
    return (
        embeddings.select(
            col("vec_id").cast("long"),
            "label",
            "embedding",
            is_anchor.eqNullSafe(True).alias("is_anchor"),
        )
        .filter(col("vec_id").isNotNull() & col("label").isNotNull() & is_valid_vector)
        .groupBy("vec_id")
        .agg(preferred_row)
        .select("vec_id", "chosen.*")
    )


class _BlockGrid:
    """Cross product of anchor blocks and row blocks, hashed by id to avoid skew from labels or vectors."""

    def __init__(
        self, rows: DataFrame, row_cost: int, anchor_cost: int, settings: MiningSettings
    ) -> None:
        self._rows, self._settings = rows, settings
        self._anchor_blocks = max(math.ceil(anchor_cost / COMPONENTS_PER_BLOCK), 1)
        min_row_blocks = (
            rows.sparkSession.sparkContext.defaultParallelism / self._anchor_blocks
        )
        self._row_blocks = math.ceil(
            max(row_cost / COMPONENTS_PER_BLOCK, min_row_blocks)
        )

    def pairs(
        self,
        anchors: DataFrame,
        keep: Callable[[MiningSettings, pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Apply `keep` to every combination of anchor block and row block, and return the pairs it selects."""
        height = self._anchor_blocks
        width = self._row_blocks
        settings = self._settings
        left = anchors.withColumns(
            {"down": hash_bucket(height, "vec_id"), "across": explode_buckets(width)}
        )
        right = self._rows.withColumns(
            {"down": explode_buckets(height), "across": hash_bucket(width, "vec_id")}
        )
        tile_id = col("down") * width + col("across")
        left, right = (
            group_by_tile(df.withColumn("tile", tile_id), height * width)
            for df in (left, right)
        )
        tiles = left.cogroup(right)
        return tiles.applyInArrow(
            lambda lhs, rhs: keep(settings, lhs, rhs), scoring.PAIRS_SCHEMA
        )
