"""Exact nearest-neighbour search over more entries than fit in one task.

Each query first probes the shard most likely to contain its neighbours. The results set a similarity threshold
(`floor`), and other shards are probed only if their upper bound meets it. The queries routed to a shard are split
into blocks, so a hot shard is searched by many tasks, and a shard with no queries is never read.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    nvl,
    when,
)
from pyspark.sql.types import StructType

from txnscreen.index.layout import BOUND_TOLERANCE, ShardLayout
from txnscreen.index.words import WordPostings
from txnscreen.operators.encoders import Encoder, WordCountEncoder
from txnscreen.operators.nearest import TiledEntries, merge_top_k, neighbours_type
from txnscreen.operators.ordered import with_running_aggregates
from txnscreen.operators.partitioning import group_by_tile, explode_buckets, hash_bucket
from txnscreen.scratch import ScratchSpace, materialize

ROWS_PER_BLOCK = 100_000


class ShardedSegment:
    """A segment of `size` entries in `num_shards` shards, with bounds for shard pruning. See `ShardLayout`.

    Attributes:
        space: The scratch space that owns the segment's tables and broadcasts.
    """

    def __init__(
        self,
        entries: DataFrame,
        encoder: Encoder,
        size: int,
        num_shards: int,
        max_sample_size: int,
    ) -> None:
        self.size = size
        self._encoder = encoder
        self.space = ScratchSpace.nested(entries.sparkSession)
        with self.space.in_use():
            self._layout = ShardLayout(
                entries, encoder, size, num_shards, max_sample_size
            )
            uses_word_counts = isinstance(encoder, WordCountEncoder)
            self._postings = (
                WordPostings(self._layout.entries) if uses_word_counts else None
            )
        self.entries = self._layout.entries.drop("shard")
        self._always_visible = self.entries.filter("visible_after IS NULL").count()

    def improve(self, probes: DataFrame, k: int) -> DataFrame:
        """Search this segment and merge the matches into each probe's results from other segments.

        Args:
            probes: A unique `row` id, `query`, `as_of`, `floor`, `neighbours` and `visible_entries`.
        """
        nearest_shard = self._layout.nearest_shard(col("query"), col("as_of"))
        first_pass = materialize(
            self._visit(probes.withColumn("shards", nearest_shard), k)
        )
        second_pass = self._with_shards_in_reach(
            first_pass.withColumnRenamed("shards", "tried")
        )
        second_pass = second_pass.withColumn(
            "shards", array_except("shards", "tried")
        ).drop("tried")
        return self._visit(self._with_visible_count(second_pass, first_pass), k).drop(
            "shards"
        )

    def _with_shards_in_reach(self, probes: DataFrame) -> DataFrame:
        query = col("query")
        as_of = col("as_of")
        min_similarity = col("floor")
        if self._postings is None:
            return probes.withColumn(
                "shards", self._layout.shards_in_reach(query, as_of, min_similarity)
            )
        # Entries sharing no word with the query have similarity 0, so pruning them needs a positive threshold.
        has_threshold = (min_similarity > BOUND_TOLERANCE).eqNullSafe(True)
        embedded = probes.filter(has_threshold).withColumn(
            "embedding", self._encoder.encode(query)
        )
        visible_shards = self._layout.shards_in_reach(
            when(~has_threshold, query), as_of, lit(None)
        )
        routed_probes = probes.join(
            self._postings.shards_in_reach(embedded), "row", "left"
        )
        return routed_probes.withColumn("shards", coalesce("shards", visible_shards))

    def _visit(self, probes: DataFrame, k: int) -> DataFrame:
        """Search each probe's `shards`, merge the matches into `neighbours`, and raise `floor` to the k-th score."""
        probes = materialize(probes)
        encoder = self._encoder

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            entries = TiledEntries(shard.drop_columns("tile"), encoder)
            neighbours = entries.nearest(
                block["query"].combine_chunks(), block["as_of"].combine_chunks(), k
            )
            return block.select(["row", "floor"]).append_column("offered", neighbours)

        shard_probes = probes.select(
            "row", "query", "as_of", "floor", explode("shards").alias("shard")
        )
        plan, tile_count = _plan_tiles(shard_probes)
        first_tile = col("first_tile")
        num_blocks = col("blocks")
        left = shard_probes.join(plan, "shard").withColumn(
            "tile", first_tile + hash_bucket(num_blocks, "row")
        )
        right = self._layout.entries.join(plan, "shard").withColumn(
            "tile", explode_buckets(num_blocks)
        )
        right = right.withColumn("tile", first_tile + col("tile"))
        left, right = (
            group_by_tile(side.drop(*plan.columns), tile_count)
            for side in (left, right)
        )
        candidates_type = neighbours_type(self.entries.schema)
        candidates = (
            left.cogroup(right)
            .applyInArrow(
                search_shard,
                StructType.fromDDL("row long, floor double").add(
                    "offered", candidates_type
                ),
            )
            .filter(
                isnull("floor")
                | (get("offered", 0)["similarity"] >= col("floor") - BOUND_TOLERANCE)
            )
            .groupBy("row")
            .agg(flatten(collect_list("offered")).alias("offered"))
        )
        return (
            probes.join(candidates, "row", "left")
            .withColumn("offered", concat("neighbours", "offered"))
            .withColumn(
                "neighbours", coalesce(merge_top_k(col("offered"), k), "neighbours")
            )
            .withColumn(
                "floor", greatest("floor", get("neighbours", k - 1)["similarity"])
            )
            .drop("offered")
        )

    def _with_visible_count(
        self, probes: DataFrame, materialized_probes: DataFrame
    ) -> DataFrame:
        """Add this segment's count to `visible_entries`, using a running sum over entry and probe timestamps."""
        base_count = col("visible_entries") + self._always_visible
        if self._always_visible == self.size:
            return probes.withColumn("visible_entries", base_count)
        counts_by_time = (
            self.entries.groupBy(col("visible_after").alias("as_of")).count().dropna()
        )
        events = materialized_probes.select("row", "as_of").unionByName(
            counts_by_time, allowMissingColumns=True
        )
        running_counts = with_running_aggregates(
            events, {"count": F.sum}, ["as_of", asc_nulls_last("row")]
        )
        return (
            probes.join(running_counts.select("row", "count"), "row")
            .withColumn("visible_entries", base_count + nvl("count", lit(0)))
            .drop("count")
        )


def _plan_tiles(visits: DataFrame) -> tuple[DataFrame, int]:
    """Return a plan with each probed `shard`'s number of `blocks` and `first_tile` id, and the total tile count.

    The plan has at most one row per shard, so like the shard directory it is small enough to broadcast.
    """
    probe_counts = visits.groupBy("shard").count().toArrow()
    num_blocks = -(-probe_counts["count"].to_numpy() // ROWS_PER_BLOCK)
    plan = pa.table(
        {
            "shard": probe_counts["shard"],
            "blocks": num_blocks,
            "first_tile": np.cumsum(num_blocks) - num_blocks,
        }
    )
    return broadcast(visits.sparkSession.createDataFrame(plan)), max(
        int(num_blocks.sum()), 1
    )
