"""Verification of near-duplicate candidates without materializing all pairs in a group.

Candidates arrive in groups. A tile is a bounded subset of a group's texts: one task compares them exactly and
returns only a spanning forest, which has fewer edges than there are texts. Most groups fit in a single tile.
Larger groups take two passes, which together find every link that affects the clustering:

1. Each block forms a tile with the group's most central text. This connects the group's core cluster at a
   cost linear in the group size.
2. A text is compared with other blocks only if they are outside its cluster and their weights are low enough
   to match. The upper bound is derived from the weight of its shingles that occur in no other cluster. This
   prunes most non-core texts, including pages that share a template but each have their own near-duplicates.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    max_by,
    nvl,
    octet_length,
    struct,
    xxhash64,
)

from txnscreen.llm.dedup.shingles import Weighting
from txnscreen.llm.dedup.weighted_minhash import weighted_jaccard
from txnscreen.llm.frames import prepare_lookup_table
from txnscreen.llm.text.batches import iter_slices, iter_text_slices
from txnscreen.llm.text.words import as_lists, counts_to_offsets
from txnscreen.operators.components import (
    connected_components,
    local_connected_components,
)
from txnscreen.operators.partitioning import explode_buckets, hash_bucket
from txnscreen.scratch import materialize

# Minimum load per text in bytes, which also bounds the number of texts per block.
MIN_TEXT_LOAD = 4_096
_ROUNDING_TOLERANCE = 1e-9
_LOAD_PER_SHINGLE_PARTITION = 8 << 20
# A shingle with more postings than this in one slice is emitted once, as if it spanned multiple clusters.
# This avoids partition skew and can only loosen the pruning bound.
_MAX_POSTING_LIST_SIZE = 32
# Sentinel cluster id. Real cluster ids are odd hashes, so they cannot collide with it.
_MULTIPLE_CLUSTERS = 0


class CandidateVerifier:
    """Links texts within each candidate group whose weighted Jaccard similarity is at least `threshold`.

    Args:
        texts: Materialized DataFrame with one row per candidate: `node`, `text` and its `common` shingles.
        width: Number of words per shingle.
        threshold: Minimum similarity for a link.
        block_load: Average bytes of text per block.
    """

    def __init__(
        self, texts: DataFrame, width: int, threshold: float, block_load: int
    ) -> None:
        self._texts = texts
        self._width = width
        self._block_load = block_load
        self._threshold = threshold - _ROUNDING_TOLERANCE

    def components(self, members: DataFrame) -> DataFrame:
        """Return the `node` and `component` of every text with at least one link.

        Args:
            members: Materialized DataFrame with `group`, `node`, the text's `load` and total `weight`, and
                `centrality`, which increases with the number of similar texts.
        """
        large_groups = prepare_lookup_table(
            members.groupBy("group")
            .agg(
                self._blocks(),
                max_by("node", struct("centrality", "node")).alias("anchor"),
            )
            .filter("blocks > 1")
        )
        block_id = hash_bucket(nvl("blocks", lit(1)), "node")
        assignments = members.join(large_groups, "group", "left").withColumn(
            "block", block_id
        )
        anchors = large_groups.select(
            "group", explode_buckets(col("blocks")), "anchor"
        ).toDF("group", "block", "node")
        links = self._links(
            assignments.select(anchors.columns).union(anchors), ["group", "block"]
        )
        components = materialize(connected_components(links))
        if large_groups.isEmpty():
            return components

        second_pass_assignments = self._visits(
            assignments.dropna(subset="anchor"), components
        )
        extra_links = self._links(
            second_pass_assignments, ["group", "host_in_core", "host_block", "block"]
        )
        return (
            components
            if extra_links.isEmpty()
            else materialize(connected_components(links.union(extra_links)))
        )

    def _blocks(self) -> Column:
        return ceil(F.sum("load") / self._block_load).alias("blocks")

    def _links(self, assignments: DataFrame, tile_keys: list[str]) -> DataFrame:
        """Return the edges (`a`, `b`) of a spanning forest over the near-duplicates in each tile."""
        num_partitions = int(
            assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return materialize(
            self._texts.join(prepare_lookup_table(assignments), "node")
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
            .agg(
                collect_list(struct("node", "text", "common")).alias("texts"),
                F.sum(estimate_load("text")).alias("load"),
            )
            .mapInArrow(
                partial(_link_tiles, self._width, self._threshold), "a binary, b binary"
            )
        )

    def _visits(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Assign texts to second-pass tiles, each pairing one block's probe texts with a block of host texts."""
        members = members.join(prepare_lookup_table(components), "node", "left")
        members = materialize(members.withColumn("component", nvl("component", "node")))
        cluster_sizes = members.groupBy("group", "component").count()
        largest_cluster = max_by("component", struct("count", "component"))
        cores = cluster_sizes.groupBy("group").agg(largest_cluster.alias("core"))
        members = members.join(prepare_lookup_table(cores), "group").withColumn(
            "in_core", expr("component = core")
        )

        # At threshold t, two texts must share t / (1 + t) of their combined weight, and `private` weight cannot
        # contribute. The lower-weight text of a linked pair (the host) thus has `weight <= heaviest_match`.
        shareable_weight = col("weight") - nvl("private", lit(0.0))
        max_match_weight = shareable_weight * (1 + 1 / self._threshold) - col("weight")
        members = materialize(
            members.join(
                prepare_lookup_table(self._private_weights(members)), "node", "left"
            ).select(
                "group",
                "node",
                "block",
                "load",
                "weight",
                "in_core",
                max_match_weight.alias("heaviest_match"),
            )
        )

        side_keys = ["group", "host_in_core"]
        block_keys = ["group", "host_in_core", "host_block"]
        hosts = members.filter("weight <= heaviest_match").withColumnRenamed(
            "in_core", "host_in_core"
        )
        min_weight = F.min("weight").alias("lightest")
        may_match = "lightest <= least(weight, heaviest_match)"
        side_stats = prepare_lookup_table(
            hosts.groupBy(side_keys).agg(self._blocks(), min_weight)
        )
        hosts = hosts.join(side_stats, side_keys).withColumn(
            "host_block", hash_bucket(col("blocks"), "node")
        )
        # Filter against each side (core or non-core) first to prune most texts before the per-block fan-out.
        probes = materialize(
            members.join(side_stats, "group")
            .filter(f"{may_match} AND NOT (in_core AND host_in_core)")
            .drop("lightest")
            .join(
                prepare_lookup_table(hosts.groupBy(block_keys).agg(min_weight)),
                side_keys,
            )
            .filter(may_match)
            .select(*block_keys, "block", "node")
        )
        probed_tiles = prepare_lookup_table(probes.drop("node").distinct())
        return probes.unionByName(
            hosts.select(*block_keys, "node").join(probed_tiles, block_keys)
        ).distinct()

    def _private_weights(self, members: DataFrame) -> DataFrame:
        """Sum, per `node`, the weight (`private`) of shingles not shared with `members` of other clusters."""
        clusters = members.select(
            "node", xxhash64("component").bitwiseOR(1).alias("class")
        ).distinct()
        parts = math.ceil(
            members.agg(F.sum("load")).first()[0] / _LOAD_PER_SHINGLE_PARTITION
        )
        postings_schema = "part long, shingles array<struct<shingle: long, class: long, node: binary, private: double>>"
        return (
            self._texts.join(prepare_lookup_table(clusters), "node")
            .mapInArrow(
                partial(_partition_shingle_postings, self._width, parts),
                postings_schema,
            )
            .groupBy("part")
            .applyInArrow(_sum_unshared_weights, "node binary, private double")
            .groupBy("node")
            .agg(F.sum("private").alias("private"))
        )


def estimate_load(text_col: str) -> Column:
    return greatest(octet_length(text_col), lit(MIN_TEXT_LOAD)).cast("long")


def _link_tiles(
    width: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each text in a tile to the first text of its connected component. Runs on executors."""
    for tiles in (
        chunk
        for batch in batches
        for chunk in iter_slices(batch["texts"], batch["load"])
    ):
        nodes, texts, common_shingles = tiles.flatten().flatten()
        weighting = Weighting.of(width, common_shingles)
        bags = weighting.bags(texts)
        roots = np.arange(len(nodes))
        for start, stop in pairwise(
            counts_to_offsets(tiles.value_lengths().to_numpy()).tolist()
        ):
            is_similar = np.triu(
                weighted_jaccard(bags.between(start, stop), weighting) >= threshold, 1
            )
            roots[start:stop] = start + local_connected_components(
                stop - start, *np.nonzero(is_similar)
            )
        yield pa.record_batch({"a": nodes, "b": nodes.take(roots)}).filter(
            roots < np.arange(len(nodes))
        )


def _partition_shingle_postings(
    width: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group shingle postings by partition, emitting cross-cluster shingles once per slice. Runs on executors."""
    for chunk in iter_text_slices(batches):
        weighting = Weighting.of(width, chunk["common"])
        bags = weighting.bags(chunk["text"])
        cluster_ids = chunk["class"].to_numpy()[bags.owners]
        codes = pd.factorize(bags.shingles)[0]
        is_shared = (
            _spans_multiple_clusters(codes, cluster_ids)
            | (np.bincount(codes) > _MAX_POSTING_LIST_SIZE)[codes]
        )
        indices = np.flatnonzero(~(is_shared & pd.Index(codes).duplicated()))
        indices = indices[np.argsort(bags.shingles[indices] % parts, kind="stable")]
        postings = {
            "shingle": bags.shingles[indices],
            "class": np.where(is_shared, _MULTIPLE_CLUSTERS, cluster_ids)[indices],
            "node": chunk["node"].take(bags.owners[indices]),
            "private": weighting.weights(bags)[indices],
        }
        partition_ids, sizes = np.unique(
            postings["shingle"] % parts, return_counts=True
        )
        postings_by_partition = as_lists(
            counts_to_offsets(sizes), pa.record_batch(postings).to_struct_array()
        )
        yield pa.record_batch(
            {"part": partition_ids, "shingles": postings_by_partition}
        )


def _sum_unshared_weights(part: pa.Table) -> pa.Table:
    postings = pa.Table.from_struct_array(part["shingles"].combine_chunks().flatten())
    codes = pd.factorize(postings["shingle"].to_numpy())[0]
    unshared = postings.filter(
        ~_spans_multiple_clusters(codes, postings["class"].to_numpy())
    )
    sums = unshared.group_by("node", use_threads=False).aggregate([("private", "sum")])
    return sums.rename_columns({"private_sum": "private"})


def _spans_multiple_clusters(codes: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the postings whose shingle code occurs in more than one cluster."""
    reference_cluster = np.empty_like(cluster_ids)
    reference_cluster[codes] = cluster_ids
    is_other_cluster = (cluster_ids != reference_cluster[codes]) | (
        cluster_ids == _MULTIPLE_CLUSTERS
    )
    return (np.bincount(codes, is_other_cluster) > 0)[codes]
