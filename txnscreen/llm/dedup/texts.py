"""Cluster near-duplicate texts using weighted MinHash over TF-IDF shingles.

Exact duplicates are first collapsed into a single node. Texts that match on a full LSH band become
candidates, candidates that meet the weighted Jaccard threshold are linked, and the connected components
are the clusters. Only candidate texts are shuffled for comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    min_by,
    nvl,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from txnscreen.llm.dedup.shingles import Weighting, common_shingles, assign_text_numbers
from txnscreen.llm.dedup.verification import CandidateVerifier, estimate_load
from txnscreen.llm.dedup.weighted_minhash import WeightedMinHasher
from txnscreen.llm.frames import fingerprint, prepare_lookup_table, temp_column_name
from txnscreen.llm.text.batches import (
    prepare_for_python_udf,
    iter_text_slices,
    sanitized_text,
)
from txnscreen.llm.text.words import as_lists
from txnscreen.scratch import materialize


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for two texts to match.
        shingle_words: Number of words per shingle.
        bands: Number of LSH bands. A pair with similarity s is missed with probability (1 - s**rows)**bands,
            which by default is below 0.001 at the threshold.
        rows: Number of MinHash samples per band.
        block_load: Bytes of text that a task compares at once. Does not affect the result.
        seed: Random seed for MinHash sampling.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows: int = 6
    block_load: int = 2 << 20
    seed: int = 0


def find_near_copies(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Add `class_id` (the cluster's smallest `doc_id`), `class_size` (its row count) and a `kept` flag.

    Exactly one row per cluster is kept: the one with the smallest id, with nulls last and ties broken by row
    hash. Repeated rows count as duplicates. Case and whitespace differences are ignored, so all blank
    texts form one cluster. Null texts never match and are always kept.
    """
    texts = docs.filter("text IS NOT NULL").select(
        "doc_id", fingerprint("text").alias("node"), sanitized_text()
    )
    first_id = F.min("doc_id").alias("first_id")
    width = settings.shingle_words
    nodes = materialize(texts.groupBy("node").agg(first_id, count("*").alias("rows")))
    unique_texts = prepare_for_python_udf(
        assign_text_numbers(
            _deduplicate_by_node(prepare_for_python_udf(texts.drop("doc_id")), nodes),
            width,
        )
    )
    common = common_shingles(unique_texts, width)
    sketches = materialize(
        _compute_sketches(unique_texts.join(common, "text_no", "left"), settings)
    )
    members = materialize(_build_candidate_groups(sketches))

    candidate_texts = unique_texts.join(
        prepare_lookup_table(members.select("node").distinct()), "node"
    )
    candidates = materialize(
        candidate_texts.join(common, "text_no", "left").select("node", "text", "common")
    )
    components = CandidateVerifier(
        candidates, width, settings.threshold, settings.block_load
    ).components(members)
    return _with_cluster_columns(docs, _build_clusters(nodes, components))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one row per cluster, as selected by `find_near_copies`, with the original columns."""
    row_col = temp_column_name("row")
    clustered = find_near_copies(
        docs.select("doc_id", "text", struct("*").alias(row_col)), settings
    )
    return clustered.filter("kept").select(f"{row_col}.*")


def _deduplicate_by_node(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row of `texts` per `node`, aggregating only the nodes that have duplicates."""
    duplicate_nodes = prepare_lookup_table(nodes.filter("rows > 1").select("node"))
    deduplicated = texts.join(duplicate_nodes, "node", "left_semi").dropDuplicates(
        ["node"]
    )
    return texts.join(duplicate_nodes, "node", "left_anti").union(deduplicated)


def _compute_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute the `load`, LSH `buckets` and total `weight` of each `node` from its `text` and `common` shingles."""
    hasher = WeightedMinHasher(settings.bands, settings.rows, settings.seed)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            weighting = Weighting.of(settings.shingle_words, batch["common"])
            bags = weighting.bags(batch["text"])
            weights = weighting.weights(bags)
            offsets = np.arange(len(batch) + 1) * settings.bands
            yield (
                batch.select(["node", "load"])
                .append_column(
                    "buckets", as_lists(offsets, hasher.buckets(bags, weights).ravel())
                )
                .append_column(
                    "weight", pa.array(np.add.reduceat(weights, bags.offsets[:-1]))
                )
            )

    texts_with_load = texts.select(
        "node", "text", "common", estimate_load("text").alias("load")
    )
    return texts_with_load.mapInArrow(
        sketch_batches, "node binary, load long, buckets array<long>, weight double"
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return (`group`, `node`) membership rows for texts that share an LSH bucket.

    Buckets with the same minimum member hash are merged into one group, so a pair that matches in many
    bands is still compared only about once.
    """
    bucket_members = sketches.select(
        "node", "load", "weight", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        bucket_members.groupBy("bucket")
        .agg(F.min(xxhash64("node")).alias("group"), count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        bucket_members.join(prepare_lookup_table(shared_buckets), "bucket")
        .groupBy("node", "load", "weight")
        .agg(F.sum("size").alias("centrality"), collect_set("group").alias("group"))
        .withColumn("group", explode("group"))
    )


def _build_clusters(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return `class_id`, `class_size` and `keeper` (the canonical node) for each `node` in a multi-row cluster."""
    duplicate_nodes = materialize(
        nodes.select("node", "first_id", "rows")
        .join(components, "node", "left")
        .filter("rows > 1 OR component IS NOT NULL")
        .withColumn("component", nvl("component", "node"))
    )
    clusters = duplicate_nodes.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.sum("rows").alias("class_size"),
        min_by("node", struct(isnull("first_id"), "first_id", "node")).alias("keeper"),
    )
    return duplicate_nodes.join(prepare_lookup_table(clusters), "component").select(
        "node", "class_id", "class_size", "keeper"
    )


def _with_cluster_columns(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    cluster_col = temp_column_name("class")
    cluster = col(cluster_col)
    cluster_lookup = prepare_lookup_table(
        clusters.select(struct("*").alias(cluster_col))
    )
    joined = docs.join(cluster_lookup, fingerprint("text") == cluster["node"], "left")

    # Only rows with the canonical text and id can be kept, so only those are ranked.
    has_canonical_text = nvl(cluster["keeper"] == cluster["node"], lit(False))
    needs_ranking = has_canonical_text & col("doc_id").eqNullSafe(cluster["class_id"])
    unranked = joined.filter(~needs_ranking).withColumn("kept", cluster.isNull())
    return (
        unranked.union(
            _flag_one_row_per_key(joined.filter(needs_ranking), cluster["node"])
        )
        .withColumn(
            "class_id",
            when(cluster.isNull(), col("doc_id")).otherwise(cluster["class_id"]),
        )
        .withColumn("class_size", nvl(cluster["class_size"], lit(1)))
        .drop(cluster_col)
    )


def _flag_one_row_per_key(df: DataFrame, key: Column) -> DataFrame:
    """Add a `kept` flag that is true for the row with the smallest hash per `key`.

    Rows are ranked within their input partition first, then the top rows are ranked across partitions. This
    avoids skew from sending every duplicate of a row to a single task.
    """
    salt_col = temp_column_name("share")
    hash_col = temp_column_name("content")
    is_first = (
        row_number().over(Window.partitionBy(key, salt_col).orderBy(hash_col)) == 1
    )
    return (
        df.withColumn(hash_col, xxhash64(struct("*").cast("string")))
        .withColumn(salt_col, spark_partition_id())
        .withColumn(salt_col, when(~is_first, col(salt_col)))
        .withColumn("kept", isnull(salt_col) & is_first)
        .drop(salt_col, hash_col)
    )
