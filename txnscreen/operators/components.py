"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from txnscreen.scratch import materialize

MAX_EDGES_IN_TASK = 100_000


def connected_components(
    edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return `node` and `component` (a representative node) for undirected edges between `a` and `b`.

    In each pass, every node merges into the node with the lowest hash among itself and its neighbours. With
    a new seed per pass, any graph loses a constant fraction of its nodes on average, so the number of passes
    is logarithmic even for long paths. A high-degree node costs one partial aggregate per task. Once at most
    `max_edges_in_task` edges remain, the contracted graph is labelled in a single task.
    """
    merges = []
    while True:
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(
            edges.filter(col("a") != col("b")).select(*endpoints).distinct()
        )
        if edges.count() <= max_edges_in_task:
            break
        merges.append(materialize(_find_merge_targets(edges, seed=len(merges))))
        for endpoint in ("a", "b"):
            edges = (
                edges.join(merges[-1].toDF(endpoint, "target"), endpoint)
                .withColumn(endpoint, col("target"))
                .drop("target")
            )

    labels = edges.repartition(1).mapInArrow(
        _label_remaining_components, edges.toDF("node", "component").schema
    )
    for merge in reversed(merges):
        joined = merge.join(
            materialize(labels).toDF("target", "component"), "target", "left"
        )
        labels = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the `target` that each node merges into, which may be the node itself."""

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("target")
    )


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node in its component, given edges (`a`, `b`). Runs inside a task."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (edge_batches := list(batches)):
        return
    edges = pa.Table.from_batches(edge_batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    nodes, (a, b) = endpoints.dictionary, np.split(endpoints.indices.to_numpy(), 2)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes.take(local_connected_components(len(nodes), a, b)),
        }
    )
