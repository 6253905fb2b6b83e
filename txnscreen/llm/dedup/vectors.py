"""Exact near-duplicate clustering of embeddings using dual-tree traversal of cover trees.

Spark builds and traverses the upper levels (`cells`), and individual tasks traverse each remaining pair of
leaves (`cover_tree`). Links are counted per tree node, so the pairs in a dense cluster are never materialized
as rows. Uniformly distributed high-dimensional vectors defeat pruning: as with any exact search, the cost is
then quadratic in the number of vectors per label, though task size remains bounded.

Adjacent leaves are grouped into blocks, and one task traverses all candidate leaf pairs between two blocks.
Each vector is therefore shuffled, and its leaf's tree built, once per paired block instead of per paired leaf.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    least,
    lit,
    nvl,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)

from txnscreen.llm.dedup.cells import (
    CellForest,
    build_forest,
    find_candidate_cell_pairs,
    to_unit_matrix,
)
from txnscreen.llm.dedup.cover_tree import CoverTree
from txnscreen.llm.frames import (
    FINGERPRINT_BYTES,
    fingerprint,
    prepare_lookup_table,
    temp_column_name,
)
from txnscreen.operators.components import (
    connected_components,
    local_connected_components,
)
from txnscreen.operators.ordered import with_running_aggregates
from txnscreen.scratch import materialize, materialize_with_metrics

COSINE_THRESHOLD = 0.93
LEAF_SIZE = 2_048
# A block ends with the leaf that reaches either limit. Neither limit affects the results.
FULL_LEAVES_PER_BLOCK = 16
VALUES_PER_BLOCK = 1 << 21

# `reached` counts linked rows, including the node's own. `partner` is a node in the same component.
_LINK_RESULTS_SCHEMA = "node binary, reached long, partner binary"
_TILE_KEY_COLUMNS = ["low_block", "high_block"]

# DuckDB reference query that computes the clusters by brute-force pairwise comparison.
COSINE_CLUSTERS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, b FROM reachable JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, vec_id = component_id AS kept
FROM reachable GROUP BY vec_id
"""


def find_similar_vectors(
    vectors: DataFrame, threshold: float = COSINE_THRESHOLD, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    Adds `n_links` (the number of other directly linked rows), `component_id` (the minimum `vec_id` in the
    connected component) and `kept` (whether that is the row's own id). Similarity uses double precision.

    A row has no links if its label is null or its vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different lengths never link. Duplicate rows link to each other and get
    identical results. `component_id` is null only if every id in the component is null.

    `leaf_size` caps the number of vectors in each tree built by a task and does not affect the result.
    """
    if not -1 < threshold < 1 - 1e-9:
        raise ValueError("The threshold must lie between -1 and 1")
    root_cell = fingerprint("label", size("embedding")).alias("cell")
    points = materialize(
        vectors.select("vec_id", "embedding", _node_key().alias("node"), root_cell)
        .dropna(subset="node")
        .groupBy("node", "cell")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    forest = build_forest(points, leaf_size)
    pairs = find_candidate_cell_pairs(forest, threshold)
    link_results = materialize(
        _compare_leaves(
            forest, pairs.filter("NOT all_linked"), threshold, leaf_size
        ).union(_count_fully_linked_cells(forest, pairs.filter("all_linked")))
    )

    link_counts = (
        link_results.groupBy("node")
        .agg((F.sum("reached") - 1).alias("n_links"))
        .filter("n_links > 0")
    )
    components = connected_components(
        link_results.selectExpr("node AS a", "partner AS b")
    )
    linked_nodes = materialize(
        points.select("node", "first_id")
        .join(link_counts, "node")
        .join(components, "node", "left")
        .withColumn("component", nvl("component", "node"))
    )
    min_ids = prepare_lookup_table(
        linked_nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )

    links_col = temp_column_name("links")
    links = col(links_col)
    lookup = linked_nodes.join(min_ids, "component").select(
        struct("node", "n_links", "component_id").alias(links_col)
    )
    return (
        vectors.join(prepare_lookup_table(lookup), _node_key() == links["node"], "left")
        .withColumn("n_links", nvl(links["n_links"], lit(0)))
        .withColumn("component_id", nvl(links["component_id"], "vec_id"))
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        .drop(links_col)
    )


def _node_key() -> Column:
    """Return the fingerprint of a row's label and embedding, or null if either is invalid."""
    is_finite = forall(
        "embedding", lambda value: nvl(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return when(is_valid, fingerprint("label", "embedding"))


def _compare_leaves(
    forest: CellForest, pairs: DataFrame, threshold: float, leaf_size: int
) -> DataFrame:
    def traverse(points: pa.Table, candidate_pairs: pa.Table) -> pa.Table:
        return _traverse_tile(points, candidate_pairs, threshold)

    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled_dfs = partition_into_tiles(forest, pairs, leaf_size)
    points, candidate_pairs = (
        df.repartition(num_partitions, *_TILE_KEY_COLUMNS).groupBy(_TILE_KEY_COLUMNS)
        for df in tiled_dfs
    )
    return points.cogroup(candidate_pairs).applyInArrow(traverse, _LINK_RESULTS_SCHEMA)


def partition_into_tiles(
    forest: CellForest, pairs: DataFrame, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Key the points and leaf `pairs` by tile (a pair of blocks), replicating leaves only to tiles that use them."""
    blocks = prepare_lookup_table(_assign_leaf_blocks(forest, leaf_size))
    block_cols = "block_a", "block_b"
    tiled_pairs = materialize(
        pairs.join(blocks.toDF("a", "block_a"), "a")
        .join(blocks.toDF("b", "block_b"), "b")
        .select(least(*block_cols), greatest(*block_cols), "a", "b")
        .toDF(*_TILE_KEY_COLUMNS, "a", "b")
    )
    tile_cells = prepare_lookup_table(
        tiled_pairs.select(
            *_TILE_KEY_COLUMNS, explode(array("a", "b")).alias("cell")
        ).distinct()
    )
    return forest.points.join(tile_cells, "cell"), tiled_pairs


def _assign_leaf_blocks(forest: CellForest, leaf_size: int) -> DataFrame:
    """Assign each leaf `cell` to a `block`. Ordering by cell id keeps the leaves of a subtree adjacent."""
    size_aggs = count("*").alias("size"), F.sum(size("embedding")).alias("values")
    leaves, total_points = materialize_with_metrics(
        forest.points.groupBy("cell").agg(*size_aggs), F.sum("size")
    )
    points_per_core = (
        total_points or 0
    ) / leaves.sparkSession.sparkContext.defaultParallelism
    block_size = min(max(points_per_core, leaf_size), FULL_LEAVES_PER_BLOCK * leaf_size)
    fill_ratio = greatest(col("size") / block_size, col("values") / VALUES_PER_BLOCK)
    cumulative_fill = with_running_aggregates(
        leaves.withColumn("filled", fill_ratio), {"filled": F.sum}, ["cell"]
    )
    return cumulative_fill.select(
        "cell", floor(col("filled") - fill_ratio).alias("block")
    )


def _count_fully_linked_cells(forest: CellForest, pairs: DataFrame) -> DataFrame:
    """Return link results for fully linked cell pairs, where each point links to every row in the other cell."""
    cells = forest.cells.select("cell", "centre", "copies")
    directed_pairs = pairs.select("a", "b").union(
        pairs.filter("a != b").select("b", "a")
    )
    other_cells = cells.toDF("other", "partner", "reached")
    directed_pairs = (
        directed_pairs.toDF("cell", "other")
        .join(other_cells, "other")
        .join(cells, "cell")
    )
    link_counts = directed_pairs.groupBy("cell", "centre").agg(
        F.sum("reached").alias("reached")
    )

    prefix_lengths = sequence(lit(FINGERPRINT_BYTES), F.length("cell"))
    ancestors = explode(
        transform(prefix_lengths, lambda length: substring("cell", 1, length))
    )
    descendants = forest.points.select("node", ancestors.alias("cell")).join(
        prepare_lookup_table(link_counts), "cell"
    )
    return descendants.select("node", "reached", "centre").union(
        directed_pairs.select("centre", lit(0), "partner")
    )


class _Leaf(NamedTuple):
    """A leaf's cover `tree`, its points' `positions` in the tile, and the row count under each node (`rows`)."""

    tree: CoverTree
    positions: np.ndarray
    rows: np.ndarray

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.positions[self.tree.centres(nodes)]


def _build_leaves(points: pa.Table) -> dict[bytes, _Leaf]:
    cells = points["cell"].combine_chunks().dictionary_encode()
    leaves = {}
    codes = cells.indices.to_numpy()
    copies = points["copies"].to_numpy()
    embeddings = points["embedding"].combine_chunks()
    positions_by_cell = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    for cell, positions in zip(cells.dictionary.to_pylist(), positions_by_cell):
        tree = CoverTree(to_unit_matrix(embeddings.take(positions)))
        leaves[cell] = _Leaf(tree, positions, tree.totals(copies[positions]))
    return leaves


def _traverse_tile(points: pa.Table, pairs: pa.Table, threshold: float) -> pa.Table:
    """Return one result row per point with a link in any of the leaf `pairs`. Runs on executors."""
    leaves = _build_leaves(points)
    link_counts = np.zeros(len(points), np.int64)
    spanning_edges = []
    for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
        paired_leaves = [leaves[a]] if a == b else [leaves[a], leaves[b]]
        spanning_edges.append(_traverse_leaves(paired_leaves, threshold, link_counts))
    representatives = points["node"].take(
        local_connected_components(len(points), *np.hstack(spanning_edges))
    )
    return pa.table(
        {"node": points["node"], "reached": link_counts, "partner": representatives}
    ).filter(link_counts > 0)


def _traverse_leaves(
    leaves: list[_Leaf], threshold: float, link_counts: np.ndarray
) -> np.ndarray:
    """Count the links within one leaf or between two leaves, updating `link_counts` in place.

    Returns the endpoints of edges with the same connectivity as those links, at most one edge per point.
    """
    nodes = [
        np.concatenate(chunks)
        for chunks in zip(*leaves[0].tree.linked_nodes(leaves[-1].tree, threshold))
    ]
    if not len(nodes[0]):
        return np.empty((2, 0), np.int64)
    edges = [(leaves[0].centres(nodes[0]), leaves[-1].centres(nodes[1]))]
    for side, leaf in enumerate(leaves):
        increments = np.bincount(
            nodes[side], leaves[side - 1].rows[nodes[side - 1]]
        ).astype(np.int64)
        matched_nodes = np.flatnonzero(increments)
        members = leaf.positions[leaf.tree.points_of(matched_nodes)]
        sizes = leaf.tree.sizes[matched_nodes]
        np.add.at(link_counts, members, np.repeat(increments[matched_nodes], sizes))
        edges.append((members, np.repeat(leaf.centres(matched_nodes), sizes)))
    endpoints, positions = pd.factorize(np.hstack(edges).ravel())
    return np.stack(
        [
            positions,
            positions[
                local_connected_components(len(positions), *endpoints.reshape(2, -1))
            ],
        ]
    )
