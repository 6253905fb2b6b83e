"""Tests for cover trees and their traversal, checked against brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.llm.corpus import EMBEDDINGS_SCHEMA, run_duckdb_query, write_corpus
from tests.support.rows import assert_same_rows, frame, values
from txnscreen.llm import queries
from txnscreen.llm.dedup.cells import build_forest, find_candidate_cell_pairs
from txnscreen.llm.dedup.cover_tree import BOUND_TOLERANCE, CoverTree, normalize_rows
from txnscreen.llm.dedup.vectors import (
    COSINE_CLUSTERS_SQL,
    partition_into_tiles,
    find_similar_vectors,
)


def clustered(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate clustered vectors, with spreads from zero to wider than the similarity threshold."""
    rng = np.random.default_rng(seed)
    spreads = np.array([0, 1e-7, 0.02, 0.15, 0.3, 0.5, 3])
    centres = rng.normal(size=(7, dimensions))
    cluster_ids = rng.integers(0, len(spreads), count)
    return centres[cluster_ids] + spreads[cluster_ids, None] * rng.normal(
        size=(count, dimensions)
    )


def make_embedding_row(vec_id, embedding, label=0) -> dict:
    return {"vec_id": vec_id, "embedding": embedding, "label": label}


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_traversal_finds_each_linked_pair_once(dimensions):
    left, right = np.split(normalize_rows(clustered(1, 700, dimensions)), [400])
    left_tree = CoverTree(left)
    right_tree = CoverTree(right)
    pair_counts = np.zeros((400, 300), int)
    for left_nodes, right_nodes in left_tree.linked_nodes(right_tree, 0.93):
        for a, b in zip(left_nodes[:, None], right_nodes[:, None]):
            pair_counts[np.ix_(left_tree.points_of(a), right_tree.points_of(b))] += 1
    assert (pair_counts == (left @ right.T >= 0.93)).all()


def test_levels_are_nested_and_radii_halve():
    tree = CoverTree(normalize_rows(clustered(2, 500, 3)))
    nodes = np.zeros(1, int)
    for depth in range(1, 8):
        children = tree.children_of(nodes)
        assert set(tree.centres(nodes)) <= set(tree.centres(children))
        assert tree.radii[children].max() <= 2 / 2**depth + BOUND_TOLERANCE
        nodes = children


def test_distance_bounds_resolve_most_leaf_pairs_without_comparing_points(spark):
    angles = np.linspace(0, 2 * np.pi, 1000, endpoint=False)
    rows = [
        (b"root", f"{n}".encode(), [float(np.cos(a)), float(np.sin(a))], 1)
        for n, a in enumerate(angles)
    ]
    forest = build_forest(
        spark.createDataFrame(rows, ["cell", "node", "embedding", "copies"]),
        leaf_size=25,
    )
    leaf_count = forest.cells.filter("is_leaf").count()
    linked_flags = values(find_candidate_cell_pairs(forest, 0.93), "all_linked")
    assert any(linked_flags) and linked_flags.count(False) < 0.2 * leaf_count**2 / 2


@pytest.mark.parametrize(("dimensions", "leaf_size"), [(3, 20), (16, 40), (16, 2048)])
def test_clusters_match_brute_force_for_any_leaf_size(
    spark, tmp_path, dimensions, leaf_size
):
    points = clustered(3, 400, dimensions).tolist()
    rows = [
        make_embedding_row(vec_id, point, label=int(vec_id % 5 == 0))
        for vec_id, point in enumerate(points)
    ]
    data_dir = write_corpus(tmp_path, embeddings=rows)
    result_df = find_similar_vectors(
        frame(spark, EMBEDDINGS_SCHEMA, rows), leaf_size=leaf_size
    )
    assert_same_rows(run_duckdb_query(COSINE_CLUSTERS_SQL, data_dir), result_df)


def test_vectors_are_replicated_once_per_block_regardless_of_leaf_count(spark):
    vectors = np.random.default_rng(0).normal(size=(1200, 64)).tolist()
    rows = [(b"root", f"{n}".encode(), point, 1) for n, point in enumerate(vectors)]
    forest = build_forest(
        spark.createDataFrame(rows, ["cell", "node", "embedding", "copies"]),
        leaf_size=60,
    )
    pairs_df = find_candidate_cell_pairs(forest, 0.93).filter("NOT all_linked")
    points_df, tiled_pairs_df = partition_into_tiles(forest, pairs_df, leaf_size=60)
    assert forest.cells.filter("is_leaf").count() >= 20
    assert points_df.count() <= spark.sparkContext.defaultParallelism * len(rows)
    assert values(tiled_pairs_df, "a", "b") == values(pairs_df, "a", "b")


def test_handles_parallel_vectors_exceeding_leaf_size(spark):
    rows = [make_embedding_row(n, [n + 1.0, 2 * n + 2.0]) for n in range(60)]
    result_df = find_similar_vectors(
        frame(spark, EMBEDDINGS_SCHEMA, rows), leaf_size=16
    )
    assert values(result_df, "n_links", "component_id") == [(59, 0)] * 60


def test_handles_invalid_vectors_and_duplicate_rows(spark, tmp_path):
    invalid_vectors = (
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    )
    rows = [
        make_embedding_row(10 + n, embedding)
        for n, embedding in enumerate(invalid_vectors * 2)
    ]
    rows += (
        make_embedding_row(30, [1.0, 0.0], None),
        make_embedding_row(31, [1.0, 0.0], None),
        make_embedding_row(32, [1.0, 0.0], 1),
    )
    rows += (make_embedding_row(33, [1.0, 0.0, 0.0]),)
    expected_singletons = [(row["vec_id"], 0, row["vec_id"], True) for row in rows]
    rows += make_embedding_row(2, [1.0, 0.0]), make_embedding_row(2, [1.0, 0.0])
    rows += make_embedding_row(3, [3e38, 1e38]), make_embedding_row(
        None, [4e-30, 3e-30]
    )
    result_df = queries.similar_vector_classes(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    expected_linked = [(2, 2, 2, True), (2, 2, 2, True), (3, 3, 2, False)]
    assert values(result_df, *result_df.columns) == [
        *expected_linked,
        *expected_singletons,
        (None, 1, 2, False),
    ]
