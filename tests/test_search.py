"""Tests for exact and approximate nearest-neighbour search over broadcast and shuffled entries."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, size

from tests.support import by_hand
from tests.support.duck import query_duckdb_rows
from tests.support.rows import (
    as_dicts,
    assert_same_rows,
    make_model_call,
    frame,
    get_query_plan,
    reply,
    stored_rows,
    values,
)
from txnscreen.index import segments, shards
from txnscreen.index.segments import EntryIndex
from txnscreen.operators import approximate, matching, nearest, vector_matching
from txnscreen.operators.vectors import PRECOMPUTED_ENCODER, filter_valid_embeddings
from txnscreen.queries import stages, vectors
from txnscreen.sources.tables import read_table


@pytest.mark.parametrize(
    "query",
    [
        vectors.nearest_entries_top5,
        vectors.nearest_entry_as_of,
        stages.match_typologies,
    ],
)
def test_search_above_broadcast_limit_matches_reference(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(shards, "ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(
        vector_matching, "EntryIndex", partial(EntryIndex, max_entries=4)
    )
    monkeypatch.setattr(matching, "EntryIndex", partial(EntryIndex, max_entries=1))

    result_df = query(spark, awkward_dir)

    assert "FlatMapCoGroupsInArrow" in get_query_plan(result_df)
    assert_same_rows(
        result_df,
        query_duckdb_rows(query.__name__, awkward_dir),
        rounded=("similarity",),
    )


def test_broadcast_search_runs_once_without_shuffle(spark, awkward_dir):
    entries_df = filter_valid_embeddings(
        read_table(spark, awkward_dir, "kb_entries")
    ).select("entry_id", "embedding")
    result_df = EntryIndex(entries_df, PRECOMPUTED_ENCODER).search(
        entries_df, col("embedding")
    )
    plan = get_query_plan(result_df.filter(size("neighbours") > 0))
    assert "Exchange" not in plan
    assert plan.count("nearest_entries(") == 1


def test_top_k_tie_breaking_is_stable_across_tiles():
    scores = np.random.default_rng(3).integers(0, 4, (20, 30)).astype(float)
    top_k = nearest.TopK(20, k=5)
    for columns in np.split(np.arange(30), [2, 3, 17]):
        top_k.offer(np.arange(20), columns, scores[:, columns])
    assert (top_k.entries == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()


@pytest.mark.parametrize("max_entries", [1, 10])
def test_near_ties_resolve_to_first_entry_regardless_of_sharding(spark, max_entries):
    rows = [
        ("a", [1.0, 1.1e-6]),
        ("b", [1.0, 0.9e-6]),
        ("c", [2.0, 0.0]),
        ("d", [3.0, 0.0]),
    ]
    entries_df = spark.createDataFrame(rows, "entry_id string, embedding array<double>")
    index = EntryIndex(entries_df, PRECOMPUTED_ENCODER, max_entries)
    result_df = index.search(spark.range(1), array(lit(0.0), lit(0.0)), k=3)
    assert result_df.select("neighbours.entry_id").first()[0] == ["a", "b", "c"]


def test_entries_exceeding_task_byte_limit_are_sharded(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_BYTES_IN_TASK", 1000)
    entries_df = spark.createDataFrame(
        [("a" * 600, [1.0]), ("b" * 600, [2.0])], ["document", "embedding"]
    )
    result_df = EntryIndex(entries_df, PRECOMPUTED_ENCODER).search(
        spark.range(1), array(lit(2.0))
    )
    assert "FlatMapCoGroupsInArrow" in get_query_plan(result_df)
    assert result_df.select("neighbours.document").first()[0] == ["b" * 600]


RARE_MATCHES = [(100, 1), (100, 2), (10, 3), (10, 4)]


def make_rare_match_vectors(num_matches: int, seed: int) -> list[np.ndarray]:
    """Generate unit vectors for 600 entries and 20,000 queries, with about `num_matches` near an entry."""
    rng = np.random.default_rng(seed)
    entries = rng.normal(size=(600, 64))
    queries = rng.normal(size=(20_000, 64))
    # Use the last 16 dimensions to separate queries from entries, then place a few queries near an entry.
    entries[:, 48:], queries[:, 48:] = 0, 4 * queries[:, 48:]
    queries[:num_matches] = entries[:num_matches] + 1.1 * rng.normal(
        size=(num_matches, 64)
    )
    return [
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (entries, queries)
    ]


@pytest.mark.parametrize(("matches", "seed"), RARE_MATCHES)
def test_approximate_search_recall_with_rare_matches(spark, matches, seed):
    entries, queries = make_rare_match_vectors(matches, seed)

    result_df = approximate.nearest_entry(
        frame(
            spark,
            "transfer_vectors",
            [{"txn_id": n, "embedding": list(v)} for n, v in enumerate(queries)],
        ),
        frame(
            spark,
            "kb_entries",
            [{"entry_id": f"{v[0]}", "embedding": list(v)} for v in entries],
        ),
    )

    exact_count = ((queries @ entries.T).max(axis=1) >= 0.45).sum()
    assert 0.7 * matches <= exact_count <= 1.3 * matches
    assert result_df.filter("is_match").count() >= 0.95 * exact_count


@pytest.mark.parametrize(("matches", "seed"), RARE_MATCHES)
def test_similar_case_recall_with_rare_matches(spark, matches, seed):
    cases, queries = make_rare_match_vectors(matches, seed)
    # Cases are also searched as transfers, so drop those similar to an earlier case to keep matches rare.
    cases = cases[np.tril(cases @ cases.T, -1).max(axis=1) < 0.45]
    vector_rows = [
        {"txn_id": n, "embedding": list(v)} for n, v in enumerate([*cases, *queries])
    ]

    result_df = approximate.find_similar_cases(
        frame(spark, "transfer_vectors", vector_rows),
        frame(spark, "kb_entries", []),
        frame(
            spark,
            "model_calls",
            [make_model_call(n, n, reply()) for n in range(len(cases))],
        ),
    )

    scores = np.vstack([cases, queries]) @ cases.T
    np.fill_diagonal(scores, -1)
    exact_pairs = {
        (txn_id, case_id) for txn_id, case_id in np.argwhere(scores >= 0.45).tolist()
    }
    approx_pairs = set(values(result_df, "txn_id", "case_txn_id"))
    assert 0.7 * matches <= len(exact_pairs) <= 1.5 * matches
    assert approx_pairs <= exact_pairs and len(approx_pairs) >= 0.8 * len(exact_pairs)


def load_vectors_by_key(key, data_dir, table) -> dict:
    return {
        row[key]: row["embedding"]
        for row in by_hand.usable_vectors(stored_rows(data_dir, table), key)
    }


def check_approximate_entries(spark, data_dir):
    results_by_id = {
        row["txn_id"]: row
        for row in as_dicts(vectors.nearest_entry_approx(spark, data_dir))
    }

    transfer_vectors = load_vectors_by_key("txn_id", data_dir, "transfer_vectors")
    entry_vectors = load_vectors_by_key("entry_id", data_dir, "kb_entries")
    assert results_by_id.keys() == transfer_vectors.keys()
    for txn_id, row in results_by_id.items():
        exact_similarity = by_hand.closeness(
            transfer_vectors[txn_id], entry_vectors[row["entry_id"]]
        )
        assert row["similarity"] == pytest.approx(exact_similarity)
        assert row["is_match"] == (row["similarity"] >= 0.45)
    exact_matches = [
        row
        for row in query_duckdb_rows("nearest_entry", data_dir)
        if row["detection_status"] == "RAG_MATCH"
    ]
    assert sum(
        results_by_id[row["txn_id"]]["is_match"] for row in exact_matches
    ) >= 0.95 * len(exact_matches)
    within_tolerance = [
        results_by_id[row["txn_id"]]["similarity"] >= row["similarity"] - 0.01
        for row in exact_matches
    ]
    assert sum(within_tolerance) >= 0.9 * len(exact_matches)


def check_similar_cases(spark, data_dir):
    results = values(
        vectors.similar_cases_approx(spark, data_dir),
        "txn_id",
        "match_rank",
        "case_txn_id",
        "similarity",
    )

    transfer_vectors = load_vectors_by_key("txn_id", data_dir, "transfer_vectors")
    case_ids = sorted(
        transfer_vectors.keys()
        & {
            row["txn_id"]
            for row in query_duckdb_rows("learning_gate", data_dir)
            if row["passes"]
        }
    )
    case_vectors = np.array(
        [transfer_vectors[case_id] for case_id in case_ids]
    ).reshape(-1, 64)
    unmatched_ids = [
        row["txn_id"]
        for row in query_duckdb_rows("nearest_entry", data_dir)
        if row["detection_status"] != "RAG_MATCH"
    ]
    assert {row[0] for row in results} <= set(unmatched_ids)
    expected_count = hit_count = 0
    for txn_id in unmatched_ids:
        case_scores = zip(
            case_ids, by_hand.closeness(transfer_vectors[txn_id], case_vectors)
        )
        exact_matches = sorted(
            (-score, case_id)
            for case_id, score in case_scores
            if score >= 0.45 and case_id != txn_id
        )
        matches_by_rank = {
            rank: (-score, case_id)
            for query_id, rank, case_id, score in results
            if query_id == txn_id
        }
        assert matches_by_rank == dict(
            enumerate(
                [pair for pair in exact_matches if pair in matches_by_rank.values()][
                    :5
                ],
                start=1,
            )
        )
        expected_count += len(exact_matches[:5])
        hit_count += sum(pair in exact_matches[:5] for pair in matches_by_rank.values())
    assert hit_count >= 0.8 * expected_count


@pytest.mark.parametrize("check", [check_approximate_entries, check_similar_cases])
def test_approximate_search_meets_accuracy_targets(spark, data_dir, check):
    check(spark, data_dir)


@pytest.mark.parametrize("check", [check_approximate_entries, check_similar_cases])
def test_approximate_search_meets_accuracy_targets_when_oversized_cells_are_split(
    spark, sample_dir, monkeypatch, check
):
    monkeypatch.setattr(approximate, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(
        approximate, "CellIndex", partial(approximate.CellIndex, max_entries=40)
    )
    check(spark, sample_dir)
