"""Test match graph construction and replay against a sequential reference, using synthetic vectors."""

import math
import random
import re

import pytest

from tests.support.effort import recorded_plans
from tests.support.rows import as_dicts, frame, values
from txnscreen.operators.match_graph import (
    ReplayResult,
    replay_window,
    build_match_graph,
)
from txnscreen.operators.partitioning import hash_bucket
from txnscreen.operators.vectors import PRECOMPUTED_ENCODER

WINDOW_SCHEMA = """
    txn_id long, batch_number long, calls_left int, answered boolean, document string, embedding array<double>
"""
THRESHOLD = 0.5


def make_window_rows(count: int, unanswered_from: int | None = None) -> list[dict]:
    """Generate rows with embeddings on a grid, where the similarity of adjacent points equals the threshold."""
    rng = random.Random(count)
    grid_size = math.isqrt(count)
    return [
        {
            "txn_id": 3 * n - 100,
            "batch_number": n // 40,
            "calls_left": 2 if n < 40 else 9,
            "answered": (answered := unanswered_from is None or n < unanswered_from),
            "document": "usable" if rng.random() < 0.6 and answered else None,
            "embedding": [
                float(rng.randrange(grid_size)),
                float(rng.randrange(grid_size)),
            ],
        }
        for n in range(count)
    ]


def is_within_threshold(entry: dict, row: dict) -> bool:
    return math.dist(entry["embedding"], row["embedding"]) <= 1


def compute_reference_outcome(rows: list[dict], order_col: str) -> ReplayResult:
    learned_entries, calls = [], []
    for row in rows:
        batch_calls = [
            call for call in calls if call["batch_number"] == row["batch_number"]
        ]
        visible_entries = [
            entry for entry in learned_entries if entry[order_col] < row[order_col]
        ]
        if len(batch_calls) == row["calls_left"] or any(
            is_within_threshold(entry, row) for entry in visible_entries
        ):
            continue
        if not row["answered"]:
            first_call, *_ = step_calls = [
                call
                for call in (*batch_calls, row)
                if call[order_col] == row[order_col]
            ]
            calls_left = row["calls_left"] - (len(batch_calls) + 1 - len(step_calls))
            return ReplayResult(
                values(visible_entries, "txn_id"), first_call["txn_id"], calls_left
            )
        calls.append(row)
        learned_entries += [row] * bool(row["document"])
    return ReplayResult(values(learned_entries, "txn_id"))


def test_graph_links_candidate_entries_only_to_later_matching_rows(spark):
    rows, num_partitions = make_window_rows(400), 3
    window = frame(spark, WINDOW_SCHEMA, rows)
    txn_partitions = values(
        window.withColumn("part", hash_bucket(num_partitions, "txn_id")),
        "txn_id",
        "part",
    )

    edges = {
        (bitmap["txn_id"], txn_id)
        for bitmap in as_dicts(
            build_match_graph(window, PRECOMPUTED_ENCODER, THRESHOLD, num_partitions)
        )
        for bit, txn_id in enumerate(
            txn_id
            for txn_id, partition in txn_partitions
            if partition == bitmap["part"]
        )
        if int.from_bytes(bitmap["decides"], "little") >> bit & 1
    }

    assert edges == {
        (candidate["txn_id"], row["txn_id"])
        for i, candidate in enumerate(rows)
        for row in rows[i + 1 :]
        if candidate["document"] and is_within_threshold(candidate, row)
    }


@pytest.mark.parametrize("clock", ["txn_id", "batch_number"])
@pytest.mark.parametrize(("parts", "unanswered_from"), [(1, None), (2, 2365), (7, 0)])
def test_replay_matches_reference_up_to_first_missing_reply(
    spark, clock, parts, unanswered_from
):
    rows = make_window_rows(2600, unanswered_from)
    window = frame(spark, WINDOW_SCHEMA, random.Random(0).sample(rows, len(rows)))
    graph = build_match_graph(window, PRECOMPUTED_ENCODER, THRESHOLD, parts)
    assert replay_window(window, graph, parts, clock) == compute_reference_outcome(
        rows, clock
    )


def test_single_partition_shuffle_excludes_text_and_embeddings(spark):
    window = frame(spark, WINDOW_SCHEMA, make_window_rows(100))
    with recorded_plans(spark) as plans:
        replay_window(
            window,
            build_match_graph(window, PRECOMPUTED_ENCODER, THRESHOLD, 4),
            4,
            "txn_id",
        )

    (plan,) = plans
    (shuffle_input,) = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: SinglePartition", plan
    )
    expected_columns = (
        "txn_id part turn batch_number calls_left answered may_teach decides"
    )
    assert re.findall(r"(\w+)#", shuffle_input) == expected_columns.split()
    assert re.search(r"tile#\d+\), 16\)", plan)
