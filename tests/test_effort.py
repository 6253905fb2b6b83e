"""Tests that the main jobs scale at most linearly with input size. Model replies are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.support import by_hand
from tests.support.effort import count_spark_jobs, recorded_writes
from tests.support.rows import (
    assert_same_rows,
    make_model_call,
    frame,
    get_query_plan,
    reply,
    transfer,
    typology,
    values,
)
from txnscreen.operators.models import LiveModel, RecordedModel, CachedModel
from txnscreen.patterns.fans import fan_in_peaks
from txnscreen.patterns.onward import onward_transfers
from txnscreen.patterns.pooling import scatter_gather
from txnscreen.plans.knowledge import load_catalogue
from txnscreen.plans.screening import ScreeningRun
from txnscreen.queries import stages
from txnscreen.queries.screening import DECISION_VIEW_COLUMNS
from txnscreen.queries.workspace import create_empty_store
from txnscreen.settings import LearningMode, ScreeningSettings


def make_novel_transfers(count: int, per_kind: int = 1) -> list[dict]:
    """Build transfers that match only entries learned from a transfer with the same payment format."""
    return [
        transfer(txn_id, payment_format=f"kind{txn_id // per_kind} " * 30)
        for txn_id in range(count)
    ]


def test_continuous_learning_has_bounded_write_amplification(spark, store):
    transfers = make_novel_transfers(400, per_kind=2)
    calls = [
        make_model_call(txn_id, txn_id, reply()) for txn_id in range(len(transfers))
    ]
    settings = ScreeningSettings(batch_size=10, call_limit=4, learning_window=20)
    load_catalogue(store, frame(spark, "typologies", [typology()]))
    run = ScreeningRun(
        store, RecordedModel(frame(spark, "model_calls", calls)), settings=settings
    )

    with recorded_writes(count_rows=True) as writes:
        run.screen(frame(spark, "transfers", transfers))

    # Rewriting all remaining weak matches after each of the 20 windows would write every row about ten times.
    learning_row_counts = [
        write.rows
        for write in writes
        if "match" in write.columns and "ts" not in write.columns
    ]
    assert len(transfers) <= sum(learning_row_counts) <= 3 * len(transfers)
    expected = by_hand.WordScreening(
        by_hand.build_catalogue_entries([typology()]), calls, settings
    ).run(transfers)
    assert_same_rows(
        run.decisions().select(*DECISION_VIEW_COLUMNS),
        expected.decisions,
        rounded=("similarity",),
    )


def test_weak_and_resolved_matches_are_read_with_partition_pruning(spark, store):
    load_catalogue(store, frame(spark, "typologies", [typology()]))
    model = RecordedModel(frame(spark, "model_calls", [make_model_call(1, 1, reply())]))
    run = ScreeningRun(
        store, model, settings=ScreeningSettings(learning=LearningMode.OFF)
    )

    with recorded_writes() as writes:
        run.screen(
            frame(spark, "transfers", [transfer(1), transfer(2, receiver="1/A")])
        )

    plan_lines = [
        line
        for write in writes
        for line in write.plan.splitlines()
        if "weak_at_start" in line
    ]
    assert [line.partition(":")[0] for line in plan_lines if "Filters:" in line] == [
        "PartitionFilters"
    ] * 3


def test_first_replies_of_a_run_are_not_rejoined_to_requests(spark, store):
    model = RecordedModel(
        frame(
            spark,
            "model_calls",
            [make_model_call(1, 1, "one"), make_model_call(2, 2, "two")],
        )
    )
    for run_id in (1, 2):
        requests_df = frame(spark, "transfers", [transfer(run_id)])
        replies_df = CachedModel(model, store.replies, run_id).ask(requests_df)
        assert values(replies_df, "txn_id") == [run_id]
        assert "Join" not in get_query_plan(replies_df)


def test_live_model_call_triggers_at_most_three_spark_jobs(spark):
    typologies_df = frame(spark, "typologies", [typology()])
    model = LiveModel(
        lambda _: "TYPOLOGY: Stack\nREASONING: So.",
        typologies_df,
        requests_per_minute=60_000,
    )

    def count_screening_jobs(num_calls: int) -> int:
        run = ScreeningRun(create_empty_store(spark), model)
        load_catalogue(run.store, typologies_df)
        num_jobs = count_spark_jobs(
            spark,
            lambda: run.screen(
                frame(spark, "transfers", make_novel_transfers(num_calls))
            ),
        )
        assert (
            run.store.replies.read().count()
            == run.store.knowledge_base.read().count() - 1
            == num_calls
        )
        return num_jobs

    assert count_screening_jobs(8) - count_screening_jobs(2) <= 3 * 6


@pytest.mark.parametrize("accounts", [200, 400])
def test_scatter_gather_avoids_join_explosion_on_one_shared_hub(spark, accounts):
    def generate_hub_edges(count, scatter_hubs, gather_hubs):
        yield from (
            (f"1/O{n}", f"2/{hub}", 0) for n in range(count) for hub in scatter_hubs
        )
        yield from (
            (f"2/{hub}", f"3/K{n}", 1) for n in range(count) for hub in gather_hubs
        )

    # C has the lowest degree of the five hubs and is the only one shared by the origins and the collectors.
    noise_edges = [
        (f"2/{hub}", f"4/{hub}{n}", 900) for hub in "ABDE" for n in range(accounts + 9)
    ]
    edges = [
        *generate_hub_edges(accounts, "ABC", "CDE"),
        *noise_edges,
        *((dst, src, 1900) for src, dst, _ in noise_edges),
    ]
    edges += ("2/A", "3/K0", 1), ("2/B", "3/K0", 1)
    rows = [
        transfer(txn_id, src, dst, hours=hours)
        for txn_id, (src, dst, hours) in enumerate(edges)
    ]

    with recorded_writes(count_rows=True) as writes:
        actual = values(
            scatter_gather(frame(spark, "transfers", rows)),
            "collector_account",
            "helpers",
        )

    assert actual == [("K0", 3)] * accounts
    assert max(write.rows for write in writes) <= len(rows)


def test_scatter_gather_avoids_join_explosion_when_two_of_many_hubs_are_shared(spark):
    accounts = 300
    scatter_hubs = range(18)
    gather_hubs = range(16, 34)
    edges = [
        (f"1/O{n}", f"2/H{hub}", 0) for n in range(accounts) for hub in scatter_hubs
    ]
    edges += [
        (f"2/H{hub}", f"3/K{n}", 1) for n in range(accounts) for hub in gather_hubs
    ]
    # Add unrelated customers to the other hubs so the two shared hubs have the lowest degree.
    for hub in {*scatter_hubs} ^ {*gather_hubs}:
        noise_pairs = [(f"2/H{hub}", f"4/{hub}-{n}") for n in range(accounts + 9)]
        edges += [(*pair, 900) for pair in noise_pairs] + [
            (*pair[::-1], 1900) for pair in noise_pairs
        ]
    edges.append(("2/H0", "3/K0", 1))
    rows = [
        transfer(txn_id, src, dst, hours=hours)
        for txn_id, (src, dst, hours) in enumerate(edges)
    ]

    with recorded_writes(count_rows=True) as writes:
        actual = values(
            scatter_gather(frame(spark, "transfers", rows)),
            "collector_account",
            "helpers",
        )

    assert actual == [("K0", 3)] * accounts
    assert max(write.rows for write in writes) <= len(rows) < accounts**2 / 2


@pytest.mark.parametrize(
    ("detector", "findings"),
    [(scatter_gather, 1), (onward_transfers, 5), (fan_in_peaks, 1)],
)
def test_non_candidate_transfers_are_not_materialized(spark, detector, findings):
    edges = [("1/O", f"2/H{n}", 0) for n in range(5)] + [
        (f"2/H{n}", "3/K", 1) for n in range(5)
    ]
    edges += [(f"4/S{n}", "3/K", 30 * n) for n in range(1, 1000)]
    rows = [
        transfer(txn_id, src, dst, hours=hours)
        for txn_id, (src, dst, hours) in enumerate(edges)
    ]

    with recorded_writes(count_rows=True) as writes:
        assert detector(frame(spark, "transfers", rows)).count() == findings

    assert sum(write.rows for write in writes) <= len(rows) / 5


def test_transfer_text_supports_codegen_and_predicate_pushdown(spark, awkward_dir):
    plan = get_query_plan(
        stages.transfer_text(spark, awkward_dir).filter(col("txn_id") == 7)
    )
    assert "EqualTo(txn_id,7)" in plan
    assert plan.splitlines()[1].startswith("* Project")
