"""Tests for decision table partitioning, the batch directory and the audit. All rows are synthetic."""

import re

import pytest

from tests.support.effort import recorded_plans
from tests.support.faults import killed_at
from tests.support.rows import (
    assert_same_rows,
    frame,
    get_query_plan,
    transfer,
    typology,
    values,
)
from txnscreen.operators.models import RecordedModel
from txnscreen.plans.directory import batch_directory
from txnscreen.plans.knowledge import load_catalogue
from txnscreen.plans.screening import ScreeningRun
from txnscreen.plans.validation import audit_decisions
from txnscreen.sources.parquet_table import ParquetTable

RUN_BATCH_PAIRS = [
    (1, 1),
    (1, 5000),
    (1, 5001),
    (1, 12_000),
    (2, 1),
    (0, 7),
    (None, 1),
    (2, None),
]


def decision(result_id: int, status: str = "LLM_ERROR") -> dict:
    run_id, batch = RUN_BATCH_PAIRS[result_id]
    return {
        "result_id": result_id,
        "run_id": run_id,
        "batch_number": batch,
        "detection_status": status,
    }


@pytest.fixture
def decisions(spark):
    return lambda *rows: frame(spark, "transaction_results", rows)


@pytest.fixture
def results(store, decisions):
    store.results.append(decisions(*map(decision, range(len(RUN_BATCH_PAIRS)))))
    return store.results


def get_scanned_partitions(df) -> set[str]:
    return {re.search("run_id=.*(?=/)", path)[0] for path in df.inputFiles()}


def test_read_run_prunes_partitions_by_run_and_batch(results):
    batches_df = results.read_run(1, range(5000, 5002))
    assert values(batches_df, "result_id") == [1, 2]
    assert get_scanned_partitions(batches_df) == {
        "run_id=1/batch_group=0",
        "run_id=1/batch_group=1",
    }
    assert [values(results.read_run(run_id), "result_id") for run_id in (0, 2, 3)] == [
        [5],
        [4, 7],
        [],
    ]
    assert re.search(
        r"PartitionFilters: .*run_id#\d+L = 2",
        get_query_plan(results.read().filter("run_id = 2")),
    )


def test_upsert_rewrites_only_affected_partitions_without_merge_on_read(
    results, decisions
):
    before_df = results.read()
    updated_rows = [decision(result_id, "LLM_ANALYZED") for result_id in (0, 6)]

    results.upsert(decisions(*updated_rows), removed_keys=decisions(decision(3)))

    after_df = results.read()
    assert_same_rows([*updated_rows, *map(decision, (1, 2, 4, 5, 7))], after_df)
    assert len({*before_df.inputFiles()} & {*after_df.inputFiles()}) == 4
    assert not re.search("Join|Exchange|Aggregate", get_query_plan(after_df))
    assert values(before_df, "detection_status") == ["LLM_ERROR"] * len(RUN_BATCH_PAIRS)


def test_interrupted_upsert_leaves_table_unchanged(results, decisions):
    with killed_at("transaction_results"):
        results.upsert(decisions(decision(0, "lost"), decision(4, "lost")))
    assert_same_rows(map(decision, range(len(RUN_BATCH_PAIRS))), results.read())


def test_compaction_rewrites_only_fragmented_partitions(results, decisions):
    appended_rows = [
        decision(result_id) | {"result_id": 100 + n}
        for n, result_id in enumerate((3, 3, 6))
    ]
    for row in appended_rows:
        results.append(decisions(row))
    before_df = results.read()
    version = results.version
    with killed_at("transaction_results"):
        results.compact()
    assert {*results.read().inputFiles()} == {*before_df.inputFiles()}

    results.compact()

    after_df = results.read()
    assert_same_rows(
        [*map(decision, range(len(RUN_BATCH_PAIRS))), *appended_rows], after_df
    )
    assert len({path.rpartition("/")[0] for path in after_df.inputFiles()}) == len(
        get_scanned_partitions(after_df)
    )
    assert len({*after_df.inputFiles()} - {*before_df.inputFiles()}) == 2
    assert results.version == version
    results.compact()
    assert {*results.read().inputFiles()} == {*after_df.inputFiles()}


def test_unpartitioned_table_is_readable_and_migrated_by_prepare(store, decisions):
    unpartitioned_table = ParquetTable(store.spark, store.results.path, ["result_id"])
    unpartitioned_table.append(decisions(decision(0), decision(4)))
    unpartitioned_table.upsert(decisions(decision(0, "CLEAN")))
    assert values(store.results.read_run(1), "detection_status") == ["CLEAN"]

    store.prepare()

    assert_same_rows([decision(0, "CLEAN"), decision(4)], store.results.read())
    assert get_scanned_partitions(store.results.read_run(1)) == {
        "run_id=1/batch_group=0"
    }


def test_screening_a_later_batch_avoids_full_scan(spark, store):
    template_df = frame(spark, "transfers", [transfer(0, receiver="1/A")]).drop(
        "txn_id"
    )
    store.transfers.append(
        template_df.selectExpr("*", "explode(sequence(7L, 1400000L, 7L)) AS txn_id")
    )
    load_catalogue(store, frame(spark, "typologies", [typology()]))
    batch_directory(store, store.transfers.read(), store.transfers.version)
    run = ScreeningRun(store, RecordedModel(frame(spark, "model_calls", [])))

    with recorded_plans(spark) as plans:
        run.screen(store.transfers.read(), 900, 900, store.transfers.version)

    actual = values(run.decisions(), "txn_id", "batch_number")
    assert actual == [(7 * row_number, 900) for row_number in range(179_801, 180_001)]
    pushed_filters = re.findall(r"Location: .*/transfers/.*\n(.*)", "".join(plans))
    scan_bounds = [
        [*map(int, re.findall(r"OrEqual\(txn_id,(\d+)", filters))]
        for filters in pushed_filters
    ]
    assert scan_bounds and all(
        bounds and max(bounds) - min(bounds) < 7 * 2000 for bounds in scan_bounds
    )


def test_batch_directory_refreshes_when_input_changes(spark, store):
    def count_indexed_rows() -> int:
        ranges = batch_directory(store, store.transfers.read(), store.transfers.version)
        return sum(id_range.rows for id_range in ranges)

    assert count_indexed_rows() == 0
    for count in (1, 2):
        store.transfers.append(frame(spark, "transfers", [transfer(-count)]))
        assert count_indexed_rows() == count_indexed_rows() == count


VALID_DECISION = {
    "detection_status": "rag_match",
    "similarity": 0.45,
    "escalated_to_llm": 0,
    "from_bank": "1",
}
CLEARED_DECISION = {
    "detection_status": "Clean",
    "typology": "Self-Transfer",
    "risk_level": "Low",
    "from_bank": None,
}
VALIDATION_CASES = [
    ({}, None),
    ({"detection_status": "LLM_ERROR", "escalated_to_llm": 1}, None),
    (CLEARED_DECISION, None),
    ({"amount_paid": 9000.0, "typology": "Fan-Out Micro", "risk_level": "High"}, None),
    ({"detection_status": "CLEAN ", "similarity": None}, "bad_status"),
    ({"detection_status": None}, "bad_status"),
    (CLEARED_DECISION | {"risk_level": "low"}, "bad_rule"),
    (CLEARED_DECISION | {"from_bank": "1"}, "bad_rule"),
    ({"amount_paid": 9999.0, "similarity": None}, "bad_rule"),
    ({"similarity": 0.4499, "escalated_to_llm": 1}, "bad_score"),
    ({"similarity": float("nan")}, "bad_score"),
    ({"detection_status": "LLM_ANALYZED", "similarity": 0.4501}, "bad_score"),
    ({"escalated_to_llm": None}, "bad_flag"),
    ({"detection_status": "LLM_ESCALATION"}, "bad_flag"),
]


def test_audit_reports_first_failed_check_and_preserves_all_rows(store, decisions):
    input_df = decisions(
        *(
            VALID_DECISION | overrides | {"result_id": n}
            for n, (overrides, _) in enumerate(VALIDATION_CASES)
        )
    )

    invalid_df = audit_decisions(store, input_df)

    combined_df = invalid_df.unionByName(
        store.valid_decisions.read(), allowMissingColumns=True
    )
    assert values(combined_df, "result_id", "reason") == [
        (n, reason) for n, (_, reason) in enumerate(VALIDATION_CASES)
    ]
    assert_same_rows(input_df, combined_df)
