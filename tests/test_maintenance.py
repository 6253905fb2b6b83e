"""Test the state of the store after each maintenance job."""

from pyspark.sql.functions import col

from tests.support.faults import killed_at
from tests.support.rows import (
    as_dicts,
    assert_same_rows,
    make_model_call,
    frame,
    reply,
    stored_rows,
    transfer,
    values,
)
from txnscreen.functions.decisions import DECISION_COLUMNS
from txnscreen.plans import knowledge, maintenance
from txnscreen.queries.workspace import create_results_store, build_vector_matcher
from txnscreen.sources.catalogue import standard_catalogue
from txnscreen.sources.tables import read_table


def test_learning_from_call_log_is_idempotent_and_supports_ids_beyond_three_digits(
    spark, store
):
    knowledge.load_catalogue(store, standard_catalogue(spark))
    transfers = frame(spark, "transfers", map(transfer, range(1001)))
    calls = [make_model_call(txn_id, txn_id, reply()) for txn_id in range(1001)]

    for logged_calls in (calls[:999], calls, calls):
        knowledge.learn_from_call_log(
            store, frame(spark, "model_calls", logged_calls), transfers
        )

    learned = values(
        store.knowledge_base.read().dropna(subset="learned_from"),
        "learned_from",
        "entry_id",
    )
    assert learned == [
        (txn_id, f"llm_discovered_{txn_id + 1:03d}") for txn_id in range(1001)
    ]
    assert store.knowledge_base.read().dropna(subset="embedding").count() == 8 + 1001


def test_reset_keeps_tables_readable_and_is_idempotent(spark, awkward_dir):
    store = create_results_store(spark, awkward_dir)
    store.replies.append(frame(spark, "run_id bigint", [{"run_id": 1}]))

    first_run, second_run = (
        maintenance.reset(store, standard_catalogue(spark)) for _ in range(2)
    )

    assert values(first_run, *first_run.columns) == [
        ("batch_runs", 0, 0),
        ("knowledge_base", 0, 8),
        ("transaction_results", 400, 0),
    ]
    assert values(second_run, "rows_before", "rows_after") == [(0, 0), (0, 0), (8, 8)]
    assert "llm_reasoning" in store.results.read().columns
    assert store.replies.read().isEmpty()


def test_merge_is_atomic_and_idempotent(spark, store):
    def make_decisions(*statuses):
        rows = [
            {"txn_id": txn_id, "detection_status": status}
            for txn_id, status in enumerate(statuses)
        ]
        return frame(spark, "transaction_results", rows).select(
            "txn_id", *DECISION_COLUMNS
        )

    target = store.table("current", ["txn_id"])
    source = make_decisions("RAG_MATCH", "RAG_MATCH", "RAG_MATCH")
    target.replace(make_decisions("CLEAN", "llm_error"))
    with killed_at("current"):
        maintenance.merge_decisions(target, source)
    assert values(target.read(), "detection_status") == ["CLEAN", "llm_error"]

    first_run, second_run = (
        values(
            maintenance.merge_decisions(target, source),
            "txn_id",
            "detection_status",
            "merge_action",
        )
        for _ in range(2)
    )

    assert first_run == [
        (0, "CLEAN", "kept"),
        (1, "RAG_MATCH", "updated"),
        (2, "RAG_MATCH", "inserted"),
    ]
    assert second_run == [(txn_id, status, "kept") for txn_id, status, _ in first_run]


def test_repair_changes_only_the_repaired_rows(spark, awkward_dir):
    store = create_results_store(spark, awkward_dir)

    result = maintenance.repair_failed_calls(
        store, read_table(spark, awkward_dir, "model_calls")
    )

    repairs = {row["result_id"]: row for row in as_dicts(result.filter("repaired"))}
    assert repairs
    original_rows = stored_rows(awkward_dir, "transaction_results")
    assert_same_rows(
        store.results.read(),
        [row | repairs.get(row["result_id"], {}) for row in original_rows],
    )


def test_rematch_updates_matched_rows_and_queues_unmatched_rows(spark, awkward_dir):
    store = create_results_store(spark, awkward_dir)
    vectors = read_table(spark, awkward_dir, "transfer_vectors")

    result = maintenance.rematch_backlog(
        store, vectors, build_vector_matcher(spark, awkward_dir)
    )

    is_matched = col("outcome") == "matched"
    resolved_fields = {"detection_status": "RAG_MATCH", "escalated_to_llm": 0}
    updates = {
        row["result_id"]: row | resolved_fields
        for row in as_dicts(result.filter(is_matched))
    }
    assert updates
    original_rows = stored_rows(awkward_dir, "transaction_results")
    assert_same_rows(
        store.results.read(),
        [row | updates.get(row["result_id"], {}) for row in original_rows],
    )
    assert values(store.backlog.read(), "result_id") == values(
        result.filter(~is_matched), "result_id"
    )
