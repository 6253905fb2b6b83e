"""Tests for learning, call limits and restarts in a screening run. The model replies are synthetic."""

from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import by_hand
from tests.support.faults import killed_at
from tests.support.rows import (
    assert_same_rows,
    make_model_call,
    frame,
    reply,
    stored_rows,
    transfer,
    typology,
    values,
)
from txnscreen.operators import partitioning
from txnscreen.operators.encoders import WordCountEncoder
from txnscreen.operators.models import LiveModel, RecordedModel, CachedModel
from txnscreen.operators.sentence_encoder import SentenceEncoder
from txnscreen.plans.knowledge import load_catalogue
from txnscreen.plans.screening import ScreeningRun, get_next_batch_number
from txnscreen.queries.screening import DECISION_VIEW_COLUMNS
from txnscreen.queries.workspace import create_catalogue_store, load_recorded_model
from txnscreen.reports.performance import reconcile
from txnscreen.settings import LearningMode, ScreeningSettings
from txnscreen.sources.catalogue import standard_catalogue

STRICT_SETTINGS = ScreeningSettings(threshold=0.8, call_limit=12, batch_size=50)


def run_screening(store, transfers, replies, **settings) -> ScreeningRun:
    """Return a completed run, seeding a missing knowledge base with one entry that matches no transfer."""
    spark = store.spark
    if not store.knowledge_base.exists():
        load_catalogue(store, frame(spark, "typologies", [typology()]))
    calls = [make_model_call(txn_id, txn_id, text) for txn_id, text in replies.items()]
    model = RecordedModel(frame(spark, "model_calls", calls))
    run = ScreeningRun(store, model, settings=ScreeningSettings(**settings))
    run.screen(frame(spark, "transfers", transfers))
    return run


def assert_matches_reference(run, data_dir, settings):
    reference = by_hand.WordScreening(
        by_hand.build_catalogue_entries(stored_rows(data_dir, "typologies")),
        stored_rows(data_dir, "model_calls"),
        settings,
    )
    expected = reference.run(stored_rows(data_dir, "transfers"))
    assert_same_rows(
        run.decisions().select(*DECISION_VIEW_COLUMNS, "learned"),
        expected.decisions,
        rounded=("similarity",),
    )
    assert_same_rows(run.log().select(*expected.log[0]), expected.log)
    assert_same_rows(
        run.store.knowledge_base.read().select("entry_id", "document", "learned_from"),
        expected.entries,
    )


@pytest.mark.parametrize(
    ("text", "size", "unknown"),
    [(reply(), 9, 0), (reply("UNKNOWN"), 8, 1), (None, 8, 0)],
)
def test_learns_only_valid_replies_and_excludes_failures_from_unknown_count(
    spark, store, text, size, unknown
):
    load_catalogue(store, standard_catalogue(spark))
    run = run_screening(store, [transfer(1)], {1: text}, threshold=0.9)
    assert store.knowledge_base.read().count() == size
    assert values(run.log(), "knowledge_base_size", "llm_escalated", "llm_unknown") == [
        (size, 1, unknown)
    ]


@pytest.mark.parametrize(
    ("learning", "statuses"),
    [
        (
            LearningMode.PER_TRANSFER,
            ["LLM_ANALYZED", "RAG_MATCH", "RAG_MATCH", "RAG_MATCH"],
        ),
        (
            LearningMode.PER_BATCH,
            ["LLM_ANALYZED", "LLM_ANALYZED", "LLM_ESCALATION", "RAG_MATCH"],
        ),
        (
            LearningMode.OFF,
            ["LLM_ANALYZED", "LLM_ANALYZED", "LLM_ESCALATION", "LLM_ANALYZED"],
        ),
    ],
)
def test_learning_mode_controls_when_learned_entries_apply(store, learning, statuses):
    txn_ids = range(1, 5)
    run = run_screening(
        store,
        map(transfer, txn_ids),
        dict.fromkeys(txn_ids, reply()),
        learning=learning,
        batch_size=3,
        call_limit=2,
    )
    assert values(run.decisions(), "txn_id", "detection_status") == list(
        zip(txn_ids, statuses)
    )


def test_run_can_start_from_empty_knowledge_base(spark, store):
    load_catalogue(store, frame(spark, "typologies", []))
    run = run_screening(store, [transfer(1), transfer(2)], {1: reply()})
    first, second = run.decisions().orderBy("txn_id").collect()
    assert (first.similarity, first.detection_status) == (None, "LLM_ANALYZED")
    assert (second.entry_id, second.typology) == ("llm_discovered_001", "Stack")


@pytest.mark.parametrize(
    "settings",
    [
        replace(STRICT_SETTINGS, learning_window=60),
        replace(STRICT_SETTINGS, learning_window=60, learning=LearningMode.PER_BATCH),
        replace(STRICT_SETTINGS, batches_per_commit=6),
    ],
    ids=["short-windows", "short-windows-per-batch", "several-commits"],
)
def test_results_are_independent_of_window_size_and_commit_interval(
    spark, awkward_dir, settings
):
    run = ScreeningRun(
        create_catalogue_store(spark, awkward_dir),
        load_recorded_model(spark, awkward_dir),
        settings=settings,
    )
    run.screen(frame(spark, "transfers", stored_rows(awkward_dir, "transfers")))
    assert_matches_reference(run, awkward_dir, settings)


@pytest.mark.parametrize(
    "table", ["model_replies", "knowledge_base", "transaction_results", "batch_runs"]
)
def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, table
):
    store = create_catalogue_store(spark, awkward_dir)
    model = load_recorded_model(spark, awkward_dir)
    transfers_df = frame(spark, "transfers", stored_rows(awkward_dir, "transfers"))
    with killed_at(table, writes_before=1):
        ScreeningRun(
            store, model, settings=replace(STRICT_SETTINGS, batches_per_commit=3)
        ).screen(transfers_df)
    committed_df = store.results.read()

    for _ in range(2):
        run = ScreeningRun.resume(store, model, settings=STRICT_SETTINGS)
        run.screen(transfers_df)

    assert_matches_reference(run, awkward_dir, STRICT_SETTINGS)
    assert committed_df.exceptAll(store.results.read()).isEmpty()
    llm_called_df = run.decisions().filter(col("llm_reasoning").isNotNull())
    assert values(store.replies.read(), "txn_id") == values(llm_called_df, "txn_id")
    result_ids = [
        result_id for _, result_id in values(run.decisions(), "txn_id", "result_id")
    ]
    assert result_ids == sorted(set(result_ids))


def test_subsequent_run_appends_results_and_reconciles_with_batch_log(store):
    transfers = [transfer(1), transfer(2, receiver="1/A"), transfer(3)]
    for _ in range(2):
        run_screening(store, transfers, {1: reply()}, batch_size=2)

    log_df = store.batch_log.read()
    assert values(log_df, "log_id", "run_id", "batch_number", "llm_escalated") == [
        (1, 1, 1, 1),
        (2, 1, 2, 0),
        (3, 2, 1, 0),
        (4, 2, 2, 0),
    ]
    assert values(store.results.read(), "result_id") == [1, 2, 3, 4, 5, 6]
    assert reconcile(log_df, store.results.read()).isEmpty()
    assert get_next_batch_number(store) == 3


def test_resumed_run_rejects_changed_settings(spark, store):
    run_screening(store, [transfer(1)], {}, batch_size=2, learning=LearningMode.OFF)
    resumed_run = ScreeningRun.resume(
        store, RecordedModel(frame(spark, "model_calls", []))
    )
    with pytest.raises(ValueError, match="batch_size=2"):
        resumed_run.screen(frame(spark, "transfers", [transfer(2)]))


@pytest.mark.parametrize("most_ids", [0, 10])
def test_recorded_model_returns_earliest_reply_regardless_of_broadcast_limit(
    spark, monkeypatch, most_ids
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_IDS", most_ids)
    calls = [
        make_model_call(5, 1, "late"),
        make_model_call(3, 1, "early"),
        make_model_call(3, 1, "early"),
        make_model_call(4, 9, "not asked"),
    ]
    requests_df = frame(spark, "transfers", [transfer(1), transfer(2)])
    replies_df = RecordedModel(frame(spark, "model_calls", calls)).ask(requests_df)
    assert values(replies_df, "txn_id", "reply") == [(1, "early"), (2, None)]


def test_cached_model_returns_replies_only_for_requested_non_null_ids(spark, store):
    recorded_model = RecordedModel(
        frame(
            spark,
            "model_calls",
            [make_model_call(1, 1, "one"), make_model_call(2, 3, "three")],
        )
    )
    model = CachedModel(recorded_model, store.replies, run_id=1)

    def get_replies(*txn_ids):
        return values(
            model.ask(frame(spark, "transfers", map(transfer, txn_ids))),
            "txn_id",
            "reply",
        )

    assert get_replies() == []
    assert get_replies(1, 1, None, 2) == [(1, "one"), (1, "one"), (2, None)]
    assert get_replies(2, 3) == [(2, None), (3, "three")]


def test_run_without_learning_keeps_duplicates_and_empty_transfers_but_drops_null_ids(
    store,
):
    transfers = [
        transfer(1),
        transfer(1),
        transfer(None),
        transfer(2, receiver="1/A"),
        {"txn_id": 3},
    ]
    run = run_screening(
        store, transfers, {1: reply()}, learning=LearningMode.OFF, call_limit=1
    )
    assert values(run.decisions(), "result_id", "txn_id", "detection_status") == [
        (1, 1, "LLM_ANALYZED"),
        (2, 1, "LLM_ANALYZED"),
        (3, 2, "CLEAN"),
        (4, 3, "CLEAN"),
    ]
    assert values(run.log(), "total_transactions", "llm_escalated") == [(4, 2)]


def test_rule_matched_transfers_are_not_embedded(spark, store):
    class SelfTransferRejectingEncoder(WordCountEncoder):
        def prepare(self, values):
            if isinstance(values, pa.StringArray) and any(
                "identical" in text for text in values.to_pylist()
            ):
                raise ValueError("a self-transfer was embedded")
            return super().prepare(values)

    load_catalogue(store, standard_catalogue(spark))
    run = ScreeningRun(
        store,
        RecordedModel(frame(spark, "model_calls", [])),
        SelfTransferRejectingEncoder(),
    )
    run.screen(frame(spark, "transfers", [transfer(1, receiver="1/A"), transfer(2)]))
    assert values(
        run.decisions().filter("entry_id IS NULL"), "txn_id", "detection_status"
    ) == [(1, "CLEAN")]


def test_sentence_encoder_is_supported_and_encoder_mismatch_is_rejected(
    spark, store, sentence_model_dir
):
    encoder = SentenceEncoder(sentence_model_dir)
    model = RecordedModel(frame(spark, "model_calls", [make_model_call(1, 1, reply())]))
    transfers_df = frame(
        spark,
        "transfers",
        [transfer(txn_id, payment_format="7 " * 50) for txn_id in (1, 2)],
    )
    load_catalogue(store, frame(spark, "typologies", [typology()]), encoder)
    with pytest.raises(ValueError, match="embedded by"):
        ScreeningRun(store, model).screen(transfers_df)

    ScreeningRun(store, model, encoder).screen(transfers_df)

    statuses = values(store.results.read(), "txn_id", "detection_status")
    assert statuses == [(1, "LLM_ANALYZED"), (2, "RAG_MATCH")]


@pytest.mark.parametrize(
    ("learning", "asked"),
    [(LearningMode.PER_TRANSFER, "abd"), (LearningMode.PER_BATCH, "aabd")],
)
def test_live_model_is_called_once_per_transfer_unmatched_after_learning(
    spark, store, tmp_path, learning, asked
):
    call_log_path = tmp_path / "asked"

    def provider(prompt):
        payment_format = prompt.split("Payment format: ")[1][0]
        with call_log_path.open("a") as file:
            file.write(payment_format)
        if payment_format == "b":
            raise TimeoutError("no answer")
        return "TYPOLOGY: Stack\nREASONING: So."

    typologies_df = frame(spark, "typologies", [typology()])
    transfers_df = frame(
        spark,
        "transfers",
        [
            transfer(txn_id, payment_format=f"{token} " * 30)
            for txn_id, token in enumerate("aabad")
        ],
    )
    load_catalogue(store, typologies_df)
    model = LiveModel(provider, typologies_df, requests_per_minute=60_000)
    settings = ScreeningSettings(batch_size=3, learning=learning)
    with killed_at("transaction_results"):
        ScreeningRun(store, model, settings=settings).screen(transfers_df)
    ScreeningRun.resume(store, model, settings=settings).screen(transfers_df)

    assert "".join(sorted(call_log_path.read_text())) == asked
    assert values(store.results.read(), "txn_id", "llm_reasoning")[2:] == [
        (2, "LLM call failed: no answer"),
        (3, None),
        (4, "So."),
    ]


@pytest.mark.parametrize(
    "settings", [{"batch_size": 0}, {"call_limit": -1}, {"learning_window": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        ScreeningSettings(**settings)
