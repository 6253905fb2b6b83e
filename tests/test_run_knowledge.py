"""Tests for the index that a run reuses across micro-batches. The model replies are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.support.faults import killed_at
from tests.support.rows import (
    make_arrow_table,
    make_model_call,
    frame,
    reply,
    transfer,
    typology,
    values,
)
from txnscreen.filesystem import HadoopFolder
from txnscreen.operators.matching import Matcher
from txnscreen.operators.models import RecordedModel
from txnscreen.plans import run_knowledge
from txnscreen.plans.knowledge import load_catalogue
from txnscreen.plans.screening import ScreeningRun
from txnscreen.scratch import ScratchSpace, materialize, scratch_scope
from txnscreen.streaming import intake, runtime
from txnscreen.streaming.runtime import read_table_stream


@pytest.fixture
def run(spark, store):
    """Create a run with one entry that matches no transfer and valid model replies for transfers 1 to 3."""
    load_catalogue(store, frame(spark, "typologies", [typology()]))
    calls = [make_model_call(txn_id, txn_id, reply()) for txn_id in (1, 2, 3)]
    return ScreeningRun(store, RecordedModel(frame(spark, "model_calls", calls)))


@pytest.fixture
def indexed(monkeypatch):
    """Record an (operation, entry count) pair each time a run builds or extends its index."""
    operations = []

    class CountingMatcher(Matcher):
        def __init__(self, entries, encoder):
            operations.append(("built", entries.count()))
            super().__init__(entries, encoder)

        def add(self, entries):
            operations.append(("added", entries.count()))
            super().add(entries)

    monkeypatch.setattr(run_knowledge, "Matcher", CountingMatcher)
    return operations


def screen(run, *txn_ids):
    run.screen(
        frame(run.store.spark, "transfers", map(transfer, txn_ids)), keep_index=True
    )


def statuses(run) -> list[str]:
    return [
        status for _, status in values(run.decisions(), "txn_id", "detection_status")
    ]


@pytest.mark.parametrize(("compacts_every", "folders"), [(100, 3), (1, 1)])
def test_stream_indexes_each_entry_once(
    spark, tmp_path, monkeypatch, run, indexed, compacts_every, folders
):
    monkeypatch.setattr(runtime, "ARRIVALS_PER_COMPACTION", compacts_every)
    stream_df = read_table_stream(spark, str(tmp_path / "inbox"), "transfers")
    for txn_id in (1, 2, 3):
        pq.write_table(
            make_arrow_table("transfers", [transfer(txn_id)]),
            tmp_path / "inbox" / f"{txn_id}.parquet",
        )
        intake.start_learning(stream_df, run).awaitTermination()
    assert indexed == [("built", 1), ("added", 1), ("added", 0)]
    assert statuses(run) == ["LLM_ANALYZED", "RAG_MATCH", "RAG_MATCH"]
    assert (
        len({path.rpartition("/")[0] for path in run.decisions().inputFiles()})
        == folders
    )


def test_entry_removed_between_micro_batches_no_longer_matches(spark, run, indexed):
    screen(run, 1)
    screen(run, 2)
    load_catalogue(run.store, frame(spark, "typologies", [typology()]))
    screen(run, 3)
    assert indexed == [("built", 1), ("added", 1), ("built", 1)]
    assert statuses(run) == ["LLM_ANALYZED", "RAG_MATCH", "LLM_ANALYZED"]


def test_retried_micro_batch_ignores_entries_learned_by_failed_attempt(run, indexed):
    with killed_at("transaction_results"):
        screen(run, 1, 2)
    screen(run, 1, 2)
    assert indexed == [("built", 1)]
    assert statuses(run) == ["LLM_ANALYZED", "RAG_MATCH"]
    assert run.store.knowledge_base.read().count() == 2


def test_scratch_space_outlives_enclosing_scope(spark):
    scratch_space = ScratchSpace(spark)
    with scratch_scope(spark), scratch_space.in_use():
        materialized_df = materialize(spark.range(3))
    assert values(materialized_df, "id") == [0, 1, 2]
    scratch_space.free()
    assert not HadoopFolder(spark, scratch_space.folder.path).exists()
