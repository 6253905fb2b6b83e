"""Streaming jobs match their batch equivalents, even after a crash in the second micro-batch."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import by_hand
from tests.support.awkward import HEADERS
from tests.support.duck import query_duckdb_rows
from tests.support.faults import killed_at
from tests.support.rows import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    make_model_call,
    reply,
    stored_rows,
    transfer,
    values,
)
from txnscreen.plans.screening import ScreeningRun
from txnscreen.queries.screening import DECISION_VIEW_COLUMNS
from txnscreen.queries.workspace import (
    build_catalogue_matcher,
    create_catalogue_store,
    load_recorded_model,
)
from txnscreen.settings import DEFAULT_SETTINGS, LearningMode, ScreeningSettings
from txnscreen.streaming import intake, monitors, runtime
from txnscreen.streaming.runtime import read_table_stream


class LandingFolder:
    """A streaming source directory that receives the given rows one Parquet file at a time."""

    def __init__(self, spark, parent_dir, table_name, rows):
        self._folder = parent_dir / table_name
        self._table = table_name
        chunk_size = -(-len(rows) // 3)
        self._waiting = [
            rows[start : start + chunk_size]
            for start in range(0, len(rows), chunk_size)
        ]
        self.stream = read_table_stream(spark, str(self._folder), table_name)

    def land(self):
        pq.write_table(
            make_arrow_table(self._table, self._waiting.pop(0)),
            self._folder / f"{len(self._waiting)}.parquet",
        )


def run_stream_with_crash(start_query, crash_table, *sources):
    for batch_index in range(3):
        for source in sources:
            source.land()
        if batch_index == 1:
            with killed_at(crash_table):
                start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.fixture(autouse=True)
def compaction_in_the_second_arrival(monkeypatch):
    monkeypatch.setattr(runtime, "ARRIVALS_PER_COMPACTION", 2)


@pytest.fixture
def inbox(spark, tmp_path, awkward_dir):
    return lambda table, rows=None: LandingFolder(
        spark, tmp_path, table, rows or stored_rows(awkward_dir, table)
    )


def test_ingest_reads_each_file_once_using_its_own_header(store, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    file_contents = [
        f"{HEADERS[0]}\n,1,A,2,B,,Euro,1,Euro,Wire,0\nbroken",
        "Amount Paid,Memo\n2,x\n2,x\nmuch,x",
        "Memo,Amount Paid\nx,3",
    ]

    class CsvSource:
        def land(self):
            (input_dir / f"{len(file_contents)}.csv").write_text(file_contents.pop(0))

    run_stream_with_crash(
        lambda: intake.start_ingest(store, str(input_dir)), "transfers", CsvSource()
    )

    amounts = [
        amount for _, amount in values(store.transfers.read(), "txn_id", "amount_paid")
    ]
    assert amounts == [1.0, 2.0, 2.0, 3.0]
    assert store.transfers.read().select("txn_id").distinct().count() == 4
    assert values(store.quarantine.read(), "reason") == ["bad_amount", "bad_fields"]


def test_ingest_without_input_files_produces_empty_table(store, tmp_path):
    intake.start_ingest(store, str(tmp_path / "files")).awaitTermination()
    assert store.transfers.read().isEmpty()


def test_screening_decides_each_transfer_once_and_queues_escalations(
    spark, store, inbox, awkward_dir
):
    transfers = inbox("transfers")
    matcher = build_catalogue_matcher(spark, awkward_dir)

    run_stream_with_crash(
        lambda: intake.start_screening(transfers.stream, store, matcher),
        "model_queue",
        transfers,
    )

    expected = query_duckdb_rows("first_decisions", awkward_dir)
    assert_same_rows(
        intake.first_decisions(store).read().select(*expected[0]),
        expected,
        rounded=("similarity",),
    )
    escalated_ids = {row["txn_id"] for row in expected if row["escalated_to_llm"]}
    expected_queue = [
        row
        for row in query_duckdb_rows("transfer_text", awkward_dir)
        if row["txn_id"] in escalated_ids
    ]
    assert_same_rows(
        intake.model_queue(store).read().drop("similarity"), expected_queue
    )


def test_learning_preserves_entries_and_partial_batches_across_micro_batches(
    spark, inbox, awkward_dir
):
    rows = sorted(stored_rows(awkward_dir, "transfers"), key=lambda row: row["txn_id"])
    store = create_catalogue_store(spark, awkward_dir)
    model = load_recorded_model(spark, awkward_dir)
    transfers = inbox("transfers", rows)
    settings = ScreeningSettings(threshold=0.9, call_limit=15, batch_size=110)

    def start_query():
        run = ScreeningRun(store, model, settings=settings, run_id=1)
        return intake.start_learning(transfers.stream, run)

    run_stream_with_crash(start_query, "batch_runs", transfers)

    entries = by_hand.build_catalogue_entries(stored_rows(awkward_dir, "typologies"))
    expected = by_hand.WordScreening(
        entries, stored_rows(awkward_dir, "model_calls"), settings
    ).run(rows)
    assert_same_rows(
        store.results.read().select(*DECISION_VIEW_COLUMNS),
        expected.decisions,
        rounded=("similarity",),
    )
    assert_same_rows(store.batch_log.read().select(*expected.log[0]), expected.log)
    assert_same_rows(
        store.knowledge_base.read().select("entry_id", "learned_from"), expected.entries
    )


def test_learning_skips_duplicates_and_rejects_out_of_order_transfers(
    spark, inbox, awkward_dir
):
    settings = replace(DEFAULT_SETTINGS, learning=LearningMode.OFF)
    run = ScreeningRun(
        create_catalogue_store(spark, awkward_dir),
        load_recorded_model(spark, awkward_dir),
        settings=settings,
    )
    transfers = inbox("transfers", [transfer(5), transfer(5), transfer(4)])
    for _ in range(2):
        transfers.land()
        intake.start_learning(transfers.stream, run).awaitTermination()

    transfers.land()
    with pytest.raises(StreamingQueryException, match="already decided"):
        intake.start_learning(transfers.stream, run).awaitTermination()
    assert values(run.decisions(), "txn_id") == [5]


def test_hourly_alerts_aggregate_late_rows_by_event_time(store, inbox, awkward_dir):
    transfers = inbox("transfers")
    run_stream_with_crash(
        lambda: monitors.start_hourly_alerts(transfers.stream, store),
        "hourly_alerts",
        transfers,
    )
    assert_same_rows(
        monitors.hourly_alerts(store).read(),
        query_duckdb_rows("hourly_alerts", awkward_dir),
    )


def test_verdicts_are_independent_of_stream_arrival_order(store, inbox, awkward_dir):
    transfers = inbox("transfers")
    calls = inbox("model_calls")
    run_stream_with_crash(
        lambda: monitors.start_verdicts(transfers.stream, calls.stream, store),
        "verdicts",
        transfers,
        calls,
    )
    assert_same_rows(
        monitors.verdicts(store).read(),
        query_duckdb_rows("latest_verdicts", awkward_dir),
    )
    assert any(Path(store.root, "streams/verdicts/state").rglob("*.changelog"))


def test_verdicts_read_each_row_once_and_do_not_preallocate_disk_space(
    spark, store, inbox
):
    # Synthetic calls that cover a duplicate log record, a failure, and two calls with no matching transfer.
    successful_call = make_model_call(1, 1, reply())
    call_log = [
        successful_call,
        make_model_call(2, None, reply()),
        successful_call,
        make_model_call(3, 1, None),
        make_model_call(4, 2, None),
        make_model_call(5, 9, reply()),
    ]
    calls = inbox("model_calls", call_log)
    transfers = inbox(
        "transfers", [transfer(1), transfer(2, from_bank=None), transfer(3)]
    )
    rows_read = 0

    for _ in range(3):
        transfers.land()
        calls.land()
        query = monitors.start_verdicts(transfers.stream, calls.stream, store)
        query.awaitTermination()
        rows_read += sum(progress.numInputRows for progress in query.recentProgress)

    actual = values(
        monitors.verdicts(store).read(), "txn_id", "from_bank", "call_count", "call_id"
    )
    assert actual == [(1, "1", 2, 1), (2, None, 1, 4)]
    assert rows_read == len(call_log) + 3
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    manifest_stats = [
        path.stat() for path in local_dir.glob("StateStoreId*/workingDir*/MANIFEST-*")
    ]
    assert manifest_stats
    assert max(stat.st_blocks * 512 - stat.st_size for stat in manifest_stats) < 2**20


def test_structuring_alerts_match_batch_result(store, inbox, awkward_dir):
    transfers = inbox("transfers")
    run_stream_with_crash(
        lambda: monitors.start_structuring(transfers.stream, store),
        "structuring_alerts",
        transfers,
    )
    assert_same_rows(
        monitors.structuring_alerts(store).read(),
        query_duckdb_rows("structuring_bursts", awkward_dir),
    )


def test_late_payment_merges_two_bursts_and_retracts_their_alerts(
    store, inbox, monkeypatch
):
    monkeypatch.setattr(monitors, "FIRST_MARGIN_PERIODS", 1)
    hour_offsets = [0, 1, 2, 50, 51, 52, 26, -24, 200]
    transfers = inbox(
        "transfers",
        [
            transfer(txn_id, receiver=f"2/R{txn_id}", amount=9500.0, hours=hours)
            for txn_id, hours in enumerate(hour_offsets)
        ],
    )
    alerts = []
    for _ in range(3):
        transfers.land()
        monitors.start_structuring(transfers.stream, store).awaitTermination()
        alerts.append(
            values(
                monitors.structuring_alerts(store).read(), "first_ts", "transfer_count"
            )
        )
    assert alerts == [
        [(timestamp_at(0), 3)],
        [(timestamp_at(0), 3), (timestamp_at(50), 3)],
        [(timestamp_at(-24), 8)],
    ]
