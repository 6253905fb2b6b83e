"""Streaming jobs for incoming transfers: raw file ingestion, screening, and screening with learning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from txnscreen.filesystem import HadoopFolder
from txnscreen.functions.decisions import is_escalated
from txnscreen.functions.descriptions import transaction_text
from txnscreen.operators.matching import (
    Matcher,
    decision_before_model,
    describe_undecided,
)
from txnscreen.operators.partitioning import ensure_min_partitions
from txnscreen.plans.screening import ScreeningRun
from txnscreen.scratch import materialize
from txnscreen.settings import MATCH_THRESHOLD
from txnscreen.sources.feed import Feed, FeedFormat, Relabel, load_files
from txnscreen.sources.parquet_table import ParquetTable
from txnscreen.sources.store import Store
from txnscreen.streaming.runtime import compact_when_due, start

# Lines without IDs are numbered from a fixed range per micro-batch, so a replay assigns the same IDs.
_IDS_PER_MICRO_BATCH = 10**12


def start_ingest(
    store: Store,
    input_dir: str,
    feed_format: FeedFormat = FeedFormat.CSV,
    interval: str | None = None,
    relabel: Relabel | None = None,
) -> StreamingQuery:
    """Ingest transfers from `input_dir` and quarantine invalid lines. Files must be complete when they appear."""

    def ingest_batch(scan_df: DataFrame, batch_id: int) -> None:
        transfers, rejects = _parse_micro_batch(scan_df, batch_id, relabel)
        store.quarantine.append(rejects, tag=f"arrival-{batch_id}")
        store.transfers.append(transfers, tag=f"arrival-{batch_id}")

    return start(
        _read_feed_stream(store.spark, input_dir, feed_format),
        store,
        "ingest",
        ingest_batch,
        interval,
    )


def first_decisions(store: Store) -> ParquetTable:
    """Return the table of transfers with their initial decision, based on the rules or the nearest entry."""
    return store.table("first_decisions")


def model_queue(store: Store) -> ParquetTable:
    """Return the table of model requests queued for low-similarity matches."""
    return store.table("model_queue")


def start_screening(
    transfers: DataFrame,
    store: Store,
    matcher: Matcher,
    threshold: float = MATCH_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Screen transfers, arriving in any order, against static entries and queue low-similarity matches."""
    decision_columns = decision_before_model(threshold)

    def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched = matcher.match(describe_undecided(ensure_min_partitions(batch_df)))
        decisions = materialize(
            matched.withColumns(decision_columns).select(
                *batch_df.columns, *decision_columns
            )
        )
        requests = decisions.filter(is_escalated()).select(
            "txn_id", transaction_text().alias("transaction_text"), "similarity"
        )
        first_decisions(store).append(decisions, tag=f"arrival-{batch_id}")
        model_queue(store).append(requests, tag=f"arrival-{batch_id}")

    return start(transfers, store, "screening", screen_batch, interval)


def start_learning(
    transfers: DataFrame, run: ScreeningRun, interval: str | None = None
) -> StreamingQuery:
    """Stream transfers into a single self-learning run. They must arrive in txn_id order.

    A micro-batch may end partway through a screening batch; the next one continues that batch with its remaining
    model call budget. The knowledge base is indexed once at startup, and later micro-batches extend the index.
    """

    def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
        _screen_micro_batch(run, materialize(batch_df), batch_id)

    return start(transfers, run.store, f"learning-{run.name}", screen_batch, interval)


def start_feed_learning(
    run: ScreeningRun,
    input_dir: str,
    feed_format: FeedFormat = FeedFormat.CSV,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the main job as a stream: parse, screen and learn from each raw file that arrives in `input_dir`.

    Lines with preassigned IDs must arrive in ID order.
    """

    def screen_batch(scan_df: DataFrame, batch_id: int) -> None:
        transfers, rejects = _parse_micro_batch(scan_df, batch_id)
        run.quarantine(rejects, batch_id)
        _screen_micro_batch(run, transfers, batch_id)

    feed_stream = _read_feed_stream(run.store.spark, input_dir, feed_format)
    return start(
        feed_stream, run.store, f"feed-learning-{run.name}", screen_batch, interval
    )


def _read_feed_stream(
    spark: SparkSession, input_dir: str, feed_format: FeedFormat
) -> DataFrame:
    HadoopFolder(spark, input_dir).create()
    return load_files(spark.readStream, input_dir, feed_format)


def _parse_micro_batch(
    scan_df: DataFrame, batch_id: int, relabel: Relabel | None = None
) -> tuple[DataFrame, DataFrame]:
    return Feed.of_scan(
        scan_df, ids_after=batch_id * _IDS_PER_MICRO_BATCH
    ).transfers_and_rejects(relabel)


def _screen_micro_batch(run: ScreeningRun, batch_df: DataFrame, batch_id: int) -> None:
    _reject_late_transfers(batch_df, run)
    run.screen(batch_df, keep_index=True)
    store = run.store
    compact_when_due(
        batch_id, store.results, store.batch_log, store.knowledge_base, store.replies
    )


def _reject_late_transfers(batch_df: DataFrame, run: ScreeningRun) -> None:
    """Raise if an undecided transfer is at or below the run's txn_id high-water mark, as the run would skip it."""
    last_txn_id = run.last_txn_id()
    skipped_df = batch_df.filter(col("txn_id") <= last_txn_id)
    if (
        not skipped_df.isEmpty()
        and not skipped_df.join(run.decisions(), "txn_id", "left_anti").isEmpty()
    ):
        raise ValueError(
            f"New transfers arrived with ids below {last_txn_id}, which is already decided"
        )
