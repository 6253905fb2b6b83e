"""Jobs that ingest a folder of raw transfer files."""

from pyspark.sql import DataFrame

from txnscreen.operators.batching import assign_batches
from txnscreen.plans.screening import ScreeningRun
from txnscreen.scratch import scratch_scope
from txnscreen.settings import BATCH_SIZE
from txnscreen.sources.feed import FeedFormat, Relabel, read_feed
from txnscreen.sources.store import Store


def ingest_folder(
    store: Store,
    input_dir: str,
    feed_format: FeedFormat = FeedFormat.CSV,
    batch_size: int = BATCH_SIZE,
    relabel: Relabel | None = None,
) -> DataFrame:
    """Overwrite the transfers and quarantine tables from `input_dir`, and return the typed transfers.

    Batches are numbered across files. A missing folder yields no rows.
    """
    with scratch_scope(store.spark):
        transfers, rejects = read_feed(
            store.spark, input_dir, feed_format
        ).transfers_and_rejects(relabel)
        store.quarantine.replace(rejects)
        store.transfers.replace(assign_batches(transfers, batch_size).drop("row_no"))
    return store.transfers.read()


def screen_folder(
    run: ScreeningRun,
    input_dir: str,
    feed_format: FeedFormat = FeedFormat.CSV,
    first_batch: int = 1,
    last_batch: int | None = None,
    relabel: Relabel | None = None,
) -> DataFrame:
    """Run the main job: read the files, quarantine invalid records, screen the rest, and return the run summary."""
    with scratch_scope(run.store.spark):
        transfers, rejects = read_feed(
            run.store.spark, input_dir, feed_format
        ).transfers_and_rejects(relabel)
        run.quarantine(rejects)
        run.screen(transfers, first_batch, last_batch)
    return run.write_summary()
