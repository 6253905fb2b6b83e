"""Shared helpers for streaming jobs: reading a folder as a stream and starting checkpointed queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnscreen.filesystem import HadoopFolder
from txnscreen.scratch import scratch_scope
from txnscreen.sources.parquet_table import ParquetTable
from txnscreen.sources.store import Store
from txnscreen.sources.tables import SCHEMAS

MicroBatchHandler = Callable[[DataFrame, int], None]

ARRIVALS_PER_COMPACTION = 100
# Queries started with this config use the RocksDB state store with changelog checkpointing.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With fallocate enabled, each open state store (one per partition and operator) preallocates megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_arrival: int | None = None
) -> DataFrame:
    """Read the Parquet files in `folder` as a stream, using the declared schema of `table`."""
    HadoopFolder(spark, folder).create()
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_arrival:
        reader = reader.option("maxFilesPerTrigger", files_per_arrival)
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: MicroBatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch's new or updated rows and its batch ID.

    With a trigger `interval` such as "1 minute", the query runs indefinitely. Otherwise it processes
    the available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def compact_when_due(batch_id: int, *tables: ParquetTable) -> None:
    """Compact `tables` every `ARRIVALS_PER_COMPACTION` micro-batches so that small writes do not slow reads."""
    if (batch_id + 1) % ARRIVALS_PER_COMPACTION == 0:
        for table in tables:
            table.compact()


def make_upsert_handler(table: ParquetTable) -> MicroBatchHandler:
    """Return a micro-batch handler that upserts aggregates into `table` and periodically compacts it.

    Aggregations emit updated totals rather than increments, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df)
        compact_when_due(batch_id, table)

    return upsert_batch
