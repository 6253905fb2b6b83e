"""Partitioning and join helpers that balance work across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from txnscreen.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_IDS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_TASKS = 200_000
_BYTES_PER_HASHED_ROW = 64


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few splits so that expensive per-row work uses every core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size from its byte length as a string."""
    return octet_length(struct(*rows.columns).cast("string"))


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that sums `estimate_row_bytes` over all `rows`."""
    return nvl(F.sum(estimate_row_bytes(rows)), lit(0))


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for joins with a large table, with a broadcast hint if the measured size allows it.

    Otherwise the join shuffles, and since this side is then a plain scan, Spark can split skewed keys.
    """
    lookup_df, row_count, size_bytes = materialize_with_metrics(
        rows, count("*"), estimate_total_bytes(rows)
    )
    return (
        broadcast(lookup_df)
        if size_bytes + row_count * _BYTES_PER_HASHED_ROW <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def semi_join(
    rows: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose join keys occur in `keys_df`, tolerating key skew on either side.

    The distinct keys are materialized first. Spark then broadcasts them if their measured size allows it,
    and otherwise splits skewed keys in `rows`, which it cannot do when joining directly to an aggregation.
    """
    return rows.join(
        materialize(keys_df.select(*join_keys).distinct()), list(join_keys), "left_semi"
    )


def prefilter_by_txn_id(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Before grouping by txn_id, drop `rows` whose ID is not in `keys_df`, where that needs no shuffle.

    The ID range filter is pushed down to the scan. If there are too many IDs to broadcast, all rows in that
    range are kept: partial aggregation shrinks a skewed ID before the shuffle, which a join would not.
    """
    ids_df = keys_df.select("txn_id")
    id_count, min_id, max_id = ids_df.agg(
        count("*"), F.min("txn_id"), F.max("txn_id")
    ).first()
    rows = rows.filter(col("txn_id").between(min_id, max_id))
    return (
        rows.join(broadcast(ids_df), "txn_id", "left_semi")
        if id_count <= MAX_BROADCAST_IDS
        else rows
    )


def hash_bucket(parts: Column | int, *keys: str) -> Column:
    """Assign each row a bucket from 0 to `parts - 1` by hashing `keys`."""
    return pmod(xxhash64(*keys), lit(parts)).cast("int")


def explode_buckets(parts: Column | int) -> Column:
    """Replicate each row into every bucket from 0 to `parts - 1`."""
    return explode(sequence(lit(0), (lit(parts) - 1).cast("int")))


def group_by_tile(rows: DataFrame, num_tiles: int) -> GroupedData:
    """Group `rows` by `tile`, an index below `num_tiles`, with one task per tile up to `MAX_TASKS`.

    A tile's cost depends on its pair count rather than its size in bytes, so tiles must not collide by hash
    or be coalesced for being small. The columns are re-aliased so that a table can be cogrouped with itself.
    """
    aliased_df = rows.withColumn("tile", col("tile").cast("int")).toDF(*rows.columns)
    return aliased_df.repartitionById(min(num_tiles, MAX_TASKS), "tile").groupBy("tile")
