"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    desc,
    least,
    lit,
    lpad,
    unhex,
    xxhash64,
)

from txnscreen.scratch import materialize

FINGERPRINT_BYTES = 16
MAX_BROADCAST_KEYS = 500_000
_MAX_HISTOGRAM_COUNT = 1_000_000


def temp_column_name(role: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{role}_{uuid.uuid4().int}"


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of `columns`, wide enough to make accidental collisions negligible in any corpus."""
    halves = [lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2)]
    return unhex(concat(*halves))


def prepare_lookup_table(keys: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for joins with a large table, adding a broadcast hint if it has few rows.

    Above `MAX_BROADCAST_KEYS` the join shuffles. This side is then a plain scan, so Spark can split skewed keys.
    """
    lookup = materialize(keys)
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_KEYS else lookup


def keep_most_frequent(
    counts: DataFrame, limit: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep up to `limit` rows with the highest `count` per group, dropping all ties that straddle the limit.

    The cutoff comes from a histogram of the counts, so no group is sorted or collected into a single task.
    """
    counts = materialize(counts).withColumn(
        "_level", least("count", lit(_MAX_HISTOGRAM_COUNT))
    )
    descending_window = Window.partitionBy(*group_cols).orderBy(desc("_level"))
    top_bins = (
        counts.groupBy(*group_cols, "_level")
        .agg(count("*").alias("rows"))
        .withColumn("rows", F.sum("rows").over(descending_window))
        .filter(col("rows") <= limit)
    )
    return counts.join(
        prepare_lookup_table(top_bins), [*group_cols, "_level"], "left_semi"
    ).drop("_level")
