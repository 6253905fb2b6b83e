"""Persisted directory that maps batch numbers to transfer id ranges.

Batch b starts at row offset (b - 1) * batch_size. The directory stores each id range with its row offset, so
it works for any batch size. Screening one batch of a large input then reads only the ranges that overlap
that batch, without recounting the preceding transfers.
"""

import logging
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnscreen.operators.id_ranges import IdRange, select_ranges, get_full_range
from txnscreen.sources.store import Store

logger = logging.getLogger(__name__)

# Each range is capped at this fraction of the transfers or `MIN_ROWS_PER_RANGE` rows, whichever is larger.
MAX_SHARE_PER_RANGE = 1 / 1000
MIN_ROWS_PER_RANGE = 1000


def batch_directory(store: Store, transfers: DataFrame, version: str) -> list[IdRange]:
    """Return the id ranges of `transfers`, computing and storing them if none are stored for `version`.

    Args:
        version: An identifier that changes whenever the content of `transfers` changes.
    """
    if store.batch_directory.exists():
        stored_ranges = (
            store.batch_directory.read()
            .filter(col("version") == version)
            .select(*IdRange._fields)
        )
        if ranges := sorted(map(IdRange._make, stored_ranges.collect())):
            return ranges

    logger.info("Measuring the ids of %s", version)
    full_range = get_full_range(transfers)
    total_rows = sum(id_range.rows for id_range in full_range)
    max_rows_per_range = max(int(total_rows * MAX_SHARE_PER_RANGE), MIN_ROWS_PER_RANGE)
    _, ranges = select_ranges(
        transfers, full_range, range(total_rows), max_rows_per_range
    )
    if ranges:
        with_offsets = zip(
            ranges, accumulate((id_range.rows for id_range in ranges), initial=0)
        )
        rows = [
            {"version": version, "rows_before": offset, **id_range._asdict()}
            for id_range, offset in with_offsets
        ]
        store.batch_directory.replace(
            store.spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
        )
    return ranges
