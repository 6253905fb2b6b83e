"""Locate the n-th transfer by id using histograms instead of a global sort.

Each pass buckets the ids in a set of ranges, and each bucket becomes a new range from its minimum to its
maximum id. Tasks aggregate locally, so only the counts are shuffled. Ranges that are still too coarse are
split again, with predicate pushdown limiting the scan to those ranges. Regardless of the id distribution,
each pass narrows a range by at least a few bits, and two or three passes are typical.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, get, lit, split, when

BUCKETS_PER_PASS = 4096

_MAX_PUSHDOWN_RANGES = 16


class IdRange(NamedTuple):
    first_id: int
    last_id: int
    rows: int


def get_full_range(rows: DataFrame) -> list[IdRange]:
    """Return a single range covering every `txn_id`, or an empty list if there are no rows."""
    full_range = IdRange(*rows.agg(*_range_aggregates()).first())
    return [full_range] if full_range.rows else []


def ranges_after(
    rows: DataFrame, ranges: Sequence[IdRange], txn_id: int
) -> list[IdRange]:
    """Trim `ranges` to the ids above `txn_id`. Only a range that straddles it is recomputed from `rows`."""
    remaining = [r for r in ranges if r.last_id > txn_id]
    if remaining and remaining[0].first_id <= txn_id:
        remaining[:1] = get_full_range(
            rows.filter(col("txn_id").between(txn_id + 1, remaining[0].last_id))
        )
    return remaining


def select_ranges(
    rows: DataFrame, ranges: Sequence[IdRange], target: range, max_rows: int
) -> tuple[int, list[IdRange]]:
    """Return the row offset of `target`, and ranges of at most `max_rows` rows that cover exactly its rows.

    Args:
        rows: A table with a unique `txn_id`. If duplicates do occur, they stay in the same range.
        ranges: Ascending ranges that cover all of its ids, at any granularity.
        target: Zero-based row positions in id order.
    """
    skipped, ranges = 0, ranges if target else []
    while True:
        offsets = accumulate((r.rows for r in ranges), initial=skipped)
        overlapping = {
            r: pos
            for r, pos in zip(ranges, offsets)
            if target.start - r.rows < pos < target.stop
        }
        skipped = min(overlapping.values(), default=target.start)
        coarse_ranges = [
            r
            for r, pos in overlapping.items()
            if r.first_id < r.last_id
            and (r.rows > max_rows or pos < target.start or pos + r.rows > target.stop)
        ]
        if not coarse_ranges:
            return skipped, list(overlapping)
        ranges = sorted(
            [
                *(overlapping.keys() - coarse_ranges),
                *_split_ranges(rows, coarse_ranges, max_rows),
            ]
        )


def with_range_index(rows: DataFrame, ranges: Sequence[IdRange]) -> DataFrame:
    """Add `_range`, the index of the last range that starts at or below txn_id, using binary search."""
    starts = _long_array([r.first_id for r in ranges])
    range_index = col("_range")
    rows = rows.withColumn("_range", lit(0))
    for bit in reversed(range(len(ranges).bit_length())):
        candidate = range_index + 2**bit
        rows = rows.withColumn(
            "_range",
            when(get(starts, candidate) <= col("txn_id"), candidate).otherwise(
                range_index
            ),
        )
    return rows


def lookup_by_range(values: Sequence[int]) -> Column:
    """Return the element of `values` at each row's `_range` index."""
    return get(_long_array(values), col("_range"))


def _split_ranges(
    rows: DataFrame, ranges: Sequence[IdRange], max_rows: int
) -> list[IdRange]:
    """Split `ranges` in one histogram pass. Bucketing by high bits avoids overflow for any 64-bit id span."""

    def get_shift(id_range: IdRange) -> int:
        num_buckets = max(
            BUCKETS_PER_PASS // len(ranges), 4 * id_range.rows // max_rows, 4
        )
        return ((id_range.last_id - id_range.first_id) // num_buckets).bit_length()

    txn_id = col("txn_id")
    bounds = [IdRange(ranges[0].first_id, ranges[-1].last_id, 0)]
    predicates = [
        txn_id.between(*r[:2])
        for r in (ranges if len(ranges) <= _MAX_PUSHDOWN_RANGES else bounds)
    ]
    bucket = call_function(
        "shiftright", txn_id, lookup_by_range([*map(get_shift, ranges)]).cast("int")
    )
    is_in_range = txn_id <= lookup_by_range([r.last_id for r in ranges])
    histogram = (
        with_range_index(rows.select("txn_id").filter(reduce(or_, predicates)), ranges)
        .groupBy("_range", when(is_in_range, bucket).alias("bucket"))
        .agg(*_range_aggregates())
    )
    bucket_stats = histogram.toArrow().drop_null().select(IdRange._fields)
    return [*map(IdRange, *bucket_stats.to_pydict().values())]


def _range_aggregates() -> list[Column]:
    return [
        F.min("txn_id").alias("first_id"),
        F.max("txn_id").alias("last_id"),
        count("*").alias("rows"),
    ]


def _long_array(values: Sequence[int]) -> Column:
    """Build an array literal of any length, passing all its values to the JVM in one call."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
