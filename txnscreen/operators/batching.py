"""Row numbering and batch assignment for transfers in input order."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from txnscreen.operators.id_ranges import (
    IdRange,
    lookup_by_range,
    select_ranges,
    get_full_range,
    with_range_index,
)
from txnscreen.settings import BATCH_SIZE

ROWS_PER_RANGE = 2_000_000
MIN_ROWS_PER_RANGE = 5_000
MAX_RANGES = 100_000

# Ranges are computed this many times smaller than the target task size, then coalesced into balanced ranges.
_RANGE_SPLIT_FACTOR = 2


class Batches:
    """A contiguous sequence of batches over a table with a unique `txn_id`.

    Histograms of the id column locate the first and last id of these batches and split that interval into
    balanced ranges. Each range is then numbered by its own task from a known offset. Rows outside these
    ranges are never shuffled, and requesting a subset of batches reads only the ranges that contain them.

    Args:
        rows: The input table. `numbered` reads it again, so it must not change in the meantime.
        batch_size: Number of rows per batch.
        rows_before: Number of preceding rows; numbering continues from this offset.
        first_batch: First batch to include.
        last_batch: Last batch to include, or None for no upper bound.
        id_ranges: Precomputed ranges covering all ids in the table, if available.

    Attributes:
        numbers: Numbers of the selected batches that contain rows.
        per_wave: Number of batches needed to give every shuffle partition a full range.
    """

    def __init__(
        self,
        rows: DataFrame,
        batch_size: int = BATCH_SIZE,
        rows_before: int = 0,
        first_batch: int = 1,
        last_batch: int | None = None,
        id_ranges: Sequence[IdRange] | None = None,
    ) -> None:
        self._rows = rows
        self._batch_size = batch_size
        id_ranges = get_full_range(rows) if id_ranges is None else id_ranges
        row_indices = range(sum(id_range.rows for id_range in id_ranges))
        if last_batch is not None:
            row_indices = row_indices[: max(last_batch * batch_size - rows_before, 0)]
        row_indices = row_indices[
            max((first_batch - 1) * batch_size - rows_before, 0) :
        ]

        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        max_rows = max(ROWS_PER_RANGE, len(row_indices) / MAX_RANGES)
        # Avoid creating tiny ranges just to fill the partitions, unless cores would otherwise be idle.
        min_rows = min(
            MIN_ROWS_PER_RANGE,
            len(row_indices) / rows.sparkSession.sparkContext.defaultParallelism,
        )
        rows_per_task = min(
            max(len(row_indices) / num_partitions, min_rows, 1), max_rows
        )
        skipped_rows, ranges = select_ranges(
            rows, id_ranges, row_indices, math.ceil(rows_per_task / _RANGE_SPLIT_FACTOR)
        )
        self._ranges = _coalesce_ranges(ranges, rows_per_task)
        self._offsets = [
            *accumulate(
                (id_range.rows for id_range in self._ranges),
                initial=rows_before + skipped_rows,
            )
        ]

        first, last = (
            (rows_before + index) // batch_size + 1
            for index in (row_indices.start, row_indices.stop - 1)
        )
        self.numbers = range(first, last + 1 if row_indices else first)
        self.per_wave = math.ceil(num_partitions * max_rows / batch_size)

    def numbered(self, batch_numbers: range | None = None) -> DataFrame:
        """Return the rows of the given batches (all by default) with 1-based `row_no` and `batch_number`."""
        batches = self.numbers if batch_numbers is None else batch_numbers
        skipped_rows = (batches.start - 1) * self._batch_size
        last_row = (batches.stop - 1) * self._batch_size
        range_offsets = zip(self._ranges, self._offsets)
        offsets = {
            id_range: offset
            for id_range, offset in range_offsets
            if skipped_rows - id_range.rows < offset < last_row
        }
        if not offsets:
            null_bigint = lit(None).cast("bigint")
            return self._rows.limit(0).withColumns(
                {"row_no": null_bigint, "batch_number": null_bigint}
            )

        ranges = list(offsets)
        offset = lookup_by_range([*offsets.values()])
        rows = self._rows.filter(
            col("txn_id").between(ranges[0].first_id, ranges[-1].last_id)
        )
        return (
            with_range_index(rows, ranges)
            .repartitionById(len(ranges), "_range")
            .withColumn(
                "row_no",
                offset
                + expr("row_number() OVER (PARTITION BY _range ORDER BY txn_id)"),
            )
            .filter(col("row_no").between(skipped_rows + 1, last_row))
            .withColumn(
                "batch_number", expr(f"(row_no - 1) div {self._batch_size:d} + 1")
            )
            .drop("_range")
        )


def assign_batches(rows: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add `row_no` and `batch_number` to all rows, assigned in ascending `txn_id` order."""
    return Batches(rows, batch_size).numbered()


def _coalesce_ranges(ranges: Sequence[IdRange], rows_per_task: float) -> list[IdRange]:
    """Merge adjacent ranges whose midpoints fall in the same bucket of `rows_per_task` rows."""
    merged = {}
    for id_range, end_offset in zip(
        ranges, accumulate(id_range.rows for id_range in ranges)
    ):
        task_index = (end_offset - id_range.rows / 2) // rows_per_task
        first_id, _, row_count = merged.get(task_index, id_range._replace(rows=0))
        merged[task_index] = IdRange(
            first_id, id_range.last_id, row_count + id_range.rows
        )
    return list(merged.values())
