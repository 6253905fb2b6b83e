"""An append-only segmented index with size-tiered compaction.

The newest entries live in in-memory segments, each broadcast once and searched without a shuffle. Once they no
longer fit in one task together, they are flushed to a sharded segment. A segment is only ever merged into one
at least 1.5 times its size, so each entry is rewritten O(log n) times.
"""

import math
from collections.abc import Iterator, Sequence
from copy import copy
from functools import reduce
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnscreen.index.shards import ShardedSegment
from txnscreen.operators.encoders import Encoder
from txnscreen.operators.nearest import TiledEntries, neighbours_type
from txnscreen.operators.partitioning import estimate_row_bytes, estimate_total_bytes
from txnscreen.scratch import ScratchSpace, materialize, share

MAX_ENTRIES_IN_TASK = 50_000
MAX_BYTES_IN_TASK = 64 * 2**20
# Smaller shards are pruned more often, while larger ones reduce shuffling when nothing can be pruned.
ENTRIES_PER_SHARD = 20_000


class _InMemorySegment(NamedTuple):
    entries: pa.Table
    broadcast: Broadcast
    space: ScratchSpace

    @property
    def size(self) -> int:
        return len(self.entries)


class EntryIndex:
    """An exact nearest-neighbour index. Results do not depend on how entries were added or partitioned.

    Args:
        entries: `embedding`, an optional `visible_after` (number or timestamp), and the payload columns
            returned for each neighbour. Payload columns must be non-null; they break ties in column order,
            ascending.
        encoder: Compares queries with embeddings.
        max_entries: The maximum number of entries that one task holds in memory.
    """

    def __init__(
        self,
        entries: DataFrame,
        encoder: Encoder,
        max_entries: int = MAX_ENTRIES_IN_TASK,
    ) -> None:
        self._spark = entries.sparkSession
        self._schema = _with_visible_after(entries).schema.toNullable()
        self._encoder = encoder
        self._max_entries = max_entries
        self._stored: list[ShardedSegment] = []
        self._held: list[_InMemorySegment] = []
        self._superseded: list[ScratchSpace] = []
        self.add(entries)

    @property
    def size(self) -> int:
        return sum(segment.size for segment in (*self._stored, *self._held))

    def add(self, entries: DataFrame) -> None:
        """Append entries matching the index schema. They are not visible to searches started earlier."""
        entries = _with_visible_after(entries).select(self._schema.names)
        if len(collected := _collect_if_small(entries, self._max_entries)):
            self.add_collected(collected)
        elif not entries.isEmpty():
            self._store(entries)

    def add_collected(self, entries: pa.Table) -> None:
        """Like `add`, for a small batch of entries already collected to the driver."""
        if not len(entries):
            return
        if "visible_after" not in entries.column_names:
            entries = entries.append_column("visible_after", pa.nulls(len(entries)))
        entries = entries.select(self._schema.names).cast(to_arrow_schema(self._schema))
        combined = _concat_entries(self._held, entries)
        if len(combined) > self._max_entries or combined.nbytes > MAX_BYTES_IN_TASK:
            self._store(self._spark.createDataFrame(entries, self._schema))
            return
        retained, to_merge = _split_for_merge(self._held, len(entries))
        merged = _concat_entries(to_merge, entries).combine_chunks()
        scratch = ScratchSpace.nested(self._spark)
        with scratch.in_use():
            self._held = [
                *retained,
                _InMemorySegment(merged, share(self._spark, merged), scratch),
            ]
        self._supersede(to_merge)

    def free_superseded(self) -> None:
        """Free the segments replaced by compaction. All searches started earlier must have finished.

        After this cleanup each entry is stored only once, however many appends the index has seen.
        """
        while self._superseded:
            self._superseded.pop().free()

    def since(self, size: int) -> Self:
        """Return a view excluding the segments that were already complete when the index had `size` entries."""
        view = copy(self)
        view._stored, view._held = [], []
        for segments, view_segments in (
            (self._stored, view._stored),
            (self._held, view._held),
        ):
            for segment in segments:
                size -= segment.size
                if size < 0:
                    view_segments.append(segment)
        return view

    def search(
        self,
        rows: DataFrame,
        query: Column,
        k: int = 1,
        as_of: Column | None = None,
        floor: Column | None = None,
    ) -> DataFrame:
        """Add `neighbours` (the top `k` visible entries by descending similarity) and `visible_entries`.

        An entry is visible if its `visible_after` is null or less than `as_of`. A row with a null `query` has no
        neighbours. Neighbours below a row's similarity threshold `floor` may be omitted, so more shards are pruned.
        """
        as_of = (
            lit(None).cast(self._schema["visible_after"].dataType)
            if as_of is None
            else as_of
        )
        in_memory_result = self._search_held(query, as_of, k)
        if not self._stored:
            return rows.withColumn("_found", in_memory_result).select(
                *rows.columns, "_found.*"
            )

        floor = lit(floor).cast("double")
        probe = struct(query.alias("query"), as_of.alias("as_of"), floor.alias("floor"))
        temp_columns = {
            "_row": monotonically_increasing_id(),
            "_probe": probe,
            "_found": in_memory_result,
        }
        rows_with_id = materialize(rows.withColumns(temp_columns))
        probes = rows_with_id.select(col("_row").alias("row"), "_probe.*", "_found.*")
        for segment in self._stored:
            probes = segment.improve(probes, k)
        results = probes.select(
            col("row").alias("_row"), "neighbours", "visible_entries"
        )
        return (
            rows_with_id.select(*rows.columns, "_row")
            .join(results, "_row")
            .drop("_row")
        )

    def _search_held(self, query: Column, as_of: Column, k: int) -> Column:
        result_schema = (
            StructType()
            .add("neighbours", neighbours_type(self._schema))
            .add("visible_entries", "long")
        )
        if not self._held:
            return struct(array(), lit(0)).cast(result_schema)
        broadcasts = [segment.broadcast for segment in self._held]
        encoder = self._encoder

        def nearest_entries(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            entries = TiledEntries(
                pa.concat_tables(broadcast.value for broadcast in broadcasts), encoder
            )
            for queries, timestamps in batches:
                fields = entries.nearest(queries, timestamps, k), entries.count_visible(
                    timestamps
                )
                yield pa.StructArray.from_arrays(
                    fields, ["neighbours", "visible_entries"]
                )

        # Marked non-deterministic only so that Spark does not re-evaluate the UDF for a filter on its result.
        return arrow_udf(nearest_entries, result_schema).asNondeterministic()(
            query, as_of
        )

    def _store(self, entries: DataFrame) -> None:
        """Flush `entries` and the in-memory segments to a sharded segment, merging in any due for compaction."""
        if self._held:
            entries = self._spark.createDataFrame(
                _concat_entries(self._held), self._schema
            ).union(entries)
        retained, to_merge = _split_for_merge(self._stored, entries.count())
        merged = reduce(
            DataFrame.unionByName, [segment.entries for segment in to_merge], entries
        )
        size, size_in_bytes = merged.agg(
            F.count("*"), estimate_total_bytes(merged)
        ).first()
        task_capacity = MAX_BYTES_IN_TASK * size / size_in_bytes
        num_shards = math.ceil(
            size / min(ENTRIES_PER_SHARD, self._max_entries, task_capacity)
        )
        self._stored = [
            *retained,
            ShardedSegment(
                merged, self._encoder, size, num_shards, math.ceil(task_capacity)
            ),
        ]
        self._supersede([*to_merge, *self._held])
        self._held = []

    def _supersede(self, segments: Sequence[ShardedSegment | _InMemorySegment]) -> None:
        """Mark segments as superseded and unpersist their broadcasts, which earlier searches can still refetch."""
        for segment in segments:
            self._superseded.append(segment.space)
            for broadcast in segment.space.broadcasts:
                broadcast.unpersist()


def _with_visible_after(entries: DataFrame) -> DataFrame:
    if "visible_after" in entries.columns:
        return entries
    return entries.withColumn("visible_after", lit(None).cast("bigint"))


def _concat_entries(
    segments: Sequence[_InMemorySegment], *extra_tables: pa.Table
) -> pa.Table:
    return pa.concat_tables([*(segment.entries for segment in segments), *extra_tables])


def _split_for_merge(segments: list, new_size: int) -> tuple[list, list]:
    """Split segments into those to retain (each over twice the size of the next) and those to merge into a new one."""
    split_index = len(segments)
    while split_index and segments[split_index - 1].size <= 2 * new_size:
        split_index -= 1
        new_size += segments[split_index].size
    return segments[:split_index], segments[split_index:]


def _collect_if_small(entries: DataFrame, max_entries: int) -> pa.Table:
    """Collect all entries if they fit in one task, otherwise none. The size check runs on an executor first."""
    partition_window = Window.partitionBy(spark_partition_id())
    count = F.count("*").over(partition_window)
    size_in_bytes = F.sum("_bytes").over(partition_window)
    fits_in_task = (count <= max_entries) & (size_in_bytes <= MAX_BYTES_IN_TASK)
    head = entries.withColumn("_bytes", estimate_row_bytes(entries)).limit(
        max_entries + 1
    )
    return (
        head.withColumn("_fits", fits_in_task)
        .filter("_fits")
        .select(entries.columns)
        .toArrow()
    )
