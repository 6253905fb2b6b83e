"""Sequential replay of a window of weak matches, using similarities precomputed in parallel.

Whether the candidate entry learned from a row would match a later row does not depend on what else is
learned. All such matches are therefore precomputed in parallel tiles, as a graph whose edges are packed into
bitmaps. The single sequential task only does bookkeeping: a row that no learned entry has matched consumes a
model call, and if the reply is usable, its bitmap marks the later rows that it matches.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from txnscreen.operators.encoders import Encoder
from txnscreen.operators.nearest import TOLERANCE, split_into_tiles
from txnscreen.operators.partitioning import group_by_tile, explode_buckets, hash_bucket

PAIRS_PER_TILE = 12_000_000


class ReplayResult(NamedTuple):
    """The result of replaying a window as far as the known model replies allow.

    Attributes:
        teachers: IDs of the rows whose replies become knowledge base entries, in ascending order.
        next_txn_id: The first row to call the model for in the first turn with a missing reply, or None.
        calls_left: The remaining call budget of that row's batch at the start of its turn.
    """

    teachers: list[int]
    next_txn_id: int | None = None
    calls_left: int | None = None


_REPLAY_RESULT_SCHEMA = pa.schema(
    {
        "teachers": pa.list_(pa.int64()),
        "next_txn_id": pa.int64(),
        "calls_left": pa.int64(),
    }
)


class _ReplayRow(NamedTuple):
    """The fields of a row that the sequential replay task needs."""

    txn_id: int
    part: int
    turn: int
    batch_number: int
    calls_left: int
    answered: bool
    may_teach: bool


def compute_num_partitions(num_rows: int, num_candidates: int) -> int:
    """Return the number of partitions to use for both the rows and the candidate entries of a window."""
    return max(math.ceil(math.sqrt(num_rows * num_candidates / PAIRS_PER_TILE)), 1)


def build_match_graph(
    window_df: DataFrame, encoder: Encoder, threshold: float, num_partitions: int
) -> DataFrame:
    """Find the later rows of `window_df` that match each row's `document`, if it has one.

    Returns the `txn_id` of the document's row, a partition number `part`, and the bitmap `decides`, with one
    bit per row of that partition in ascending ID order. Bitmaps with no matches are omitted.
    """

    def match_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("txn_id")
        rows, candidates = (
            tile.filter(tile[side].is_valid()) for side in ("query", "lesson")
        )
        bitmaps = _compute_match_bitmaps(
            rows, candidates, encoder, threshold - TOLERANCE
        )
        matched_indices = np.flatnonzero(bitmaps.any(axis=1))
        bitmap_array = pa.array(
            [bitmap.tobytes() for bitmap in bitmaps[matched_indices]], pa.binary()
        )
        return (
            candidates.select(["txn_id", "part"])
            .take(matched_indices)
            .append_column("decides", bitmap_array)
        )

    bucket = hash_bucket(num_partitions, "txn_id")
    all_buckets = explode_buckets(num_partitions)
    queries_df = window_df.select("txn_id", col(encoder.query_column).alias("query"))
    candidate_embedding = encoder.encode(col("document")).alias("lesson")
    candidates_df = window_df.filter("document IS NOT NULL").select(
        "txn_id", candidate_embedding
    )
    combined_df = queries_df.withColumns(
        {"part": bucket, "lesson_part": all_buckets}
    ).unionByName(
        candidates_df.withColumns({"part": all_buckets, "lesson_part": bucket}),
        allowMissingColumns=True,
    )
    tiled_df = combined_df.withColumn(
        "tile", col("part") * num_partitions + col("lesson_part")
    )
    return group_by_tile(tiled_df, num_partitions * num_partitions).applyInArrow(
        match_tile, "txn_id long, part int, decides binary"
    )


def replay_window(
    window_df: DataFrame, graph_df: DataFrame, num_partitions: int, turn_col: str
) -> ReplayResult:
    """Replay a window in order in a single task. Rows with the same `turn_col` value form one turn.

    Args:
        window_df: Rows with txn_id, batch_number, their batch's `calls_left`, `answered` and `document`.
        graph_df: The output of `build_match_graph` for those rows, with the same `num_partitions`.
    """
    derived_cols = {
        "part": hash_bucket(num_partitions, "txn_id"),
        "turn": col(turn_col),
        "may_teach": isnotnull("document"),
    }
    replay_df = window_df.withColumns(derived_cols).select(*_ReplayRow._fields)
    combined_df = replay_df.unionByName(graph_df, allowMissingColumns=True).repartition(
        1
    )
    result = combined_df.mapInArrow(
        _replay_partition, from_arrow_schema(_REPLAY_RESULT_SCHEMA)
    ).first()
    return ReplayResult(*result) if result else ReplayResult([])


def _compute_match_bitmaps(
    rows: pa.Table, candidates: pa.Table, encoder: Encoder, min_similarity: float
) -> np.ndarray:
    """Return a bitmap per candidate entry of the later rows that reach `min_similarity`. Runs in a task."""
    row_ids = rows["txn_id"].to_numpy()
    candidate_ids = candidates["txn_id"].to_numpy()
    queries = rows["query"].combine_chunks()
    embeddings = candidates["lesson"].combine_chunks()
    candidate_tiles = [
        (indices, encoder.prepare(embeddings.take(indices)))
        for indices in split_into_tiles(np.arange(len(candidates)))
    ]
    bitmaps = np.zeros((len(candidates), math.ceil(len(rows) / 8)), np.uint8)
    for row_indices in split_into_tiles(np.arange(len(rows) if candidate_tiles else 0)):
        prepared_queries = encoder.prepare(queries.take(row_indices))
        byte_slice = slice(row_indices[0] // 8, row_indices[-1] // 8 + 1)
        for candidate_indices, prepared_candidates in candidate_tiles:
            if candidate_ids[candidate_indices[0]] < row_ids[row_indices[-1]]:
                is_later = row_ids[row_indices, None] > candidate_ids[candidate_indices]
                is_match = is_later & (
                    encoder.similarities(prepared_queries, prepared_candidates)
                    >= min_similarity
                )
                bitmaps[candidate_indices, byte_slice] = np.packbits(
                    is_match, axis=0, bitorder="little"
                ).T
    return bitmaps


def _replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, edges = [], defaultdict(list)
    for batch in batches:
        for *fields, bitmap in zip(*batch.to_pydict().values()):
            row = _ReplayRow(*fields)
            if bitmap is None:
                rows.append(row)
            else:
                edges[row.txn_id].append((row.part, int.from_bytes(bitmap, "little")))
    yield pa.RecordBatch.from_pylist(
        [_replay_rows(sorted(rows), edges)._asdict()], _REPLAY_RESULT_SCHEMA
    )


def _replay_rows(
    rows: list[_ReplayRow], edges: dict[int, list[tuple[int, int]]]
) -> ReplayResult:
    learned_txn_ids, calls_left = [], {}
    matched_bitmaps = defaultdict(int)
    bit_positions = defaultdict(count)
    for (_, batch_number), turn_rows in groupby(
        rows, lambda row: (row.turn, row.batch_number)
    ):
        unmatched = [
            row
            for row in turn_rows
            if not matched_bitmaps[row.part] >> next(bit_positions[row.part]) & 1
        ]
        if not unmatched:
            continue
        requests = unmatched[
            : calls_left.setdefault(batch_number, unmatched[0].calls_left)
        ]
        if not all(row.answered for row in requests):
            return ReplayResult(
                learned_txn_ids, requests[0].txn_id, calls_left[batch_number]
            )
        calls_left[batch_number] -= len(requests)
        for txn_id in (row.txn_id for row in requests if row.may_teach):
            learned_txn_ids.append(txn_id)
            for partition_id, bitmap in edges[txn_id]:
                matched_bitmaps[partition_id] |= bitmap
    return ReplayResult(learned_txn_ids)
