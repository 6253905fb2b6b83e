"""Derive new knowledge base entries from the model's answers during a run.

Learning is inherently sequential: whether a transfer is escalated depends on the entries learned from
earlier transfers. But entries are append-only, so a matched transfer stays matched, and the sequential
work can be limited to tracking state within a bounded window:

1. Build a graph, in parallel, of which of the earliest weak matches would resolve which others. Replay it
   in order to find the learned entries, and append them to an index.
2. Match the next span of weak matches against that index in parallel, and drop the ones now resolved,
   along with those that can no longer affect the entries learned from their batch.
3. Process the remaining rows in the same way, widening the next span as fewer rows stay unresolved.

A weak match is therefore processed only when its span is reached, and each window covers more input as the
knowledge base improves.
"""

import logging
from functools import reduce
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    greatest,
    lit,
    struct,
    when,
)

from txnscreen.functions.replies import answer_columns, is_usable
from txnscreen.index.segments import EntryIndex
from txnscreen.operators.encoders import Encoder
from txnscreen.operators.entries import build_learned_document, build_learned_entries
from txnscreen.operators.escalation import to_requests
from txnscreen.operators.match_graph import (
    ReplayResult,
    replay_window,
    build_match_graph,
    compute_num_partitions,
)
from txnscreen.operators.matching import meets_threshold
from txnscreen.operators.models import Model, CachedModel
from txnscreen.scratch import materialize, materialize_with_metrics, scratch_scope
from txnscreen.settings import LearningMode, ScreeningSettings

logger = logging.getLogger(__name__)

# A learned entry is visible to transfers with a greater value in this column than its source transfer.
ORDER_COLUMN_BY_MODE = {
    LearningMode.PER_TRANSFER: "txn_id",
    LearningMode.PER_BATCH: "batch_number",
}

_ANSWER_COLUMNS = ("answered", "typology", "risk_level", "document")
# The first few entries usually resolve most later rows, so start with a small window.
_INITIAL_WINDOW_SIZE = 2_000
_MAX_SPAN_GROWTH = 32


class _PendingRows(NamedTuple):
    """Materialized rows that are still weak against all entries so far, with their batch range and count."""

    rows: DataFrame
    first_batch: int
    last_batch: int
    size: int
    lessons: int | None = None

    @classmethod
    def measured(cls, df: DataFrame) -> Self:
        return cls(df, *df.agg(*_batch_range_aggregates()).first())

    @classmethod
    def stored(cls, df: DataFrame) -> Self:
        """Materialize the rows that can affect learning, and count known candidate entries as `lessons`."""
        return cls(
            *materialize_with_metrics(
                _filter_learning_relevant(df),
                *_batch_range_aggregates(),
                count("document"),
            )
        )


class Learner:
    """Determines which answers become entries for a given model, encoder and settings."""

    def __init__(
        self, model: Model, encoder: Encoder, settings: ScreeningSettings
    ) -> None:
        self._model = model
        self._encoder = encoder
        self._settings = settings
        self._learned: list[DataFrame] = []
        self._index: EntryIndex | None = None
        self._last_number = 0

    def learn(self, weak: DataFrame, last_learned_no: int) -> DataFrame | None:
        """Return any entries learned from materialized weak matches, numbered after `last_learned_no`."""
        self._learned, self._index, self._last_number = [], None, last_learned_no
        columns = (
            "txn_id",
            "batch_number",
            "calls_left",
            "transaction_text",
            self._encoder.query_column,
        )
        candidates = weak.select(
            *dict.fromkeys(columns), struct("match.similarity").alias("match")
        )
        self._go_through(_PendingRows.measured(candidates.filter("calls_left > 0")))
        return reduce(DataFrame.union, self._learned) if self._learned else None

    def _go_through(self, pending: _PendingRows) -> None:
        window_size = self._settings.learning_window
        span_size = (
            window_size if self._learned else min(window_size, _INITIAL_WINDOW_SIZE)
        )
        if pending.size <= 2 * window_size or pending.first_batch == pending.last_batch:
            self._settle(pending)
            return

        entries_seen = self._index.size if self._index else 0
        start = pending.first_batch
        batches_per_row = (pending.last_batch - start + 1) / pending.size
        while start <= pending.last_batch:
            stop = start + max(1, int(span_size * batches_per_row))
            span = pending.rows.filter(col("batch_number").between(start, stop - 1))
            unresolved = self._thin_out(span, entries_seen)
            had_no_entries = not self._learned
            self._go_through(unresolved)
            if had_no_entries and self._learned:
                span_size = window_size * _MAX_SPAN_GROWTH
            else:
                span_size *= min(
                    window_size / max(unresolved.size, 1), _MAX_SPAN_GROWTH
                )
            start = stop

    def _thin_out(self, span: DataFrame, entries_seen: int) -> _PendingRows:
        """Return the rows that are still weak against the entries learned after the first `entries_seen`."""
        if self._index and self._index.size > entries_seen:
            span = self._still_weak(span, self._index.since(entries_seen))
        elif "answered" in span.columns:
            return _PendingRows(
                span, *span.agg(*_batch_range_aggregates(), count("document")).first()
            )
        return _PendingRows.stored(self._with_known_answers(span))

    def _still_weak(self, candidates: DataFrame, index: EntryIndex) -> DataFrame:
        current_score = col("match.similarity")
        search_results = index.search(
            candidates, col(self._encoder.query_column), floor=current_score
        )
        best_score = greatest(current_score, get("neighbours", 0)["similarity"]).alias(
            "similarity"
        )
        rescored = search_results.withColumn("match", struct(best_score)).select(
            candidates.columns
        )
        return rescored.filter(~meets_threshold(self._settings.threshold))

    def _with_known_answers(self, candidates: DataFrame) -> DataFrame:
        """Join the answers available without a model call, unless they are already present."""
        if "answered" in candidates.columns:
            return candidates
        candidates = materialize(candidates)
        return _with_answers(candidates, self._model.known_replies(candidates))

    def _settle(self, pending: _PendingRows) -> None:
        """Learn entries from one window: a single batch, or at most twice `learning_window` rows."""
        if pending.size and pending.lessons is None:
            pending = _PendingRows.stored(self._with_known_answers(pending.rows))
        if not pending.size:
            return
        window = pending.rows
        num_partitions = compute_num_partitions(pending.size, pending.lessons)
        graph = build_match_graph(
            window, self._encoder, self._settings.threshold, num_partitions
        )
        replay = replay_window(
            window, graph, num_partitions, ORDER_COLUMN_BY_MODE[self._settings.learning]
        )
        source_rows = self._numbered(window, replay.teachers)
        if replay.next_txn_id is not None:
            with scratch_scope(window.sparkSession):
                replay = self._ask_in_turn(window, source_rows, replay)
            source_rows = self._numbered(window.drop(*_ANSWER_COLUMNS), replay.teachers)
            source_rows = self._with_known_answers(source_rows)
        if replay.teachers:
            self._append(
                materialize(
                    build_learned_entries(self._embedded(source_rows), self._encoder)
                )
            )
            self._last_number += len(replay.teachers)
        logger.info(
            "Entry %d is learned by batch %d", self._last_number, pending.last_batch
        )

    def _numbered(self, window: DataFrame, txn_ids: list[int]) -> DataFrame:
        """Select the window rows with the given ids and assign the next entry numbers as `learned_no`."""
        numbers = range(self._last_number + 1, self._last_number + 1 + len(txn_ids))
        lookup = pa.table(
            [pa.array(ids, pa.int64()) for ids in (txn_ids, numbers)],
            ["txn_id", "learned_no"],
        )
        return window.join(
            broadcast(window.sparkSession.createDataFrame(lookup)), "txn_id"
        )

    def _embedded(self, source_rows: DataFrame) -> DataFrame:
        return source_rows.withColumn(
            "embedding", self._encoder.encode(col("document"))
        )

    def _append(self, entries: DataFrame) -> None:
        self._learned.append(entries)
        embeddings = entries.select("learned_no", "embedding")
        if self._index:
            self._index.add(embeddings)
        else:
            self._index = EntryIndex(embeddings, self._encoder)

    def _ask_in_turn(
        self, window: DataFrame, source_rows: DataFrame, replay: ReplayResult
    ) -> ReplayResult:
        """Resume a replay that stopped at an unknown answer, calling the model sequentially.

        The remaining rows are matched in parallel against the entries learned so far in this window. Each
        step collects only the next rows to the driver, capped at the per-batch call limit.
        """
        order_by = ORDER_COLUMN_BY_MODE[self._settings.learning]
        call_limit = self._settings.call_limit
        index = EntryIndex(
            self._embedded(source_rows).select("txn_id", "embedding"), self._encoder
        )
        txn_ids = [*replay.teachers]
        batch = None
        calls_left = replay.calls_left
        remaining = window.filter(col("txn_id") >= replay.next_txn_id)
        while len(
            weak := self._still_weak(remaining, index)
            .orderBy("txn_id")
            .limit(call_limit)
            .toArrow()
        ):
            (first,) = weak.slice(0, 1).to_pylist()
            if batch not in (None, first["batch_number"]):
                calls_left = first["calls_left"]
            calls = weak.filter(pc.field(order_by) == first[order_by]).slice(
                0, calls_left
            )
            learned = self._ask(
                window.sparkSession.createDataFrame(calls, window.schema.toNullable()),
                calls,
            )
            index.add_collected(learned)
            txn_ids += sorted(learned["txn_id"].to_pylist())
            batch = first["batch_number"]
            calls_left = calls_left - len(calls)
            remaining = window.filter(
                col(order_by) > first[order_by]
                if calls_left
                else col("batch_number") > batch
            )
        return ReplayResult(txn_ids)

    def _ask(self, candidates: DataFrame, collected: pa.Table) -> pa.Table:
        """Return txn_id and embedding for entries learned in one step. The few rows fit in one partition."""
        if unanswered_ids := collected.filter(~pc.field("answered"))[
            "txn_id"
        ].to_pylist():
            if not isinstance(self._model, CachedModel):
                raise ValueError(
                    "The model forgets its replies; wrap it in StoredReplies to learn from it"
                )
            unanswered = (
                candidates.filter("NOT answered").drop(*_ANSWER_COLUMNS).coalesce(1)
            )
            requests = to_requests(unanswered.withColumn("llm_called", lit(True)))
            replies = self._model.ask_unknown(requests, unanswered_ids)
            answered = _with_answers(
                unanswered, replies.coalesce(1).hint("shuffle_hash")
            )
            candidates = candidates.filter("answered").unionByName(answered)
        return (
            self._embedded(candidates.dropna(subset="document"))
            .select("txn_id", "embedding")
            .toArrow()
        )


def _batch_range_aggregates() -> tuple[Column, ...]:
    return F.min("batch_number"), F.max("batch_number"), count("*")


def _with_answers(candidates: DataFrame, replies: DataFrame) -> DataFrame:
    """Add `answered`, and the typology, risk_level and `document` of the entry a usable answer would yield."""
    answers = replies.withColumns(answer_columns()).select(
        "txn_id",
        lit(True).alias("answered"),
        "typology",
        "risk_level",
        when(is_usable(), col("llm_reasoning")).alias("llm_reasoning"),
    )
    joined = candidates.join(answers, "txn_id", "left").fillna({"answered": False})
    return joined.withColumn("document", build_learned_document()).drop("llm_reasoning")


def _filter_learning_relevant(df: DataFrame) -> DataFrame:
    """Keep weak matches that may yield an entry, and earlier ones in their batch, which consume its calls."""
    is_candidate = ~col("answered") | col("document").isNotNull()
    last_candidate_id = F.max(when(is_candidate, col("txn_id"))).over(
        Window.partitionBy("batch_number")
    )
    return (
        df.withColumn("_last", last_candidate_id)
        .filter(col("txn_id") <= col("_last"))
        .drop("_last")
    )
