"""Screen transfers in batches and persist the decisions, batch log and learned entries."""

import logging
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    lit,
    localtimestamp,
    max_by,
    struct,
    when,
)

from txnscreen.operators.batching import Batches
from txnscreen.operators.cascade import Cascade
from txnscreen.operators.counters import (
    BATCH_COUNTERS,
    compute_batch_counters,
    compute_run_totals,
)
from txnscreen.operators.encoders import WORD_COUNT_ENCODER, Encoder
from txnscreen.operators.entries import last_learned_number
from txnscreen.operators.id_ranges import ranges_after
from txnscreen.operators.matching import Matcher, describe_undecided
from txnscreen.operators.models import Model, CachedModel
from txnscreen.plans.directory import batch_directory
from txnscreen.plans.knowledge import validate_encoder
from txnscreen.plans.run_knowledge import KnowledgeIndexCache
from txnscreen.scratch import scratch_scope
from txnscreen.session import UNSORTED_WRITE_CONFIG, configured
from txnscreen.settings import DEFAULT_SETTINGS, ScreeningSettings
from txnscreen.sources.store import Store

logger = logging.getLogger(__name__)

# Default commit size in waves, where one wave is enough batches to saturate the cluster.
WAVES_PER_COMMIT = 4


@dataclass(frozen=True)
class _LastBatch:
    """The latest batch log row of a run, used as its checkpoint. The batch may be partial."""

    batch_number: int = 1
    log_id: int | None = None
    total_transactions: int = 0
    llm_escalated: int = 0
    last_txn_id: int | None = None
    settings: str | None = None


class ScreeningRun:
    """A resumable screening pass over an input, using a store's knowledge base.

    Writes happen in this order: replies, learned entries, decisions, batch log. The log therefore acts as
    the commit record. Uncommitted rows in the other tables are recomputed deterministically from the cached
    replies, and only missing rows are written, so a run can be safely interrupted at any point.

    Args:
        store: Holds the knowledge base. The results and log tables are created if missing.
        model: Classifies transfers that fall below the match threshold.
        encoder: The encoder that the knowledge base was embedded with.
        settings: Threshold, call limit, batch size and learning mode.
        run_id: The 1-based id of the run to resume. Defaults to a new run.
    """

    def __init__(
        self,
        store: Store,
        model: Model,
        encoder: Encoder = WORD_COUNT_ENCODER,
        settings: ScreeningSettings = DEFAULT_SETTINGS,
        run_id: int | None = None,
    ) -> None:
        store.prepare()
        self.store = store
        self.run_id = run_id or get_latest_run_id(store) + 1
        self._encoder = encoder
        self._settings = settings
        self._cascade = Cascade(
            CachedModel(model, store.replies, self.run_id), encoder, settings
        )
        self._knowledge = KnowledgeIndexCache(store, encoder, self.run_id)

    @classmethod
    def resume(
        cls,
        store: Store,
        model: Model,
        encoder: Encoder = WORD_COUNT_ENCODER,
        settings: ScreeningSettings = DEFAULT_SETTINGS,
    ) -> Self:
        """Return the store's latest run, which must be resumed with the same input and settings."""
        return cls(store, model, encoder, settings, get_latest_run_id(store))

    def screen(
        self,
        transfers: DataFrame,
        first_batch: int = 1,
        last_batch: int | None = None,
        version: str | None = None,
        keep_index: bool = False,
    ) -> None:
        """Screen the `transfers` that follow this run's last committed transfer.

        The input may include committed transfers, as after a restart, or only new ones, as in a streaming
        micro-batch. Batches before `first_batch` and after `last_batch` are skipped.

        If `version` is given, it must change whenever the input does, and the store persists a batch directory
        for it. Later calls with that version, from any run, then read only the batches they need.

        With `keep_index`, the knowledge base index stays cached, so the next call adds only newly learned
        entries. It is released by a call without that option, or when the application ends.
        """
        checkpoint = self._last_batch()
        if checkpoint.settings not in (None, self._settings.describe()):
            raise ValueError(
                f"Run {self.run_id} must be continued as it was begun, with {checkpoint.settings}"
            )
        ranges = batch_directory(self.store, transfers, version) if version else None
        if ranges and checkpoint.last_txn_id is not None:
            ranges = ranges_after(transfers, ranges, checkpoint.last_txn_id)
        batch_size = self._settings.batch_size
        row_offset = (
            checkpoint.batch_number - 1
        ) * batch_size + checkpoint.total_transactions
        pending = transfers.filter(_after_watermark("txn_id", checkpoint.last_txn_id))
        try:
            with scratch_scope(self.store.spark):
                batches = Batches(
                    pending, batch_size, row_offset, first_batch, last_batch, ranges
                )
                self._commit_in_steps(batches, checkpoint)
        finally:
            if not keep_index:
                self._knowledge.release()

    @property
    def name(self) -> str:
        """A run name that is unique within the store, even when run ids are reused after a reset."""
        return f"run-{self.store.reset_count()}-{self.run_id}"

    def quarantine(self, rejects: DataFrame, micro_batch_id: int = 0) -> None:
        """Idempotently store the rejected records from this run's input, or from one of its micro-batches."""
        self.store.quarantine.add_columns("run_id bigint")
        self.store.quarantine.append(
            self._with_run_id(rejects), tag=f"{self.name}-{micro_batch_id}"
        )

    def last_txn_id(self) -> int | None:
        """Return the id of this run's last committed transfer."""
        return self._last_batch().last_txn_id

    def decisions(self) -> DataFrame:
        """Return this run's rows from the results table."""
        return self.store.results.read_run(self.run_id)

    def log(self) -> DataFrame:
        """Return this run's rows from the batch log."""
        return self.store.batch_log.read().filter(self._is_own())

    def write_summary(self) -> DataFrame:
        """Upsert the totals of this run's decisions and return the stored summary."""
        self.store.summaries.upsert(
            self._with_run_id(compute_run_totals(self.decisions()))
        )
        return self.store.summaries.read().filter(self._is_own()).drop("run_id")

    def _last_batch(self) -> _LastBatch:
        log_struct = struct(*(field.name for field in fields(_LastBatch)))
        (latest_row,) = _collect_aggregates(
            self.log(), max_by(log_struct, "batch_number")
        )
        return _LastBatch() if latest_row is None else _LastBatch(*latest_row)

    def _commit_in_steps(self, batches: Batches, checkpoint: _LastBatch) -> None:
        """Process and commit batches in chunks, indexing the knowledge base once and updating it incrementally."""
        batches_per_commit = (
            self._settings.batches_per_commit or WAVES_PER_COMMIT * batches.per_wave
        )
        for offset in range(0, len(batches.numbers), batches_per_commit):
            batch_numbers = batches.numbers[offset : offset + batches_per_commit]
            checkpoint = self._last_batch() if offset else checkpoint
            numbering = self._numbering_after(checkpoint)
            matcher = self._knowledge.matcher_after(checkpoint.last_txn_id)

            with scratch_scope(self.store.spark):
                log_id, result_id = _get_max_values(
                    self.store.batch_log.read(), "log_id", "last_result_id"
                )
                decisions = self._decide_and_learn(
                    batches.numbered(batch_numbers), matcher, checkpoint, *numbering
                )
                self._store_decisions(decisions, batch_numbers, result_id)
                self._store_log(batch_numbers, checkpoint, log_id)
            logger.info(
                "Run %d has stored batch %d of %d",
                self.run_id,
                batch_numbers[-1],
                batches.numbers[-1],
            )

    def _numbering_after(self, checkpoint: _LastBatch) -> tuple[int, int | None]:
        """Return the highest entry number as of `checkpoint`, and the last txn_id with an uncommitted entry."""
        is_uncommitted = self._knowledge.learned_after(checkpoint.last_txn_id)
        last_learned_no, watermark, encoders = (
            self.store.entries_ever_held()
            .agg(
                last_learned_number(among=~is_uncommitted),
                F.max(when(is_uncommitted, F.col("learned_from"))),
                collect_set("encoder"),
            )
            .first()
        )
        validate_encoder(encoders, self._encoder)
        return last_learned_no, watermark

    def _decide_and_learn(
        self,
        batch_df: DataFrame,
        matcher: Matcher,
        checkpoint: _LastBatch,
        last_learned_no: int,
        watermark: int | None,
    ) -> DataFrame:
        """Run the cascade against the knowledge base as of `checkpoint`, and store newly learned entries."""
        calls_used = when(
            F.col("batch_number") == checkpoint.batch_number, checkpoint.llm_escalated
        ).otherwise(0)
        screening = self._cascade.decide(
            describe_undecided(batch_df), matcher, last_learned_no, calls_used
        )
        if screening.learned is not None:
            new_entries = screening.learned.filter(
                _after_watermark("learned_from", watermark)
            )
            self._knowledge.append(self._with_run_id(new_entries))
        return screening.decisions

    def _store_decisions(
        self, decisions: DataFrame, batch_numbers: range, logged_result_id: int
    ) -> None:
        """Append decisions that are not stored yet, scanning only files with uncommitted rows to identify them."""
        results = self.store.results.read()
        is_uncommitted = self._is_own() & (F.col("batch_number") >= batch_numbers.start)
        recent = results.filter(
            is_uncommitted | (F.col("result_id") > logged_result_id)
        )
        max_id, watermark = _collect_aggregates(
            recent, F.max("result_id"), F.max(when(is_uncommitted, F.col("txn_id")))
        )
        id_offset = (
            max(max_id or 0, logged_result_id)
            - (batch_numbers.start - 1) * self._settings.batch_size
        )
        new_decisions = self._with_run_id(
            decisions.filter(_after_watermark("txn_id", watermark))
        )
        new_decisions = new_decisions.withColumn(
            "result_id", F.col("row_no") + id_offset
        )
        available_cols = new_decisions.columns
        # Resolved rows are already ordered by batch, so write tasks need not buffer them for a sort.
        with configured(new_decisions.sparkSession, UNSORTED_WRITE_CONFIG):
            self.store.results.append(
                new_decisions.select(
                    *(col for col in results.columns if col in available_cols)
                )
            )

    def _store_log(
        self, batch_numbers: range, checkpoint: _LastBatch, max_log_id: int
    ) -> None:
        """Log batch counters from the stored decisions, replacing the row of a previously logged partial batch."""
        batch_number = F.col("batch_number")
        new_log_id = batch_number + (max_log_id + 1 - batch_numbers.start)
        log_rows = compute_batch_counters(
            self.store.results.read_run(self.run_id, batch_numbers)
        ).withColumns(
            {
                "log_id": coalesce(
                    when(batch_number == checkpoint.batch_number, checkpoint.log_id),
                    new_log_id,
                ),
                "run_timestamp": localtimestamp(),
                "settings": lit(self._settings.describe()),
                **{name: F.col(name).cast("int") for name in BATCH_COUNTERS},
            }
        )
        is_resumed_batch = (
            checkpoint.log_id is not None and checkpoint.batch_number in batch_numbers
        )
        write = (
            self.store.batch_log.upsert
            if is_resumed_batch
            else self.store.batch_log.append
        )
        write(self._with_run_id(log_rows))

    def _is_own(self) -> Column:
        return F.col("run_id").eqNullSafe(self.run_id)

    def _with_run_id(self, df: DataFrame) -> DataFrame:
        return df.withColumn("run_id", lit(self.run_id).cast("bigint"))


def _after_watermark(column: str, watermark: int | None) -> Column:
    return lit(True) if watermark is None else F.col(column) > watermark


def _collect_aggregates(table_df: DataFrame, *aggregates: Column) -> tuple:
    """Collect `aggregates`. For a table with no files, as in a new store, return nulls without a Spark job."""
    return (
        table_df.agg(*aggregates).first()
        if table_df.inputFiles()
        else (None,) * len(aggregates)
    )


def _get_max_values(table_df: DataFrame, *columns: str) -> list[int]:
    """Return the maximum of each column, defaulting to 0."""
    return [value or 0 for value in _collect_aggregates(table_df, *map(F.max, columns))]


def get_latest_run_id(store: Store) -> int:
    """Return the highest run id with any stored data, or 0 if there is none."""
    (logged_run_id,) = _get_max_values(store.batch_log.read(), "run_id")
    started_runs = (
        store.replies.read()
        .select("run_id")
        .union(store.results.read().select("run_id"))
    )
    return max(
        logged_run_id,
        *_get_max_values(
            started_runs.filter(F.col("run_id") > logged_run_id), "run_id"
        ),
    )


def get_next_batch_number(store: Store) -> int:
    """Return the batch number after the highest one logged by any run, or 1 if the log is empty."""
    (max_batch_number,) = _get_max_values(store.batch_log.read(), "batch_number")
    return max_batch_number + 1
