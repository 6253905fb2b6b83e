"""Sources of model replies: the gateway log, a hosted model, and a per-run reply cache.

A request is a row with txn_id, transaction_text and similarity. A reply is a row with txn_id, reply and
error_text, where a null reply means that the call failed.
"""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Protocol

import pandas as pd
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnscreen.functions.prompts import format_typology_menu, build_prompt
from txnscreen.operators.batching import Batches
from txnscreen.operators.call_log import first_calls
from txnscreen.operators.partitioning import prefilter_by_txn_id
from txnscreen.scratch import materialize
from txnscreen.sources.parquet_table import ParquetTable

REQUESTS_PER_MINUTE = 30
_REPLY_SCHEMA = "txn_id bigint, reply string, error_text string"


class Model(Protocol):
    """Interface for models that answer screening requests.

    Attributes:
        requests_per_commit: Maximum requests before replies must be persisted; None if repeat calls are free.
    """

    requests_per_commit: int | None

    def ask(self, requests_df: DataFrame) -> DataFrame:
        """Return one reply per request. Evaluating the result may cost money, so materialize it once."""

    def known_replies(self, requests_df: DataFrame) -> DataFrame:
        """Return the subset of the replies from `ask` that is available without calling the model."""


class RecordedModel:
    """Replays the gateway log, returning each transfer's first logged call, or a failure if it has none."""

    requests_per_commit = None

    def __init__(self, model_calls: DataFrame) -> None:
        self._calls = model_calls

    def ask(self, requests_df: DataFrame) -> DataFrame:
        logged_df = first_calls(
            prefilter_by_txn_id(self._calls, requests_df), "reply", "error_text"
        )
        return requests_df.select("txn_id").join(logged_df, "txn_id", "left")

    def known_replies(self, requests_df: DataFrame) -> DataFrame:
        return self.ask(requests_df)


class LiveModel:
    """Calls a hosted model from the executors, within its rate limit.

    Args:
        completion_fn: Returns the reply to a prompt or raises, e.g. a `ChatClient`. Serialized to the tasks.
        typologies: The typology catalogue, listed in the prompt for the model to choose from.
        requests_per_minute: The provider's rate limit, divided equally among the tasks.
        connections: Maximum number of tasks that call the model concurrently.
        requests_per_commit: Limits how many calls are repeated after a lost executor or a stopped job.
    """

    def __init__(
        self,
        completion_fn: Callable[[str], str],
        typologies: DataFrame,
        requests_per_minute: int = REQUESTS_PER_MINUTE,
        connections: int = 1,
        requests_per_commit: int = 100,
    ) -> None:
        if not 1 <= connections <= requests_per_minute:
            raise ValueError("connections must lie between 1 and requests_per_minute")
        self.requests_per_commit = requests_per_commit
        self._complete = completion_fn
        self._prompt = build_prompt(format_typology_menu(typologies))
        self._connections = connections
        self._pause_seconds = 60 / (requests_per_minute // connections)
        self._last_call = typologies.sparkSession.sparkContext.accumulator(
            0.0, _MaxTimeAccumulatorParam()
        )

    def ask(self, requests_df: DataFrame) -> DataFrame:
        completion_fn = self._complete
        pause_seconds = self._pause_seconds
        last_call_acc = self._last_call
        last_call_time = last_call_acc.value

        def call_model(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # A failed task attempt does not update the accumulator, so a retry waits the full interval.
            is_last_call_known = (
                last_call_time and not TaskContext.get().attemptNumber()
            )
            caller = RateLimitedCaller(
                completion_fn,
                pause_seconds,
                time.time() - last_call_time if is_last_call_known else 0.0,
            )
            for batch in batches:
                replies = [
                    (txn_id, *caller(prompt))
                    for txn_id, prompt in zip(batch["txn_id"], batch["prompt"])
                ]
                last_call_acc.add(time.time() - caller.idle_seconds)
                yield pd.DataFrame(replies, columns=["txn_id", "reply", "error_text"])

        prompts_df = requests_df.select("txn_id", self._prompt.alias("prompt"))
        num_tasks = self._connections
        partitioned_df = (
            prompts_df.repartition(num_tasks, "txn_id")
            if num_tasks > 1
            else prompts_df.coalesce(1)
        )
        return partitioned_df.mapInPandas(call_model, _REPLY_SCHEMA)

    def known_replies(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.sparkSession.createDataFrame([], _REPLY_SCHEMA).limit(0)


class _MaxTimeAccumulatorParam(AccumulatorParam):
    """Tracks the latest timestamp reported by any task."""

    def zero(self, value: float) -> float:
        return 0.0

    def addInPlace(self, value1: float, value2: float) -> float:
        return max(value1, value2)


class RateLimitedCaller:
    """Enforces a minimum interval between calls and returns errors as values, so each affects only one row.

    The first call also waits, minus the `idle_seconds` elapsed since an earlier task's last call.
    """

    def __init__(
        self,
        completion_fn: Callable[[str], str],
        pause_seconds: float,
        idle_seconds: float = 0,
    ) -> None:
        self._complete = completion_fn
        self._pause_seconds = pause_seconds
        self._last_call = time.monotonic() - max(idle_seconds, 0.0)

    @property
    def idle_seconds(self) -> float:
        """Seconds elapsed since the last call started."""
        return time.monotonic() - self._last_call

    def __call__(self, text: str) -> tuple[str | None, str | None]:
        """Return `(reply, None)` on success or `(None, error_text)` on failure."""
        time.sleep(max(0.0, self._pause_seconds - self.idle_seconds))
        self._last_call = time.monotonic()
        try:
            return self._complete(text), None
        except Exception as error:
            return None, str(error)


class CachedModel:
    """Caches a model's replies in a table. Each reply is persisted before use and never requested again."""

    requests_per_commit = None

    def __init__(self, model: Model, table: ParquetTable, run_id: int) -> None:
        self._model = model
        self._table = table
        self._run_id = run_id

    def ask(self, requests_df: DataFrame) -> DataFrame:
        if self._stored().isEmpty():
            self._ask_in_parts(requests_df)
            # The run has no other replies, so there is no need to reread the requests to filter them.
            return self._stored().dropna(subset="txn_id")
        self._ask_in_parts(requests_df.join(self._stored(), "txn_id", "left_anti"))
        return self._stored().join(requests_df, "txn_id", "left_semi")

    def ask_unknown(self, requests_df: DataFrame, txn_ids: Sequence[int]) -> DataFrame:
        """Like `ask`, but for a small set of `txn_ids` that are known to be cache misses."""
        batch_size = self._model.requests_per_commit or len(txn_ids)
        id_batches = (
            txn_ids[start : start + batch_size]
            for start in range(0, len(txn_ids), batch_size)
        )
        reply_dfs = [
            self._ask_and_store(requests_df.filter(col("txn_id").isin(*ids)))
            for ids in id_batches
        ]
        return reduce(DataFrame.union, reply_dfs).drop("run_id")

    def known_replies(self, requests_df: DataFrame) -> DataFrame:
        cached_df = self._stored()
        uncached_df = self._model.known_replies(
            requests_df.join(cached_df, "txn_id", "left_anti")
        )
        return cached_df.join(requests_df, "txn_id", "left_semi").unionByName(
            uncached_df
        )

    def _ask_in_parts(self, requests_df: DataFrame) -> None:
        for batch_df in self._parts(requests_df):
            self._ask_and_store(batch_df)

    def _ask_and_store(self, requests_df: DataFrame) -> DataFrame:
        replies_df = self._model.ask(requests_df)
        return self._table.append(
            replies_df.withColumn("run_id", lit(self._run_id).cast("bigint"))
        )

    def _stored(self) -> DataFrame:
        return self._table.read().filter(col("run_id") == self._run_id).drop("run_id")

    def _parts(self, requests_df: DataFrame) -> Iterable[DataFrame]:
        if self._model.requests_per_commit is None:
            return [requests_df]
        batches = Batches(materialize(requests_df), self._model.requests_per_commit)
        return (
            batches.numbered(range(number, number + 1)) for number in batches.numbers
        )
