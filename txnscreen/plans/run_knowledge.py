"""Per-run knowledge base index, built once and updated incrementally with learned entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from txnscreen.operators.encoders import Encoder
from txnscreen.operators.matching import Matcher
from txnscreen.scratch import ScratchSpace
from txnscreen.sources.store import Store


class KnowledgeIndexCache:
    """Caches the knowledge base index across a run's commits and streaming micro-batches.

    Any change to the knowledge base made outside `append`, such as a retraction, a reload or entries
    learned by another run, invalidates the index. Compaction does not.
    """

    def __init__(self, store: Store, encoder: Encoder, run_id: int) -> None:
        self._table = store.knowledge_base
        self._encoder = encoder
        self._run_id = run_id
        self._space = ScratchSpace(store.spark)
        self._matcher: Matcher | None = None
        self._indexed_until: int | None = None
        self._version: str | None = None

    def learned_after(self, txn_id: int | None) -> Column:
        """Return a predicate for entries this run learned from transfers after `txn_id` (any transfer if None)."""
        is_current_run = col("run_id").eqNullSafe(self._run_id)
        return (
            is_current_run
            if txn_id is None
            else is_current_run & (col("learned_from") > txn_id)
        )

    def matcher_after(self, txn_id: int | None) -> Matcher:
        """Return a matcher over the knowledge base as it was just after `txn_id` was processed.

        `txn_id` must not decrease between calls, and earlier match results must already be persisted.
        """
        version = self._table.version
        if version != self._version:
            self.release()
        entries = self._table.read().filter(~self.learned_after(txn_id))
        # Clear the version first, so that the index is rebuilt if the update fails partway.
        self._version = None
        with self._space.in_use():
            if self._matcher is None:
                self._matcher = Matcher(entries, self._encoder)
            elif txn_id != self._indexed_until:
                self._matcher.add(
                    entries.filter(self.learned_after(self._indexed_until))
                )
                self._matcher.free_superseded()
        self._indexed_until, self._version = txn_id, version
        return self._matcher

    def append(self, learned_entries: DataFrame) -> None:
        """Append entries learned by this run. A later call to `matcher_after` indexes them."""
        was_current = self._table.version == self._version
        self._table.append(learned_entries)
        if was_current:
            self._version = self._table.version

    def release(self) -> None:
        """Release the index, including its broadcasts and shards."""
        self._space.free()
        self._matcher = self._version = None
