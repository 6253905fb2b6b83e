"""Withdraw learned entries with an invalid typology or risk level, and rematch the affected transfers.

The learning step does not reject hallucinated typologies or risk levels, so such an entry propagates them to
every similar transfer. Retraction makes no model calls: a transfer matches a remaining entry or is escalated.

The knowledge base is updated last and all other writes are keyed, so the job is idempotent: an interrupted
job can be restarted, and rerunning a completed one is a no-op.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, lit, when

from txnscreen.functions.decisions import MATCHED, RISK_LEVELS, has_status
from txnscreen.functions.descriptions import transaction_text
from txnscreen.operators.encoders import WORD_COUNT_ENCODER, Encoder
from txnscreen.operators.entries import is_learned
from txnscreen.operators.matching import (
    Matcher,
    match_decision_columns,
    meets_threshold,
)
from txnscreen.operators.vector_matching import VectorMatcher
from txnscreen.operators.vectors import (
    PRECOMPUTED_ENCODER,
    DIMENSIONS,
    filter_valid_embeddings,
)
from txnscreen.plans.knowledge import validate_encoder
from txnscreen.scratch import materialize, scratch_scope
from txnscreen.settings import MATCH_THRESHOLD
from txnscreen.sources.store import Store


def with_withdrawal_reason(entries: DataFrame, typologies: DataFrame) -> DataFrame:
    """Add `reason`: off_menu or bad_risk for invalid learned entries, otherwise null. Comparisons are exact."""
    valid_typologies = typologies.select(
        "typology", lit(True).alias("on_menu")
    ).distinct()
    has_valid_risk = col("risk_level").isin(*RISK_LEVELS).eqNullSafe(True)
    error_reason = when(col("on_menu").isNull(), "off_menu").when(
        ~has_valid_risk, "bad_risk"
    )
    reason = when(is_learned(), error_reason).alias("reason")
    return entries.join(valid_typologies, "typology", "left").select(
        *entries.columns, reason
    )


def retract_by_vectors(
    store: Store,
    typologies: DataFrame,
    transfer_vectors: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Retract invalid entries from a store of precomputed embeddings, and return its `redecisions` table.

    Transfers are first compared with the withdrawn entries only. Just the candidates that meet the threshold
    are shuffled and compared with the full knowledge base, to check that their nearest entry is withdrawn.
    """
    make_matcher = partial(VectorMatcher, threshold=threshold, dimensions=dimensions)

    def rematch(withdrawn: DataFrame, remaining: DataFrame) -> None:
        valid_vectors = filter_valid_embeddings(transfer_vectors, dimensions).select(
            "txn_id", "embedding"
        )
        candidates = (
            make_matcher(withdrawn)
            .with_match(valid_vectors)
            .filter(meets_threshold(threshold))
            .drop("match")
        )
        old_matches = make_matcher(store.knowledge_base.read()).with_match(
            candidates.dropDuplicates(["txn_id"])
        )
        affected = _filter_withdrawn_matches(
            withdrawn, old_matches.select("txn_id", "embedding", "match.entry_id")
        )
        _upsert_redecisions(
            store, make_matcher(remaining).with_match(affected), threshold
        )

    return _retract(store, typologies, PRECOMPUTED_ENCODER, rematch)


def retract_by_description(
    store: Store,
    typologies: DataFrame,
    encoder: Encoder = WORD_COUNT_ENCODER,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Retract invalid entries, correct the stored screening decisions, and return the `redecisions` table."""

    def rematch(withdrawn: DataFrame, remaining: DataFrame) -> None:
        results = store.results.read()
        affected = _filter_withdrawn_matches(
            withdrawn, results.filter(has_status(MATCHED))
        )
        # Preserve the stored entries_seen when rematching, since the batch log counters were computed from it.
        match_input = affected.withColumnRenamed("entries_seen", "seen_then")
        match_input = match_input.withColumn("transaction_text", transaction_text())
        matches = materialize(Matcher(remaining, encoder).match(match_input))
        _upsert_redecisions(store, matches, threshold)
        updates = {
            "escalated_to_llm": (~meets_threshold(threshold)).cast("int"),
            "entries_seen": col("seen_then"),
        }
        store.results.upsert(
            matches.withColumns(match_decision_columns(threshold) | updates).select(
                *results.columns
            )
        )

    return _retract(store, typologies, encoder, rematch)


def _retract(
    store: Store,
    typologies: DataFrame,
    encoder: Encoder,
    rematch: Callable[[DataFrame, DataFrame], None],
) -> DataFrame:
    with scratch_scope(store.spark):
        entries = materialize(
            with_withdrawal_reason(store.knowledge_base.read(), typologies)
        )
        invalid_count, encoders = entries.agg(
            count("reason"), collect_set("encoder")
        ).first()
        validate_encoder(encoders, encoder)
        if invalid_count:
            withdrawn = entries.dropna(subset="reason")
            remaining = entries.filter("reason IS NULL")
            rematch(withdrawn, remaining)
            _quarantine_entries(store, withdrawn)
            store.knowledge_base.replace(remaining.drop("reason"))
    return store.redecisions.read()


def _quarantine_entries(store: Store, withdrawn: DataFrame) -> None:
    """Upsert into `withdrawn_entries`, dropping existing rows' embeddings if the column type has changed."""
    if store.withdrawn_entries.exists():
        existing = store.withdrawn_entries.read().join(
            withdrawn, "entry_id", "left_anti"
        )
        if dict(existing.dtypes)["embedding"] != dict(withdrawn.dtypes)["embedding"]:
            existing = existing.drop("embedding")
        withdrawn = withdrawn.unionByName(existing, allowMissingColumns=True)
    store.withdrawn_entries.replace(withdrawn)


def _filter_withdrawn_matches(withdrawn: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the `matches` that reference a withdrawn entry, with `withdrawn_entry_id` and `reason`."""
    affected = matches.join(withdrawn.select("entry_id", "reason"), "entry_id")
    return affected.withColumnRenamed("entry_id", "withdrawn_entry_id")


def _upsert_redecisions(store: Store, matches: DataFrame, threshold: float) -> None:
    decision_cols = match_decision_columns(threshold) | {
        "similarity": col("match.similarity")
    }
    store.redecisions.upsert(
        matches.withColumns(decision_cols).select(*store.redecisions.schema.names)
    )
