"""Jobs that reset a store or update its existing decisions."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, lit, struct, when

from txnscreen.functions.decisions import (
    DECISION_COLUMNS,
    ESCALATED,
    FAILED,
    MATCHED,
    has_status,
)
from txnscreen.functions.descriptions import transaction_text
from txnscreen.functions.replies import ANSWER_COLUMNS
from txnscreen.operators.call_log import get_latest_answers
from txnscreen.operators.encoders import WORD_COUNT_ENCODER, Encoder
from txnscreen.operators.matching import Matcher, match_decision_columns
from txnscreen.operators.partitioning import prefilter_by_txn_id, semi_join
from txnscreen.operators.vector_matching import VectorMatcher
from txnscreen.operators.vectors import deduplicate_transfer_vectors
from txnscreen.plans.knowledge import validate_encoder, load_catalogue
from txnscreen.reports.accounts import get_latest_decisions
from txnscreen.scratch import materialize
from txnscreen.settings import MATCH_THRESHOLD
from txnscreen.sources.parquet_table import ParquetTable
from txnscreen.sources.store import Store


def reset(
    store: Store, typologies: DataFrame, encoder: Encoder = WORD_COUNT_ENCODER
) -> DataFrame:
    """Clear all runs and reset the knowledge base to the catalogue.

    Returns the row counts of the results, batch log and knowledge base before and after the reset.
    """
    store.prepare()
    tables = {
        "transaction_results": store.results,
        "batch_runs": store.batch_log,
        "knowledge_base": store.knowledge_base,
    }
    empty_df = store.spark.range(0)
    before = {
        name: table.read() if table.exists() else empty_df
        for name, table in tables.items()
    }
    store.forget_runs()
    load_catalogue(store, typologies, encoder)
    counts = [
        _row_counts(name, before[name], table.read()) for name, table in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def _row_counts(table_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    counts = before.agg(
        lit(table_name).alias("store_name"), count("*").alias("rows_before")
    )
    return counts.withColumn("rows_after", after.agg(count("*")).scalar())


def merge_decisions(target: ParquetTable, decisions: DataFrame) -> DataFrame:
    """Upsert `decisions` into a table keyed by txn_id, updating only rows with a null, escalated or failed status.

    Returns the merged table, with `merge_action` set to inserted, updated or kept.
    """
    merge_id = uuid.uuid4().hex
    target.add_columns("merge_id string, merge_action string")
    is_unresolved = col("detection_status").isNull() | has_status(ESCALATED, FAILED)
    on_conflict = when(is_unresolved, "updated").otherwise("kept")
    existing = target.read().select("txn_id", on_conflict.alias("merge_action"))
    incoming = decisions.select(
        "txn_id", *DECISION_COLUMNS, lit(merge_id).alias("merge_id")
    )
    changes = incoming.join(existing, "txn_id", "left").fillna(
        {"merge_action": "inserted"}
    )
    target.upsert(changes.filter(col("merge_action") != "kept"))
    action = when(col("merge_id") == merge_id, col("merge_action")).otherwise("kept")
    return target.read().select(
        "txn_id", action.alias("merge_action"), *DECISION_COLUMNS
    )


def repair_failed_calls(store: Store, model_calls: DataFrame) -> DataFrame:
    """Backfill decisions whose model call failed with the latest successful answer for their transfer.

    Returns the current state of every previously failed decision, with `repaired` and the `call_id` used.
    """
    failed = store.results.read().filter(has_status(FAILED))
    answers = semi_join(
        get_latest_answers(prefilter_by_txn_id(model_calls, failed)), failed, ["txn_id"]
    )
    retries = materialize(
        answers.select("txn_id", "call_id", struct(*ANSWER_COLUMNS).alias("retry"))
    )
    is_repaired = col("call_id").isNotNull()
    updated = failed.join(retries, "txn_id", "left").withColumns(
        {
            name: when(is_repaired, col("retry")[name]).otherwise(col(name))
            for name in ANSWER_COLUMNS
        }
    )
    store.results.upsert(updated.filter(is_repaired).select(*failed.columns))
    return updated.select(
        "result_id", "txn_id", is_repaired.alias("repaired"), "call_id", *ANSWER_COLUMNS
    )


def rematch_backlog(
    store: Store, transfer_vectors: DataFrame, matcher: VectorMatcher
) -> DataFrame:
    """Rematch decisions left pending by the call limit against the updated knowledge base.

    Matched decisions are updated, and the rest become the store's backlog. Returns each decision's
    `outcome` (matched, still_waiting or no_vector) and its nearest entry.
    """
    pending = store.results.read().filter(has_status(ESCALATED))
    vectors = deduplicate_transfer_vectors(
        prefilter_by_txn_id(transfer_vectors, pending), matcher.dimensions
    )
    new_decisions = matcher.decisions(semi_join(vectors, pending, ["txn_id"]))
    return _update_backlog(store, pending, new_decisions.drop("matched_doc"))


def rematch_backlog_by_description(
    store: Store,
    encoder: Encoder = WORD_COUNT_ENCODER,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Like `rematch_backlog`, but match text built from the stored payment fields against the store's entries."""
    entries = store.knowledge_base.read()
    validate_encoder(entries.agg(collect_set("encoder")).first()[0], encoder)
    pending = store.results.read().filter(has_status(ESCALATED))
    descriptions = get_latest_decisions(pending).select(
        "txn_id", transaction_text().alias("transaction_text")
    )
    decision_cols = match_decision_columns(threshold)
    new_decisions = (
        Matcher(entries, encoder).match(descriptions).withColumns(decision_cols)
    )
    return _update_backlog(
        store, pending, new_decisions.select("txn_id", *decision_cols)
    )


def _update_backlog(
    store: Store, pending: DataFrame, new_decisions: DataFrame
) -> DataFrame:
    """Apply `new_decisions`, one per txn_id, to the store's `pending` rows."""
    joined = pending.join(
        materialize(new_decisions.select("txn_id", struct("*").alias("new"))),
        "txn_id",
        "left",
    )
    is_matched = col("new.detection_status").eqNullSafe(MATCHED)

    updates = {
        name: col("new")[name]
        for name in new_decisions.columns
        if name in pending.columns
    }
    updates["escalated_to_llm"] = lit(0)
    store.results.upsert(joined.filter(is_matched).withColumns(updates).drop("new"))
    store.backlog.replace(joined.filter(~is_matched).select(*pending.columns))

    outcome = (
        when(is_matched, "matched")
        .when(col("new").isNull(), "no_vector")
        .otherwise("still_waiting")
    )
    match_cols = ["new.entry_id", "new.similarity", "new.typology", "new.risk_level"]
    return joined.select("result_id", "txn_id", outcome.alias("outcome"), *match_cols)
