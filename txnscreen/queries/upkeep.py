"""Maintenance queries that load and extend the knowledge base and update stored decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnscreen.functions.decisions import DECISION_COLUMNS
from txnscreen.operators.vectors import PRECOMPUTED_ENCODER
from txnscreen.plans import knowledge, maintenance, retraction, validation
from txnscreen.queries.screening import screen_frozen
from txnscreen.queries.workspace import (
    create_empty_store,
    create_results_store,
    build_vector_matcher,
)
from txnscreen.reports.accounts import get_latest_decisions
from txnscreen.sources.tables import read_table

_ENTRY_CONTENT_COLUMNS = ("document", "typology", "risk_level", "entry_source")


def load_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a copy of the input knowledge base from the catalogue, and return the resulting entries."""
    store = create_empty_store(spark)
    store.knowledge_base.replace(read_table(spark, data_dir, "kb_entries"))
    knowledge.load_catalogue(store, read_table(spark, data_dir, "typologies"))
    return store.knowledge_base.read().select("entry_id", *_ENTRY_CONTENT_COLUMNS)


def append_learned_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the gateway log's usable answers to a copy of the knowledge base, and return the new entries."""
    store = create_empty_store(spark)
    knowledge.import_entries(store, read_table(spark, data_dir, "kb_entries"))
    knowledge.learn_from_call_log(
        store,
        read_table(spark, data_dir, "model_calls"),
        read_table(spark, data_dir, "transfers"),
    )
    new_entries = store.knowledge_base.read().filter(col("call_id").isNotNull())
    return new_entries.select(
        "entry_id",
        "call_id",
        col("learned_from").alias("txn_id"),
        *_ENTRY_CONTENT_COLUMNS
    )


def retract_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new decisions for embedded transfers whose entry is retracted due to its typology or risk level."""
    store = create_empty_store(spark)
    knowledge.import_entries(
        store, read_table(spark, data_dir, "kb_entries"), PRECOMPUTED_ENCODER
    )
    return retraction.retract_by_vectors(
        store,
        read_table(spark, data_dir, "typologies"),
        read_table(spark, data_dir, "transfer_vectors"),
    )


def reset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a store seeded from the data directory, and return its row counts before and after."""
    store = create_results_store(spark, data_dir)
    store.batch_log.replace(read_table(spark, data_dir, "batch_runs"))
    store.knowledge_base.replace(read_table(spark, data_dir, "kb_entries"))
    return maintenance.reset(store, read_table(spark, data_dir, "typologies"))


def merge_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescreen the transfers, upsert the results into the current decisions table, and return that table."""
    decisions_table = create_empty_store(spark).table(
        "current_decisions", key=["txn_id"]
    )
    results = read_table(spark, data_dir, "transaction_results")
    decisions_table.replace(
        get_latest_decisions(results).select("txn_id", *DECISION_COLUMNS)
    )
    return maintenance.merge_decisions(decisions_table, screen_frozen(spark, data_dir))


def retry_failed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored decisions whose LLM call failed, repaired where the gateway log has an answer."""
    model_calls = read_table(spark, data_dir, "model_calls")
    return maintenance.repair_failed_calls(
        create_results_store(spark, data_dir), model_calls
    )


def rematch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rematch the stored decisions deferred by the call limit, without making new LLM calls."""
    vectors = read_table(spark, data_dir, "transfer_vectors")
    matcher = build_vector_matcher(spark, data_dir)
    return maintenance.rematch_backlog(
        create_results_store(spark, data_dir), vectors, matcher
    )


def audit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored decisions that no screening run could have produced, and return them with the reason."""
    results = read_table(spark, data_dir, "transaction_results")
    return validation.audit_decisions(create_empty_store(spark), results).select(
        "result_id", "txn_id", "reason"
    )
