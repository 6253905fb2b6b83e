"""Per-batch and per-run counters aggregated from screening decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from txnscreen.functions.decisions import (
    ANALYZED,
    CLEAN,
    MATCHED,
    is_high_risk,
    is_unknown_typology,
    was_llm_called,
)

BATCH_COUNTERS = (
    "total_transactions",
    "rag_resolved",
    "llm_escalated",
    "llm_unknown",
    "knowledge_base_size",
)


def compute_batch_counters(decisions: DataFrame) -> DataFrame:
    """Compute `BATCH_COUNTERS` and the highest ids for each batch of stored decisions.

    Any row not sent to the model counts as resolved, even if it was only skipped because of the call limit.
    A failed call counts as escalated but not as unknown, so that outages do not look like novel cases.
    """
    answered_unknown = (col("detection_status") == ANALYZED) & is_unknown_typology()
    return decisions.groupBy("batch_number").agg(
        count("*").alias("total_transactions"),
        count_if(~was_llm_called()).alias("rag_resolved"),
        count_if(was_llm_called()).alias("llm_escalated"),
        count_if(answered_unknown).alias("llm_unknown"),
        (F.min("entries_seen") + count_if("learned")).alias("knowledge_base_size"),
        F.max("txn_id").alias("last_txn_id"),
        F.max("result_id").alias("last_result_id"),
    )


def compute_run_totals(decisions: DataFrame) -> DataFrame:
    """Return a single row with the final totals of a run."""
    status = col("detection_status")
    return decisions.agg(
        count("*").alias("total"),
        count_if(status == MATCHED).alias("rag_matches"),
        count_if(status == ANALYZED).alias("llm_analyzed"),
        count_if(status == CLEAN).alias("clean"),
        count_if(is_high_risk()).alias("high_risk"),
    )
