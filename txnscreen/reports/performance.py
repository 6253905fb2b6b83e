"""Learning and cost metrics from the batch log. Counters are used as logged, without deduplication."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from txnscreen.functions.numbers import percent
from txnscreen.operators.ordered import with_running_aggregates
from txnscreen.settings import PRICE_PER_CALL_USD

# Valid range for the price per call, in USD (inclusive).
PRICE_RANGE_USD = (0.0001, 0.05)


@dataclass(frozen=True)
class Pricing:
    """The assumed price per LLM call, and whether to display costs as if every transfer went to the LLM."""

    per_call_usd: float = PRICE_PER_CALL_USD
    model_only: bool = False

    def __post_init__(self) -> None:
        min_price, max_price = PRICE_RANGE_USD
        if not min_price <= self.per_call_usd <= max_price:
            raise ValueError(
                f"The price per call must lie between {min_price} and {max_price} USD"
            )


DEFAULT_PRICING = Pricing()


def _savings_pct(transfers: Column, calls: Column) -> Column:
    return (
        when(transfers > 0, percent(transfers - calls, transfers))
        .otherwise(0.0)
        .alias("savings_pct")
    )


def batch_trend(batch_log: DataFrame, pricing: Pricing = DEFAULT_PRICING) -> DataFrame:
    """Add each batch's LLM and RAG percentages, actual cost and LLM-only baseline cost to the log."""
    total = col("total_transactions")
    calls = col("llm_escalated")
    return batch_log.withColumns(
        {
            "llm_pct": percent(calls, total),
            "rag_pct": percent(col("rag_resolved"), total),
            "actual_cost": calls * pricing.per_call_usd,
            "pure_llm_cost": total * pricing.per_call_usd,
            "displayed_cost": (total if pricing.model_only else calls)
            * pricing.per_call_usd,
        }
    )


def totals(batch_log: DataFrame, pricing: Pricing = DEFAULT_PRICING) -> DataFrame:
    """Return one row with first and latest batch metrics and total savings, or no rows for an empty log."""
    llm_pct = coalesce(
        percent(col("llm_escalated"), col("total_transactions")), lit(0.0)
    )
    batch_stats = struct(
        "batch_number", "log_id", "knowledge_base_size", llm_pct.alias("llm_pct")
    )
    unknown_count = col("llm_unknown") if "llm_unknown" in batch_log.columns else lit(0)
    summary = batch_log.agg(
        count("*").alias("batches_run"),
        F.min(batch_stats).alias("first"),
        F.max(batch_stats).alias("latest"),
        coalesce(F.sum(unknown_count), lit(0)).alias("unknown_total"),
        F.sum("total_transactions").alias("transfers"),
        F.sum("llm_escalated").alias("calls"),
    )
    transfers = col("transfers")
    calls = col("calls")
    return summary.filter(col("batches_run") > 0).select(
        "batches_run",
        col("first.knowledge_base_size").alias("kb_size_first"),
        col("latest.knowledge_base_size").alias("kb_size_latest"),
        col("first.llm_pct").alias("llm_pct_first"),
        col("latest.llm_pct").alias("llm_pct_latest"),
        "unknown_total",
        (transfers * pricing.per_call_usd).alias("pure_llm_cost"),
        (calls * pricing.per_call_usd).alias("actual_cost"),
        ((transfers - calls) * pricing.per_call_usd).alias("savings"),
        _savings_pct(transfers, calls),
    )


def cumulative_savings(
    batch_log: DataFrame, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Compute running totals of cost and savings over the batches of all runs, in log order."""
    counts = batch_log.select(
        "log_id",
        "run_timestamp",
        col("total_transactions").alias("transfers_so_far"),
        col("llm_escalated").alias("calls_so_far"),
    )
    running_totals = with_running_aggregates(
        counts,
        {"transfers_so_far": F.sum, "calls_so_far": F.sum},
        ["run_timestamp", "log_id"],
    )
    transfers = col("transfers_so_far")
    calls = col("calls_so_far")
    return running_totals.select(
        "*",
        (calls * pricing.per_call_usd).alias("cost_so_far"),
        ((transfers - calls) * pricing.per_call_usd).alias("savings_so_far"),
        _savings_pct(transfers, calls),
    )


def unknowns_per_run(batch_log: DataFrame) -> DataFrame:
    """Count each run's transfers, UNKNOWN answers and legacy log rows that predate `llm_unknown`."""
    return batch_log.groupBy("run_id").agg(
        count("*").alias("log_rows"),
        count_if(col("llm_unknown").isNull()).alias("old_rows"),
        F.sum("total_transactions").alias("total_transactions"),
        coalesce(F.sum("llm_unknown"), lit(0)).alias("unknown_total"),
    )


def reconcile(batch_log: DataFrame, results: DataFrame) -> DataFrame:
    """Return batches where the log and the stored decisions disagree, with the first failed check."""
    batch_keys = ["run_id", "batch_number"]
    logged_counts = batch_log.groupBy(*batch_keys).agg(
        count("*").alias("log_rows"),
        max_by("total_transactions", "log_id").alias("logged_total"),
    )
    stored_counts = results.groupBy(*batch_keys).agg(
        count("*").alias("stored_rows"),
        count_distinct("txn_id").alias("stored_transfers"),
    )
    logged_total = col("logged_total")
    stored_rows = col("stored_rows")
    finding = (
        when(col("log_rows") == 0, "not_logged")
        .when(col("log_rows") > 1, "logged_twice")
        .when((stored_rows == 0) & (logged_total != 0), "no_results")
        .when(
            (stored_rows != logged_total) | (col("stored_transfers") != logged_total),
            "count_differs",
        )
    )
    return (
        logged_counts.join(stored_counts, batch_keys, "full")
        .fillna(0, ["log_rows", "stored_rows", "stored_transfers"])
        .select(
            *batch_keys,
            finding.alias("finding"),
            "log_rows",
            "logged_total",
            "stored_rows",
            "stored_transfers",
        )
        .filter(col("finding").isNotNull())
    )
