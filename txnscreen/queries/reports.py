"""Report queries over the stored decisions, batch log and gateway log in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from txnscreen.queries.workspace import load_transfer_vectors
from txnscreen.reports import (
    accounts,
    audits,
    explorer,
    gateway,
    overview,
    performance,
    publish,
)
from txnscreen.reports.performance import DEFAULT_PRICING, Pricing
from txnscreen.scratch import new_scratch_path
from txnscreen.sources.tables import read_table

HIGH_RISK_SELECTION = explorer.Selection(
    risk_levels=("High", "Critical"), statuses=("RAG_MATCH", "LLM_ANALYZED")
)


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_results")


def _read_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_runs", missing_ok=True)


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overview tables to a report directory, and return the totals."""
    totals = publish.publish_overview(
        _read_results(spark, data_dir), new_scratch_path(spark, "report")
    )
    return totals.drop("store_is_empty")


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of decisions per risk level."""
    return overview.risk_distribution(_read_results(spark, data_dir))


def typology_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank typologies by decision count."""
    return overview.typology_counts(_read_results(spark, data_dir))


def rule_trigger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decisions per rule family."""
    return overview.rule_trigger_counts(_read_results(spark, data_dir))


def resolution_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's decisions by resolution: rule, entry match, LLM, failure or call limit."""
    return overview.resolution_split(_read_results(spark, data_dir))


def recent_alerts_by_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent flagged decisions per risk badge."""
    return overview.recent_alerts(_read_results(spark, data_dir))


def similarity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the similarity scores per status."""
    return overview.similarity_quantiles(_read_results(spark, data_dir))


def explorer_report(
    spark: SparkSession,
    data_dir: str,
    selection: explorer.Selection = HIGH_RISK_SELECTION,
) -> DataFrame:
    """Filter decisions by `selection` and return the explorer columns."""
    return explorer.filter_decisions(_read_results(spark, data_dir), selection)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer's filter values for risk level, status and typology."""
    return explorer.filter_options(_read_results(spark, data_dir))


def explorer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decisions matching each saved filter, out of the total."""
    selections = read_table(spark, data_dir, "explorer_filters")
    return explorer.selection_counts(_read_results(spark, data_dir), selections)


def escalated_reasoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the escalated decisions with the LLM's reasoning."""
    return explorer.escalated_reasoning(_read_results(spark, data_dir))


def selection_reasoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved filter's escalated decisions and reasoning to a report directory, and read them back."""
    selections = read_table(spark, data_dir, "explorer_filters")
    return publish.publish_reasoning(
        _read_results(spark, data_dir), selections, new_scratch_path(spark, "report")
    )


def performance_report(
    spark: SparkSession, data_dir: str, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Write the performance tables to a report directory, and return growth, LLM share and savings."""
    return publish.publish_performance(
        _read_batch_log(spark, data_dir), new_scratch_path(spark, "report"), pricing
    )


def batch_trend(
    spark: SparkSession, data_dir: str, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Return the LLM share and cost for each logged batch."""
    return performance.batch_trend(_read_batch_log(spark, data_dir), pricing).select(
        "log_id",
        "run_id",
        "batch_number",
        "knowledge_base_size",
        "llm_pct",
        "rag_pct",
        "actual_cost",
        "pure_llm_cost",
    )


def cumulative_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of cost and savings over all logged batches."""
    return performance.cumulative_savings(_read_batch_log(spark, data_dir))


def reconcile_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches whose log records do not match the stored decisions."""
    return performance.reconcile(
        _read_batch_log(spark, data_dir), _read_results(spark, data_dir)
    )


def reply_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed calls, unknown answers and usable answers per model and day."""
    return gateway.reply_quality(
        read_table(spark, data_dir, "model_calls"),
        read_table(spark, data_dir, "typologies"),
    )


def token_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token usage and cost per model and day, compared with flat-rate pricing."""
    return gateway.token_cost(read_table(spark, data_dir, "model_calls"))


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that exceeded the provider's per-minute rate limit."""
    return gateway.rate_limit_breaches(read_table(spark, data_dir, "model_calls"))


def quota_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's calls by token quota tier."""
    return gateway.quota_tiers(read_table(spark, data_dir, "model_calls"))


def model_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with five or more consecutive failed calls to a model."""
    return gateway.outages(read_table(spark, data_dir, "model_calls"))


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest decisions by sending account, keeping accounts with a flagged decision."""
    return accounts.risk_profiles(_read_results(spark, data_dir))


def bank_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rule-flagged transfers by sending bank, receiving bank and currency."""
    return accounts.bank_corridors(read_table(spark, data_dir, "transfers"))


def flagged_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct flagged senders per rule typology, daily and overall."""
    return accounts.flagged_senders(read_table(spark, data_dir, "transfers"))


def resent_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that duplicate an earlier transfer under a new ID."""
    return audits.resent_transfers(read_table(spark, data_dir, "transfers"))


def changed_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose original decision changed after a rerun or restart."""
    return audits.changed_decisions(_read_results(spark, data_dir))


def redundant_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicates of older entries, with a typology conflict flag and a match count."""
    entries = read_table(spark, data_dir, "kb_entries")
    return audits.redundant_entries(entries, load_transfer_vectors(spark, data_dir))
