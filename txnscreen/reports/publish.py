"""Write dashboard tables to a report directory, one subdirectory per table."""

from pyspark.sql import DataFrame

from txnscreen.reports import explorer, overview, performance
from txnscreen.sources.parquet_table import publish


def publish_overview(results: DataFrame, report_dir: str) -> DataFrame:
    """Write totals, risk distribution and typology counts, and return the totals with `store_is_empty`."""
    publish(overview.risk_distribution(results), f"{report_dir}/risk_distribution")
    publish(overview.typology_counts(results), f"{report_dir}/typology_counts")
    totals = overview.totals(results).selectExpr("*", "total = 0 AS store_is_empty")
    return publish(totals, f"{report_dir}/overview")


def publish_performance(
    batch_log: DataFrame,
    report_dir: str,
    pricing: performance.Pricing = performance.DEFAULT_PRICING,
) -> DataFrame:
    """Write the per-batch trend and the totals, and return the totals."""
    publish(performance.batch_trend(batch_log, pricing), f"{report_dir}/batch_trend")
    return publish(performance.totals(batch_log, pricing), f"{report_dir}/performance")


def publish_reasoning(
    results: DataFrame, selections: DataFrame, report_dir: str
) -> DataFrame:
    """Write and return the LLM reasoning per saved selection. Also write selections with no escalations."""
    reasoning = publish(
        explorer.selection_reasoning(results, selections), f"{report_dir}/reasoning"
    )
    unmatched_selections = selections.join(
        reasoning.select("filter_id").distinct(), "filter_id", "left_anti"
    )
    publish(unmatched_selections, f"{report_dir}/selections_without_escalations")
    return reasoning
