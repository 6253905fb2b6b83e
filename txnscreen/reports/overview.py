"""Summary statistics for stored decisions. Transfers stored more than once are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    struct,
    upper,
    when,
)

from txnscreen.functions.decisions import (
    RISK_LEVELS,
    is_flagged,
    risk_badge,
    route_by_status,
)
from txnscreen.functions.numbers import is_finite, percent
from txnscreen.operators.ordered import with_row_number

# Phrases that identify the rule families in rule_triggered, whose exact wording has changed over time.
RULE_PHRASES = (
    "Self-transfer",
    "Structuring",
    "Cross-currency",
    "Cross-currency large",
)


def total_columns() -> list[Column]:
    """Return the overview's aggregate expressions. `escalated` includes transfers over the call limit."""
    return [
        count("*").alias("total"),
        count_if(~is_flagged()).alias("clean"),
        count_if(is_flagged()).alias("flagged"),
        coalesce(F.sum("escalated_to_llm"), lit(0)).alias("escalated"),
    ]


def totals(results: DataFrame) -> DataFrame:
    """Return the overview counts as a single row, all zero if `results` is empty."""
    return results.agg(*total_columns())


def risk_distribution(results: DataFrame) -> DataFrame:
    """Return the count and percentage of each standard risk level present.

    Other values count only toward the denominator.
    """
    level_counts = [
        struct(
            lit(level).alias("risk_level"),
            lit(order).alias("level_order"),
            count_if(col("risk_level") == level).alias("result_count"),
        )
        for order, level in enumerate(RISK_LEVELS, start=1)
    ]
    return (
        results.agg(count("*").alias("total"), array(*level_counts).alias("levels"))
        .select("total", inline("levels"))
        .filter(col("result_count") > 0)
        .withColumn("pct", percent(col("result_count"), col("total")))
        .drop("total")
    )


def typology_counts(results: DataFrame) -> DataFrame:
    """Rank typologies by descending count. Cardinality is unbounded because the LLM can return new ones."""
    with_typology = results.filter(col("typology") != "")
    counts = with_typology.groupBy("typology").agg(count("*").alias("result_count"))
    ranked = with_row_number(
        counts, "list_order", order_by=[desc("result_count"), "typology"]
    )
    return ranked.withColumn("list_order", col("list_order").cast("int"))


def rule_trigger_counts(
    results: DataFrame, phrases: Sequence[str] = RULE_PHRASES
) -> DataFrame:
    """For each phrase, count the decisions whose `rule_triggered` contains it."""
    counts = [
        struct(
            lit(phrase).alias("phrase"),
            count_if(col("rule_triggered").contains(phrase)).alias("result_count"),
        )
        for phrase in phrases
    ]
    return results.agg(array(*counts).alias("counts")).select(inline("counts"))


def resolution_split(results: DataFrame) -> DataFrame:
    """Count each run's decisions by route, separating those the batch log combines in `rag_resolved`."""
    route = when(col("rule_triggered").isNotNull(), "rule").otherwise(route_by_status())
    counts = results.groupBy("run_id", route.alias("route")).agg(
        count("*").alias("result_count")
    )
    run_total = F.sum("result_count").over(Window.partitionBy("run_id"))
    return counts.withColumn("pct", percent(col("result_count"), run_total))


def recent_alerts(results: DataFrame, limit_per_badge: int = 20) -> DataFrame:
    """Return the latest flagged decisions per risk badge. Each task applies the limit before the shuffle."""
    recency_window = Window.partitionBy("badge").orderBy(
        desc_nulls_last("ts"), desc("result_id")
    )
    return (
        results.filter(is_flagged())
        .withColumn("badge", risk_badge())
        .withColumn("recency_rank", row_number().over(recency_window))
        .filter(col("recency_rank") <= limit_per_badge)
        .select(
            "badge",
            "recency_rank",
            "result_id",
            "txn_id",
            "ts",
            "typology",
            "risk_level",
        )
    )


def similarity_quantiles(
    results: DataFrame, quantile_pcts: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate similarity quantiles per status, to help tune the match threshold."""
    scored = results.filter(
        col("rule_triggered").isNull()
        & col("detection_status").isNotNull()
        & is_finite(col("similarity"))
    )
    quantiles = percentile_approx(
        "similarity", [pct / 100 for pct in quantile_pcts], accuracy=10_000
    )
    return (
        scored.groupBy(upper("detection_status").alias("detection_status"))
        .agg(
            count("*").alias("result_count"),
            map_from_arrays(lit(list(quantile_pcts)), quantiles).alias("by_pct"),
        )
        .select("*", explode("by_pct").alias("quantile_pct", "similarity"))
        .select("detection_status", "quantile_pct", "result_count", "similarity")
    )
