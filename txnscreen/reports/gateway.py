"""LLM gateway reports on reply quality, token usage, rate limits and quotas. Calls are deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from txnscreen.functions.decisions import RISK_LEVELS
from txnscreen.functions.replies import USABLE
from txnscreen.functions.times import seconds_interval
from txnscreen.operators.call_log import deduplicate_calls, parse_calls
from txnscreen.operators.models import REQUESTS_PER_MINUTE
from txnscreen.operators.ordered import with_running_aggregates
from txnscreen.settings import PRICE_PER_CALL_USD

# USD per million tokens.
PROMPT_PRICE_USD = 1.0
COMPLETION_PRICE_USD = 5.0
# Daily token quotas for the primary and fallback models.
PRIMARY_QUOTA = 100_000
FALLBACK_QUOTA = 500_000


def _call_date() -> Column:
    return col("called_at").cast("date").alias("call_date")


def _token_count(field: str) -> Column:
    return coalesce(col("token_usage")[field], lit(0)).cast("bigint")


def reply_quality(model_calls: DataFrame, typologies: DataFrame) -> DataFrame:
    """Count calls per model and day by outcome, plus replies with an unrecognized typology or risk level."""
    parsed = parse_calls(model_calls).withColumn(
        "odd_risk", ~col("risk_level").isin(*RISK_LEVELS)
    )
    calls = deduplicate_calls(
        parsed, "model_name", _call_date(), "outcome", "typology", "odd_risk"
    )
    known_typologies = typologies.select(
        "typology", lit(True).alias("on_menu")
    ).distinct()
    outcome = col("outcome")
    return (
        calls.join(known_typologies, "typology", "left")
        .groupBy("model_name", "call_date")
        .agg(
            count("*").alias("call_count"),
            count_if(outcome == "failed").alias("failed_count"),
            count_if(outcome == "unknown").alias("unknown_count"),
            count_if(outcome == USABLE).alias("usable_count"),
            count_if((outcome == USABLE) & col("on_menu").isNull()).alias(
                "off_menu_count"
            ),
            count_if("odd_risk").alias("bad_risk_count"),
        )
    )


def token_cost(
    model_calls: DataFrame,
    flat_price_usd: float = PRICE_PER_CALL_USD,
    prompt_price_usd: float = PROMPT_PRICE_USD,
    completion_price_usd: float = COMPLETION_PRICE_USD,
) -> DataFrame:
    """Compute token usage, token-based cost and flat-rate cost per model and day."""
    unmetered = (
        col("token_usage.prompt_tokens").isNull()
        | col("token_usage.completion_tokens").isNull()
    )
    daily_usage = (
        deduplicate_calls(model_calls, "model_name", _call_date(), "token_usage")
        .groupBy("model_name", "call_date")
        .agg(
            count("*").alias("call_count"),
            count_if(unmetered).alias("unmetered_calls"),
            F.sum(_token_count("prompt_tokens")).alias("prompt_tokens"),
            F.sum(_token_count("completion_tokens")).alias("completion_tokens"),
        )
    )
    micro_usd = (
        col("prompt_tokens") * prompt_price_usd
        + col("completion_tokens") * completion_price_usd
    )
    return daily_usage.withColumns(
        {"token_cost": micro_usd / 1e6, "flat_cost": col("call_count") * flat_price_usd}
    )


def rate_limit_breaches(
    model_calls: DataFrame, limit: int = REQUESTS_PER_MINUTE
) -> DataFrame:
    """Return calls whose trailing 60-second window contains more than `limit` calls to the same model.

    The window count is a running sum of +1 at each call and -1 a minute later, so the work stays linear
    in the size of a burst.
    """
    calls = deduplicate_calls(model_calls, "model_name", "called_at")
    called_at = col("called_at")
    expires_at = col("called_at") + seconds_interval(60)
    events = stack(lit(2), called_at, lit(1), expires_at, lit(-1)).alias(
        "called_at", "change"
    )
    deltas = (
        calls.select("model_name", events)
        .groupBy("model_name", "called_at")
        .agg(F.sum("change").alias("calls_in_minute"))
    )
    call_rates = with_running_aggregates(
        deltas,
        {"calls_in_minute": F.sum},
        order_by=["called_at"],
        partition_by=["model_name"],
    )
    breaches = calls.join(
        call_rates.filter(col("calls_in_minute") > limit), ["model_name", "called_at"]
    )
    return breaches.select("call_id", "model_name", "called_at", "calls_in_minute")


def quota_tiers(
    model_calls: DataFrame,
    primary_quota: int = PRIMARY_QUOTA,
    fallback_quota: int = FALLBACK_QUOTA,
) -> DataFrame:
    """Aggregate daily calls into primary, fallback and deferred quota tiers by cumulative token usage."""
    tokens = _token_count("prompt_tokens") + _token_count("completion_tokens")
    calls = deduplicate_calls(
        model_calls,
        "called_at",
        _call_date(),
        tokens.alias("tokens"),
        tokens.alias("used"),
    )
    running_totals = with_running_aggregates(
        calls,
        {"used": F.sum},
        order_by=["called_at", "call_id"],
        partition_by=["call_date"],
    )
    usage = col("used")
    tier = when(usage <= primary_quota, "primary").when(
        usage <= primary_quota + fallback_quota, "fallback"
    )
    return running_totals.groupBy(
        "call_date", tier.otherwise("deferred").alias("tier")
    ).agg(
        count("*").alias("call_count"),
        F.sum("tokens").alias("tokens"),
        F.min("called_at").alias("first_called_at"),
    )


def outages(model_calls: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find streaks of at least `min_failures` failed calls per model, e.g. from an exhausted quota."""
    is_failed = col("reply").isNull()
    calls = deduplicate_calls(
        model_calls,
        "model_name",
        "called_at",
        "txn_id",
        "error_text",
        is_failed.alias("failed"),
    )
    with_success_flag = calls.withColumn("answers_before", (~col("failed")).cast("int"))
    running_totals = with_running_aggregates(
        with_success_flag,
        {"answers_before": F.sum},
        ["called_at", "call_id"],
        partition_by=["model_name"],
    )
    failure_streaks = (
        running_totals.filter("failed")
        .groupBy("model_name", "answers_before")
        .agg(
            min_by("call_id", struct("called_at", "call_id")).alias("first_call_id"),
            F.min("called_at").alias("started_at"),
            F.max("called_at").alias("ended_at"),
            count("*").alias("failed_calls"),
            count_distinct("txn_id").alias("transfers"),
            min_by("error_text", struct("called_at", "call_id")).alias("first_error"),
        )
    )
    return failure_streaks.filter(col("failed_calls") >= min_failures).drop(
        "answers_before"
    )
