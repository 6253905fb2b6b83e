"""Reports that evaluate the effectiveness of screening rules, settings and learning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from txnscreen.functions import rules
from txnscreen.functions.decisions import MATCHED, route_by_status, was_llm_called
from txnscreen.functions.numbers import percent
from txnscreen.functions.strings import strip
from txnscreen.operators.call_log import first_calls, get_usable_answers
from txnscreen.operators.matching import apply_rules, is_weak_match, meets_threshold
from txnscreen.operators.ordered import with_running_aggregates
from txnscreen.settings import CALL_LIMIT, MATCH_THRESHOLD, PRICE_PER_CALL_USD


def rule_overlap(transfers: DataFrame) -> DataFrame:
    """Count the transfers that match each rule, grouped by the rule that takes precedence."""
    combinations = transfers.groupBy(
        rules.matching_rule_numbers().alias("holding")
    ).count()
    return (
        combinations.select(
            explode("holding").alias("rule_no"),
            array_min("holding").alias("winning_rule_no"),
            "count",
        )
        .dropna()
        .groupBy("rule_no", "winning_rule_no")
        .agg(F.sum("count").alias("transfer_count"))
    )


def rule_blind_spots(transfers: DataFrame) -> DataFrame:
    """Count transfers in each rule edge case and compute the hit rate from investigator labels.

    The first two cases resemble structuring but trigger no rule. The third is flagged as
    cross-currency although the two currencies differ only in case or surrounding whitespace.
    """
    no_rule_match = col("rule_no").isNull()
    amount = col("amount_paid")
    above_band = (amount > rules.STRUCTURING_BAND[1]) & (
        amount < rules.REPORTING_THRESHOLD
    )
    paid_ccy, received_ccy = (
        lower(strip(col(f"{side}_currency"))) for side in ("payment", "receiving")
    )
    flagged_for_currency = col("rule_triggered").startswith("Cross-currency")
    blind_spot = (
        when(
            no_rule_match & rules.is_just_below_threshold(),
            "structuring_within_one_bank",
        )
        .when(no_rule_match & above_band, "between_band_and_threshold")
        .when(
            flagged_for_currency & (paid_ccy == received_ccy),
            "one_currency_spelled_twice",
        )
    )
    edge_cases = (
        apply_rules(transfers)
        .withColumn("blind_spot", blind_spot)
        .dropna(subset="blind_spot")
    )
    counts = edge_cases.groupBy("blind_spot").agg(*_label_counts())
    return counts.withColumn("hit_rate", try_divide("laundering", "labelled"))


def knowledge_gaps(matched: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Summarize weak matches by payment format and day, to show when new payment patterns appear."""
    counts = (
        matched.filter(col("rule_no").isNull())
        .groupBy("payment_format", col("ts").cast("date").alias("pay_date"))
        .agg(
            count("*").alias("undecided"),
            count_if(is_weak_match(threshold)).alias("weak"),
            avg("match.similarity").alias("mean_similarity"),
        )
    )
    return counts.filter(col("weak") > 0).withColumn(
        "weak_pct", percent(col("weak"), col("undecided"))
    )


def match_agreement(
    matched: DataFrame,
    model_calls: DataFrame,
    threshold_pcts: Sequence[int] = tuple(range(5, 100, 5)),
) -> DataFrame:
    """Compute the agreement rate between accepted matches and LLM answers at each threshold.

    A match is a valid substitute for a call only if the two agree. Each transfer is compared with its first
    usable answer. Transfers without one are excluded, as are thresholds that no match meets.
    """
    answers = first_calls(get_usable_answers(model_calls), "typology", "risk_level")
    thresholds_met = array(
        *(when(meets_threshold(pct / 100), pct) for pct in threshold_pcts)
    )
    count_exprs = {
        "match_count": count("*"),
        "same_typology": count_if(col("match.typology") == col("typology")),
        "same_risk_level": count_if(col("match.risk_level") == col("risk_level")),
    }
    return (
        matched.join(answers, "txn_id")
        .groupBy(thresholds_met.alias("reached"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumn("threshold_pct", explode(array_compact("reached")))
        .groupBy("threshold_pct")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn("agreement_pct", percent(col("same_typology"), col("match_count")))
    )


def threshold_sweep(
    matched: DataFrame,
    threshold_pcts: Sequence[int] = (30, 35, 40, 45, 50, 55, 60),
    call_limits: Sequence[int] = (15, CALL_LIMIT, 50),
    price_usd: float = PRICE_PER_CALL_USD,
) -> DataFrame:
    """Compute matches, calls, backlog and cost per threshold and call limit in one pass over `matched`."""
    per_batch = matched.groupBy("batch_number").agg(
        count_if(col("rule_no").isNull()).alias("undecided"),
        *(
            count_if(is_weak_match(pct / 100)).alias(f"weak_{pct}")
            for pct in threshold_pcts
        ),
    )
    scenarios = [
        struct(
            lit(pct).alias("threshold_pct"),
            lit(limit).alias("call_limit"),
            (F.sum("undecided") - F.sum(f"weak_{pct}")).alias("match_count"),
            F.sum(f"weak_{pct}").alias("escalated"),
            F.sum(least(f"weak_{pct}", lit(limit))).alias("llm_calls"),
        )
        for pct in threshold_pcts
        for limit in call_limits
    ]
    metrics = (
        per_batch.agg(array(*scenarios).alias("settings"))
        .select(inline("settings"))
        .fillna(0)
    )
    calls = col("llm_calls")
    return metrics.withColumns(
        {"over_cap": col("escalated") - calls, "actual_cost": calls * price_usd}
    )


def learning_gain(
    decisions: DataFrame,
    call_limit: int = CALL_LIMIT,
    price_usd: float = PRICE_PER_CALL_USD,
) -> DataFrame:
    """Compare LLM calls per batch with and without learning, and compute the cumulative savings.

    Only a run with learning enabled is needed: the no-learning baseline is derived from `weak_at_start`.
    """
    weak_at_start = col("weak_at_start")
    per_batch = decisions.groupBy("batch_number").agg(
        least(count_if(weak_at_start), lit(call_limit)).alias("calls_frozen"),
        count_if(was_llm_called()).alias("calls_learning"),
        count_if(weak_at_start & (col("escalated_to_llm") == 0)).alias("newly_matched"),
    )
    savings = per_batch.withColumn(
        "calls_spared", col("calls_frozen") - col("calls_learning")
    )
    running_totals = with_running_aggregates(
        savings, {"calls_spared": F.sum}, order_by=["batch_number"]
    )
    return running_totals.withColumn(
        "saved_so_far", col("calls_spared") * price_usd
    ).drop("calls_spared")


def entry_payoff(decisions: DataFrame) -> DataFrame:
    """Return the match count and `txn_id` range for each entry that resolved a transfer in a learning run.

    `rescued` counts transfers the initial knowledge base would have escalated, so it is 0 for its entries.
    """
    resolved_by_entry = col("rule_no").isNull() & (col("detection_status") == MATCHED)
    return (
        decisions.filter(resolved_by_entry)
        .groupBy("entry_id", "typology", "risk_level")
        .agg(
            count("*").alias("match_count"),
            count_if("weak_at_start").alias("rescued"),
            F.min("txn_id").alias("first_txn_id"),
            F.max("txn_id").alias("last_txn_id"),
        )
    )


def detection_quality(decisions: DataFrame) -> DataFrame:
    """Compute each route's hit rate and share of all known laundering from investigator labels."""
    route = coalesce(concat(lit("rule_"), "rule_no"), route_by_status())
    counts = decisions.groupBy(route.alias("route")).agg(*_label_counts())
    # There is only one route per rule or status, so it is safe to collect them into one row with the total.
    with_total = counts.agg(
        collect_list(struct("*")).alias("routes"), F.sum("laundering").alias("total")
    )
    rates = {
        "hit_rate": try_divide("laundering", "labelled"),
        "recall_share": try_divide("laundering", "total"),
    }
    return with_total.select(inline("routes"), "total").withColumns(rates).drop("total")


def _label_counts() -> list[Column]:
    label = col("is_laundering")
    return [
        count("*").alias("transfer_count"),
        count_if(label.isin(0, 1)).alias("labelled"),
        count_if(label == 1).alias("laundering"),
    ]
