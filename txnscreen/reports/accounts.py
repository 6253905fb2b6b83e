"""Transfer alerts aggregated by account and bank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from txnscreen.functions import rules
from txnscreen.functions.decisions import is_flagged, is_high_risk, is_unknown_typology
from txnscreen.functions.numbers import is_finite, percent
from txnscreen.operators.matching import get_rule_alerts

# A HyperLogLog sketch with 2^15 registers has a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15


def get_latest_decisions(results: DataFrame) -> DataFrame:
    """Return the latest stored decision per transfer. Each task drops its older rows before the shuffle."""
    recency_rank = row_number().over(
        Window.partitionBy("txn_id").orderBy(desc("result_id"))
    )
    return (
        results.withColumn("_age", recency_rank).filter(col("_age") == 1).drop("_age")
    )


def risk_profiles(results: DataFrame) -> DataFrame:
    """Return one row per sending account with a currently flagged transfer, for account-level review."""
    account_keys = ["from_bank", "from_account"]
    flagged = is_flagged()
    flagged_with_known_typology = (
        flagged & (col("typology") != "") & ~is_unknown_typology()
    )
    typology_counts = (
        get_latest_decisions(results)
        .dropna(subset=account_keys)
        .groupBy(
            *account_keys,
            when(flagged_with_known_typology, col("typology")).alias("typology"),
        )
        .agg(
            count("*").alias("screened"),
            count_if(flagged).alias("flagged"),
            count_if(flagged & is_high_risk()).alias("high_risk"),
            F.max(when(flagged, col("ts"))).alias("last_flagged_ts"),
        )
    )
    frequency_sort_key = when(
        col("typology").isNotNull(), struct(-col("flagged"), "typology")
    )
    profiles = typology_counts.groupBy(*account_keys).agg(
        *(F.sum(name).alias(name) for name in ("screened", "flagged", "high_risk")),
        F.min(frequency_sort_key)["typology"].alias("top_typology"),
        F.max("last_flagged_ts").alias("last_flagged_ts"),
    )
    return profiles.filter(col("flagged") > 0)


def bank_corridors(transfers: DataFrame) -> DataFrame:
    """Return the flagged amount and share of flagged transfers per bank pair and currency with rule alerts."""
    corridor_keys = ["from_bank", "to_bank", "payment_currency"]
    flagged = rules.raises_alert(rules.first_rule())
    amount = col("amount_paid")
    flagged_amount = when(flagged & is_finite(amount) & (amount > 0), amount).otherwise(
        0.0
    )
    counts = (
        transfers.dropna(subset=corridor_keys)
        .groupBy(*corridor_keys)
        .agg(
            count("*").alias("transfer_count"),
            count_if(flagged).alias("flagged"),
            percent(count_if(flagged), count("*")).alias("flagged_pct"),
            F.sum(flagged_amount).alias("flagged_paid"),
        )
    )
    return counts.filter(col("flagged") > 0)


def flagged_senders(transfers: DataFrame) -> DataFrame:
    """Count alerts and estimate distinct senders per rule typology, daily and overall (labelled 'all').

    The overall estimate merges the daily HyperLogLog sketches, so the transfers are scanned only once.
    """
    daily_sketches = (
        get_rule_alerts(transfers.dropna(subset=["ts", "from_bank", "from_account"]))
        .groupBy("typology", col("ts").cast("date").alias("day"))
        .agg(
            count("*").alias("alert_count"),
            hll_sketch_agg(
                xxhash64("from_bank", "from_account"), _HLL_LG_CONFIG_K
            ).alias("sketch"),
        )
    )
    period_labels = explode(array(col("day").cast("string"), lit("all")))
    return (
        daily_sketches.withColumn("period_label", period_labels)
        .groupBy("typology", "period_label")
        .agg(
            F.sum("alert_count").alias("alert_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("senders"),
        )
    )
