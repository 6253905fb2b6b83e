"""Merge the findings of all detectors into one watchlist of accounts to review."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    col,
    collect_set,
    inline,
    lit,
    nullif,
    struct,
    try_element_at,
    xxhash64,
)

from txnscreen.functions.decisions import RISK_LEVELS
from txnscreen.operators.matching import get_rule_alerts
from txnscreen.operators.sieve import BloomFilter

# Detectors whose findings contain accounts, mapped to their typology and account column prefixes.
ACCOUNT_DETECTORS = {
    "fan_out_days": ("Fan-Out", ["from"]),
    "structuring_bursts": ("Fan-Out Micro", ["from"]),
    "fan_in_peaks": ("Fan-In", ["to"]),
    "slow_aggregation": ("Fan-In Aggregation", ["to"]),
    "scatter_gather": ("Scatter-Gather", ["origin", "collector"]),
}
# Detectors whose findings flag the sender of their first transfer, mapped to their typology.
FIRST_SENDER_DETECTORS = {
    "stack_chains": "Stack",
    "money_cycles": "Cycle",
    "rapid_cycles": "Rapid Cycle",
}

_ACCOUNT_KEYS = ["bank", "account"]


def watchlist(
    findings: Mapping[str, DataFrame], transfers: DataFrame, typologies: DataFrame
) -> DataFrame:
    """Return one row per account flagged by a detector.

    Each row has the finding count, the sorted distinct typologies, their most severe risk level in the
    catalogue (null if none), and whether a rule flags a transfer from or to the account. Findings and
    alerts are both aggregated by account before the join, so high-volume accounts do not skew it.

    Args:
        findings: Detector results, keyed by detector name.
        transfers: The transfers that the detectors ran on.
        typologies: The typology catalogue.
    """
    typology_counts = (
        _extract_flagged_accounts(findings, transfers)
        .groupBy(*_ACCOUNT_KEYS, "typology")
        .count()
    )
    risk_levels = lit(list(RISK_LEVELS))
    risk_rank = nullif(array_position(risk_levels, col("risk_level")), lit(0)).cast(
        "int"
    )
    severities = typologies.groupBy("typology").agg(F.min(risk_rank).alias("severity"))
    account_summary = (
        typology_counts.join(severities, "typology", "left")
        .groupBy(*_ACCOUNT_KEYS)
        .agg(
            F.sum("count").alias("finding_count"),
            array_sort(collect_set("typology")).alias("typology_names"),
            try_element_at(risk_levels, F.min("severity")).alias("risk_level"),
        )
    )
    alerted_accounts = (
        get_rule_alerts(transfers).select(_explode_accounts("from", "to")).distinct()
    )
    joined = account_summary.join(
        alerted_accounts.withColumn("rule_flagged", lit(True)), _ACCOUNT_KEYS, "left"
    )
    return joined.fillna({"rule_flagged": False})


def _extract_flagged_accounts(
    findings: Mapping[str, DataFrame], transfers: DataFrame
) -> DataFrame:
    """Return one (bank, account, typology) row per finding and flagged account."""
    account_dfs = [
        findings[detector].select(
            _explode_accounts(*prefixes), lit(typology).alias("typology")
        )
        for detector, (typology, prefixes) in ACCOUNT_DETECTORS.items()
    ]
    first_txn_dfs = [
        findings[detector].select(
            col("first_txn_id").alias("txn_id"), lit(typology).alias("typology")
        )
        for detector, typology in FIRST_SENDER_DETECTORS.items()
    ]
    senders = transfers.select("txn_id", "from_bank", "from_account").toDF(
        "txn_id", *_ACCOUNT_KEYS
    )
    first_txns = reduce(DataFrame.union, first_txn_dfs)
    txn_hash = xxhash64(col("txn_id").cast("bigint"))
    senders = BloomFilter(first_txns.select(txn_hash)).keep(senders, txn_hash)
    first_senders = senders.join(first_txns, "txn_id").drop("txn_id")
    return reduce(DataFrame.unionByName, account_dfs, first_senders)


def _explode_accounts(*prefixes: str) -> Column:
    """Return a generator column that emits one (bank, account) row per column prefix."""
    accounts = [
        struct(*(col(f"{prefix}_{key}").alias(key) for key in _ACCOUNT_KEYS))
        for prefix in prefixes
    ]
    return inline(array(*accounts))
