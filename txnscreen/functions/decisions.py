"""Constants and Column predicates for screening decisions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    try_element_at,
    upper,
    when,
)

# Valid detection_status values.
CLEAN = "CLEAN"
MATCHED = "RAG_MATCH"
ESCALATED = "LLM_ESCALATION"
ANALYZED = "LLM_ANALYZED"
FAILED = "LLM_ERROR"

# Valid risk_level values, most severe first.
RISK_LEVELS = ("Critical", "High", "Medium", "Low")
HIGH_RISK_LEVELS = ("Critical", "High")

# Typology assigned when the model cannot classify a transfer.
UNKNOWN = "UNKNOWN"

DECISION_COLUMNS = (
    "detection_status",
    "typology",
    "risk_level",
    "similarity",
    "rule_triggered",
    "escalated_to_llm",
    "llm_reasoning",
)

# Maps status to decision route for transfers not decided by a rule.
ROUTE_BY_STATUS = {
    MATCHED: "vector",
    ANALYZED: "model",
    FAILED: "model_failed",
    ESCALATED: "over_cap",
}


def has_status(*statuses: str) -> Column:
    """Check whether detection_status is in `statuses`, ignoring its case, which varies in older stores. Never null."""
    return coalesce(upper("detection_status").isin(*statuses), lit(False))


def is_flagged() -> Column:
    """Check whether the status is anything other than CLEAN. A null status counts as flagged."""
    return ~has_status(CLEAN)


def is_high_risk() -> Column:
    return col("risk_level").isin(*HIGH_RISK_LEVELS)


def is_escalated() -> Column:
    return col("escalated_to_llm").eqNullSafe(1)


def was_llm_called() -> Column:
    """Check whether the model was called, including calls that failed."""
    return col("detection_status").isin(ANALYZED, FAILED)


def is_unknown_typology() -> Column:
    return upper("typology") == UNKNOWN


def route_by_status() -> Column:
    """Look up detection_status in `ROUTE_BY_STATUS`, defaulting to 'other'."""
    route_map = create_map(
        *(lit(text) for pair in ROUTE_BY_STATUS.items() for text in pair)
    )
    return coalesce(try_element_at(route_map, upper("detection_status")), lit("other"))


def risk_badge() -> Column:
    """Return CRITICAL or HIGH for those risk levels (case-insensitive), and LOW otherwise."""
    level = lower("risk_level")
    return (
        when(level == "critical", "CRITICAL")
        .when(level == "high", "HIGH")
        .otherwise("LOW")
    )
