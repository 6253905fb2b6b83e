"""Ordered rules that classify clear-cut transfers before any embedding or LLM call."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, isnan, lit, try_element_at, when

from txnscreen.functions.decisions import CLEAN, MATCHED

# Payments at or above this amount must be reported; structuring keeps them in the band just below.
REPORTING_THRESHOLD = 10_000
STRUCTURING_BAND = (9_000, 9_999)


def is_same_account() -> Column:
    return col("from_account").eqNullSafe(col("to_account"))


def is_same_bank() -> Column:
    return col("from_bank").eqNullSafe(col("to_bank"))


def cross_currency() -> Column:
    return ~col("payment_currency").eqNullSafe(col("receiving_currency"))


def is_just_below_threshold() -> Column:
    return col("amount_paid").between(*STRUCTURING_BAND)


def reaches_threshold() -> Column:
    """Check whether the amount is reportable. Excludes NaN, which Spark orders above every number."""
    return (col("amount_paid") >= REPORTING_THRESHOLD) & ~isnan("amount_paid")


@dataclass(frozen=True)
class Rule:
    """A predicate on a single transfer and the decision assigned when it matches."""

    condition: Callable[[], Column]
    detection_status: str
    typology: str
    risk_level: str
    rule_triggered: str


# Rules and their output values, in order of precedence. A rule's number is its 1-based position.
RULES = (
    Rule(
        condition=lambda: is_same_account() & is_same_bank(),
        detection_status=CLEAN,
        typology="Self-Transfer",
        risk_level="Low",
        rule_triggered="Self-transfer: same account and bank",
    ),
    Rule(
        condition=lambda: is_just_below_threshold() & ~is_same_bank(),
        detection_status=MATCHED,
        typology="Fan-Out Micro",
        risk_level="High",
        rule_triggered="Structuring: amount between 9000-9999 cross-bank",
    ),
    Rule(
        condition=lambda: cross_currency() & reaches_threshold(),
        detection_status=MATCHED,
        typology="Stack",
        risk_level="High",
        rule_triggered="Cross-currency large transfer above 10000",
    ),
    Rule(
        condition=cross_currency,
        detection_status=MATCHED,
        typology="Cycle",
        risk_level="Medium",
        rule_triggered="Cross-currency transaction",
    ),
)
RULE_COLUMNS = ("detection_status", "typology", "risk_level", "rule_triggered")


def _rule_match_columns() -> list[Column]:
    return [
        when(rule.condition(), number) for number, rule in enumerate(RULES, start=1)
    ]


@cache
def first_rule() -> Column:
    """Return the number of the first matching rule, or null if none matches."""
    return coalesce(*_rule_match_columns())


def matching_rule_numbers() -> Column:
    """Return an array with one element per rule: its number if it matches, otherwise null."""
    return array(*_rule_match_columns())


def rule_value(rule_no: Column, field_name: str) -> Column:
    """Look up `field_name` (one of `RULE_COLUMNS`) for rule `rule_no`; null if no rule matched."""
    return try_element_at(lit([getattr(rule, field_name) for rule in RULES]), rule_no)


def raises_alert(rule_no: Column) -> Column:
    """Check whether rule `rule_no` flags a transfer rather than clearing it."""
    return rule_no.isin(
        [
            number
            for number, rule in enumerate(RULES, start=1)
            if rule.detection_status != CLEAN
        ]
    )
