"""Validate stored decisions against the screening rules before they are used in reports.

Decisions can come from older versions, imports and manual edits. A decision that screening could not have
produced indicates a faulty writer, and would distort every count that includes it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, nvl, when

from txnscreen.functions import rules
from txnscreen.functions.decisions import (
    ANALYZED,
    CLEAN,
    ESCALATED,
    FAILED,
    MATCHED,
    has_status,
)
from txnscreen.functions.numbers import is_finite
from txnscreen.settings import MATCH_THRESHOLD
from txnscreen.sources.store import Store

# The remaining rules need the receiving currency, which is not available in every store.
_CHECKED_RULES = rules.RULES[:2]


def decision_error_reason(threshold: float = MATCH_THRESHOLD) -> Column:
    """Return a decision's first validation error, or null if it is valid.

    - bad_status: the status is missing or unknown. It is case-insensitive; all other text is compared exactly.
    - bad_rule: the decision contradicts the first checked rule that applies, or is clean although none applies.
    - bad_score: the similarity is missing, not finite, or on the wrong side of `threshold` for the status.
      Stored similarities are rounded, so a value equal to the threshold is valid for either side.
    - bad_flag: escalated_to_llm is missing, or contradicts the status.
    """
    is_resolved = has_status(CLEAN, MATCHED)
    is_escalated = has_status(ESCALATED, ANALYZED, FAILED)
    violates_rule = coalesce(
        *(
            when(rule.condition(), ~_is_consistent_with_rule(rule))
            for rule in _CHECKED_RULES
        )
    )
    similarity = col("similarity")
    score_matches_status = when(is_resolved, similarity >= threshold).otherwise(
        similarity <= threshold
    )
    return (
        when(~is_resolved & ~is_escalated, "bad_status")
        .when(nvl(violates_rule, has_status(CLEAN)), "bad_rule")
        .when(
            ~(is_finite(similarity) & score_matches_status).eqNullSafe(True),
            "bad_score",
        )
        .when(~col("escalated_to_llm").eqNullSafe(is_escalated.cast("int")), "bad_flag")
    )


def audit_decisions(
    store: Store, results: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Split `results` into the store's `faulty_decisions` (with a `reason` column) and `valid_decisions`.

    Rows are otherwise unchanged. Both tables are overwritten, so the job is idempotent. Returns the invalid rows.
    """
    validated = results.withColumn("reason", decision_error_reason(threshold))
    store.faulty_decisions.replace(validated.filter("reason IS NOT NULL"))
    store.valid_decisions.replace(validated.filter("reason IS NULL").drop("reason"))
    return store.faulty_decisions.read()


def _is_consistent_with_rule(rule: rules.Rule) -> Column:
    return (
        has_status(rule.detection_status)
        & col("typology").eqNullSafe(rule.typology)
        & col("risk_level").eqNullSafe(rule.risk_level)
    )
