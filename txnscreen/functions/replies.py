"""Parse LLM replies and validate them for inclusion in the knowledge base."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    replace,
    substring_index,
    when,
)

from txnscreen.functions.decisions import ANALYZED, FAILED, UNKNOWN, is_unknown_typology
from txnscreen.functions.strings import strip, strip_start

# Maps each reply field to the tag that starts its line and the default used when that line is missing.
REPLY_FIELDS = {
    "typology": ("TYPOLOGY:", UNKNOWN),
    "risk_level": ("RISK_LEVEL:", "Medium"),
    "llm_reasoning": ("REASONING:", ""),
}
# Prepended to the error text in `llm_reasoning` when a call fails.
FAILURE_PREFIX = "LLM call failed: "

ANSWER_COLUMNS = ("detection_status", *REPLY_FIELDS)
USABLE = "usable"


def _extract_tagged_value(lines: Column, tag: str, default: str) -> Column:
    """Extract the value from the last line starting with `tag`. Every line must be preceded by a newline."""
    marker = f"\n{tag}"
    rest_of_line = substring_index(substring_index(lines, marker, -1), "\n", 1)
    return when(
        lines.contains(marker), strip(replace(rest_of_line, lit(tag)))
    ).otherwise(default)


@cache
def answer_columns() -> dict[str, Column]:
    """Parse `ANSWER_COLUMNS` from the `reply` and `error_text` columns. A null reply means the call failed."""
    is_failed = col("reply").isNull()
    lines = concat(lit("\n"), strip_start(col("reply")))
    fields = {
        name: _extract_tagged_value(lines, tag, default)
        for name, (tag, default) in REPLY_FIELDS.items()
    }
    failure_message = concat_ws("", lit(FAILURE_PREFIX), "error_text")
    fields["llm_reasoning"] = when(is_failed, failure_message).otherwise(
        fields["llm_reasoning"]
    )
    return {"detection_status": when(is_failed, FAILED).otherwise(ANALYZED), **fields}


@cache
def gate_outcome() -> Column:
    """Return 'usable' if an answer qualifies for the knowledge base, otherwise the first rejection reason.

    Failure is checked first: a failed call also parses as UNKNOWN, but says nothing about the transfer.
    """
    return (
        when(col("detection_status") == FAILED, "failed")
        .when(is_unknown_typology(), "unknown")
        .when(col("typology") == "", "no_typology")
        .when(col("llm_reasoning") == "", "no_reasoning")
        .otherwise(USABLE)
    )


def is_usable() -> Column:
    return gate_outcome() == USABLE
