"""Queries for filtering and inspecting stored decisions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    col,
    count,
    count_if,
    explode,
    lit,
    nvl,
    size,
    struct,
    when,
)

from txnscreen.functions.decisions import is_escalated, was_llm_called
from txnscreen.functions.descriptions import transaction_text
from txnscreen.functions.strings import strip
from txnscreen.operators.ordered import with_row_number
from txnscreen.scratch import materialize

# Columns shown in the explorer, in display order.
DISPLAY_COLUMNS = (
    "result_id",
    "ts",
    "from_bank",
    "from_account",
    "to_bank",
    "to_account",
    "amount_paid",
    "payment_currency",
    "payment_format",
    "detection_status",
    "risk_level",
    "typology",
    "similarity",
    "rule_triggered",
    "escalated_to_llm",
)
# Placeholder for escalated decisions with null or empty reasoning.
NO_REASONING = "No reasoning recorded."
# Maps each filterable column to the selection field that lists its allowed values.
FACETS = {
    "risk_level": "risk_levels",
    "detection_status": "statuses",
    "typology": "typology_names",
}


@dataclass(frozen=True)
class Selection:
    """An analyst's filter criteria, combined with AND. Empty lists are ignored."""

    risk_levels: Sequence[str] = ()
    statuses: Sequence[str] = ()
    typology_names: Sequence[str] = ()
    llm_only: bool = False

    def condition(self) -> Column:
        predicate = is_escalated() if self.llm_only else lit(True)
        for column, field_name in FACETS.items():
            if selected_values := getattr(self, field_name):
                predicate &= col(column).isin(*selected_values)
        return predicate


def filter_decisions(results: DataFrame, selection: Selection) -> DataFrame:
    """Return the decisions that match `selection`, keeping the display columns present in `results`."""
    available = results.columns
    return results.filter(selection.condition()).select(
        *(name for name in DISPLAY_COLUMNS if name in available)
    )


def escalated_reasoning(results: DataFrame, result_id: int | None = None) -> DataFrame:
    """Return the LLM reasoning for escalated decisions, optionally filtered by `result_id`."""
    predicate = (
        is_escalated()
        if result_id is None
        else is_escalated() & (col("result_id") == result_id)
    )
    return results.filter(predicate).select(*_reasoning_columns())


def selection_reasoning(results: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the LLM reasoning for each escalated decision, once per saved selection that it matches.

    Selections are joined to the distinct facet combinations to build a materialized lookup table.
    Decisions are then joined to that table, so reasoning is never copied for non-matching selections.
    """
    escalated = results.filter(is_escalated()).withColumn("facets", struct(*FACETS))
    facet_keys = _explode_facet_combinations(
        escalated.select("facets", *FACETS).distinct()
    )
    lookup = facet_keys.join(
        _explode_selection_combinations(selections), "combination"
    ).select("facets", "filter_id")
    return escalated.join(materialize(lookup), "facets").select(
        "filter_id", *_reasoning_columns()
    )


def _reasoning_columns() -> list[Column | str]:
    reasoning = when(col("llm_reasoning") != "", col("llm_reasoning")).otherwise(
        NO_REASONING
    )
    return ["result_id", "txn_id", "detection_status", reasoning.alias("reasoning")]


def evidence(results: DataFrame, entries: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the evidence for each stored decision, without rerunning matching or LLM calls.

    `transaction_text` describes the transfer. `entry_id`, `matched_doc` and `learned_from` come from the
    nearest entry at screening time, even if it was below the match threshold. Rule-based decisions have no
    entry and an empty document. `raw_response` is the reply used by the run, stripped of surrounding
    whitespace. It is empty if the call failed and null if no call was made.
    """
    # Few decisions involve an LLM call, so shuffle only those for the join with the replies.
    llm_called = was_llm_called().eqNullSafe(True)
    raw_response = nvl(strip(col("reply")), lit("")).alias("raw_response")
    responses = replies.select("run_id", "txn_id", raw_response)
    with_responses = results.filter(llm_called).join(
        responses, ["run_id", "txn_id"], "left"
    )
    decisions = with_responses.unionByName(
        results.filter(~llm_called), allowMissingColumns=True
    )

    matched_doc = when(col("rule_triggered").isNotNull(), "").otherwise(col("document"))
    return decisions.join(
        entries.select("entry_id", "document", "learned_from"), "entry_id", "left"
    ).select(
        "result_id",
        "txn_id",
        "detection_status",
        "typology",
        "rule_triggered",
        transaction_text().alias("transaction_text"),
        "entry_id",
        "similarity",
        matched_doc.alias("matched_doc"),
        "learned_from",
        "raw_response",
    )


def filter_options(results: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each facet, numbered in code point order."""
    values = (
        results.unpivot([], list(FACETS), "column_name", "option_value")
        .dropna()
        .distinct()
    )
    ranked = with_row_number(
        values, "list_order", order_by=["option_value"], partition_by=["column_name"]
    )
    return ranked.withColumn("list_order", col("list_order").cast("int"))


def selection_counts(results: DataFrame, selections: DataFrame) -> DataFrame:
    """Count each saved selection's matching decisions, the escalated subset, and the overall total.

    To avoid evaluating every selection against every decision, counts are pre-aggregated by facet
    combination, with null as a wildcard, and then joined to each selection's combinations.
    """
    facet_counts = results.groupBy(*FACETS).agg(
        count("*").alias("shown"), count_if(is_escalated()).alias("shown_escalated")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("shown", "shown_escalated")]
    combination_counts = (
        _explode_facet_combinations(facet_counts).groupBy("combination").agg(*sum_exprs)
    )
    counts = _explode_selection_combinations(selections).join(
        combination_counts, "combination"
    )
    return (
        selections.join(
            counts.groupBy("filter_id").agg(*sum_exprs), "filter_id", "left"
        )
        .fillna(0, ["shown", "shown_escalated"])
        .select(
            "filter_id",
            when(col("llm_only"), col("shown_escalated"))
            .otherwise(col("shown"))
            .alias("shown"),
            "shown_escalated",
            results.agg(count("*")).scalar().alias("total"),
        )
    )


def _wildcard_array() -> Column:
    return array(lit(None).cast("string"))


def _explode_facet_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into every `combination` of its facet values and null wildcards."""
    for column in FACETS:
        df = df.withColumn(
            column, explode(array_union(array(column), _wildcard_array()))
        )
    return df.withColumn("combination", struct(*FACETS))


def _explode_selection_combinations(selections: DataFrame) -> DataFrame:
    """Explode selections into (`filter_id`, `combination`) rows, mutually exclusive within a selection."""
    for column, field_name in FACETS.items():
        selected_values = array_except(field_name, _wildcard_array())
        facet_values = when(size(field_name) > 0, selected_values).otherwise(
            _wildcard_array()
        )
        selections = selections.withColumn(column, explode(facet_values))
    return selections.select("filter_id", struct(*FACETS).alias("combination"))
