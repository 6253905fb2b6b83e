"""The first two stages of screening: rule evaluation, then nearest-neighbour search of the knowledge base."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from txnscreen.functions import rules
from txnscreen.functions.decisions import ESCALATED, MATCHED
from txnscreen.functions.descriptions import transaction_text
from txnscreen.index.segments import EntryIndex
from txnscreen.operators.encoders import Encoder, with_query_column
from txnscreen.operators.nearest import TOLERANCE

SIMILARITY_DECIMALS = 4


def apply_rules(transfers: DataFrame) -> DataFrame:
    """Add `rule_no` and the decision columns of the first matching rule. All are null if no rule matches."""
    decision_cols = {
        name: rules.rule_value(col("rule_no"), name) for name in rules.RULE_COLUMNS
    }
    return transfers.withColumn("rule_no", rules.first_rule()).withColumns(
        decision_cols
    )


def get_rule_alerts(transfers: DataFrame) -> DataFrame:
    """Return the transfers flagged by a rule, with that rule's decision."""
    return apply_rules(transfers).filter(rules.raises_alert(col("rule_no")))


def describe_undecided(transfers: DataFrame) -> DataFrame:
    """Add `rule_no`, plus `transaction_text` where no rule matches, as only those transfers are embedded."""
    with_rule_df = transfers.withColumn("rule_no", rules.first_rule())
    return with_rule_df.withColumn(
        "transaction_text", when(col("rule_no").isNull(), transaction_text())
    )


class Matcher:
    """Finds the nearest knowledge base entry for rows with a `transaction_text`.

    Ties go to entries that were not learned here, ordered by entry_id, and then to the earliest learned.

    Args:
        entries_df: Knowledge base entries.
        encoder: The encoder used to embed the entries.
        visible_after: A column of `entries_df`. Each entry is hidden from rows at or before its value.
    """

    def __init__(
        self, entries_df: DataFrame, encoder: Encoder, visible_after: str | None = None
    ) -> None:
        self._encoder = encoder
        learned_no = coalesce("learned_no", lit(0)).alias("learned_no")
        visibility_cols = (
            [col(visible_after).alias("visible_after")] if visible_after else []
        )
        self._searched = [
            learned_no,
            "entry_id",
            "typology",
            "risk_level",
            "embedding",
            *visibility_cols,
        ]
        self._index = EntryIndex(entries_df.select(self._searched), encoder)

    def add(self, entries_df: DataFrame) -> None:
        """Add entries to the index for subsequent searches, without rereading the existing ones."""
        self._index.add(entries_df.select(self._searched))

    def free_superseded(self) -> None:
        """Release index data superseded by `add`. Searches started before that `add` must have finished."""
        self._index.free_superseded()

    def match(self, rows: DataFrame) -> DataFrame:
        """Add `match` (the nearest entry and its similarity, or null) and the `entries_seen` count."""
        rows = with_query_column(rows, self._encoder)
        results_df = self._index.search(rows, col(self._encoder.query_column))
        nearest = get("neighbours", 0)
        visible_count = col("visible_entries")
        return results_df.select(
            *rows.columns, nearest.alias("match"), visible_count.alias("entries_seen")
        )

    def improve(self, matched_df: DataFrame, as_of: str | None = None) -> DataFrame:
        """Update rows that were matched against earlier entries, without searching those entries again."""
        if self._index.size == 0:
            return matched_df
        query = col(self._encoder.query_column)
        as_of_col = col(as_of) if as_of else None
        current = col("match")
        candidate = get("neighbours", 0)
        results_df = self._index.search(
            matched_df, query, as_of=as_of_col, floor=current["similarity"]
        )
        is_better = current.isNull() | (
            candidate["similarity"] > current["similarity"] + TOLERANCE
        )
        updates = {
            "match": when(is_better, candidate).otherwise(current),
            "entries_seen": col("entries_seen") + col("visible_entries"),
        }
        return results_df.withColumns(updates).select(*matched_df.columns)


def meets_threshold(threshold: float) -> Column:
    """Return whether the unrounded similarity of `match` meets the threshold. Never null."""
    return (col("match.similarity") >= threshold - TOLERANCE).eqNullSafe(True)


def is_weak_match(threshold: float) -> Column:
    """Return whether a transfer has neither a matching rule nor an entry that meets the threshold."""
    return col("rule_no").isNull() & ~meets_threshold(threshold)


def match_decision_columns(threshold: float) -> dict[str, Column]:
    """Return decision columns based on `match` alone. Weak matches still report the entry and similarity."""
    is_accepted = meets_threshold(threshold)
    return {
        "entry_id": col("match.entry_id"),
        "similarity": F.round("match.similarity", SIMILARITY_DECIMALS),
        "detection_status": when(is_accepted, MATCHED).otherwise(ESCALATED),
        "typology": when(is_accepted, col("match.typology")),
        "risk_level": when(is_accepted, col("match.risk_level")),
    }


@cache
def decision_before_model(threshold: float) -> dict[str, Column]:
    """Return decision columns based on `rule_no` if it is set, falling back to `match`."""
    rule_no = col("rule_no")
    match_cols = match_decision_columns(threshold)
    rule_cols = {name: rules.rule_value(rule_no, name) for name in rules.RULE_COLUMNS}
    rule_cols["similarity"] = lit(1.0)
    decision_cols = {
        name: when(rule_no.isNotNull(), value).otherwise(match_cols.get(name))
        for name, value in rule_cols.items()
    }
    return (
        match_cols
        | decision_cols
        | {"escalated_to_llm": is_weak_match(threshold).cast("int")}
    )
