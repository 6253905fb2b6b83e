"""Matching transfers against the knowledge base using embeddings from an external encoder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, get, posexplode, when

from txnscreen.index.segments import EntryIndex
from txnscreen.operators.matching import match_decision_columns, meets_threshold
from txnscreen.operators.vectors import (
    PRECOMPUTED_ENCODER,
    DIMENSIONS,
    filter_valid_embeddings,
)
from txnscreen.settings import MATCH_THRESHOLD


class VectorMatcher:
    """Exact nearest-neighbour search of `kb_entries` for transfers from `deduplicate_transfer_vectors`.

    Entries with invalid embeddings are ignored, and ties go to the lowest entry_id.
    """

    def __init__(
        self,
        kb_entries: DataFrame,
        threshold: float = MATCH_THRESHOLD,
        dimensions: int = DIMENSIONS,
    ) -> None:
        self.dimensions = dimensions
        self._entries = kb_entries
        self._threshold = threshold

    def decisions(self, encoded_df: DataFrame) -> DataFrame:
        """Return each transfer's nearest entry and document: matched if the threshold is met, else escalated."""
        matched_df = self._search(encoded_df, "document", "typology", "risk_level")
        return matched_df.withColumns(match_decision_columns(self._threshold)).select(
            "txn_id",
            "entry_id",
            col("match.document").alias("matched_doc"),
            "similarity",
            "detection_status",
            "typology",
            "risk_level",
        )

    def match(self, encoded_df: DataFrame) -> DataFrame:
        """Return txn_id and `match`: the nearest entry with its typology, risk level and unrounded similarity."""
        return self.with_match(encoded_df).select("txn_id", "match")

    def with_match(self, encoded_df: DataFrame) -> DataFrame:
        """Add `match` to the transfers, keeping all their columns."""
        return self._search(encoded_df, "typology", "risk_level").select(
            *encoded_df.columns, "match"
        )

    def top_entries(self, encoded_df: DataFrame, k: int) -> DataFrame:
        """Return each transfer's `k` nearest entries with rank and similarity, ignoring the threshold."""
        ranked_df = self._search(encoded_df, "typology", k=k).select(
            "txn_id", posexplode("neighbours")
        )
        return ranked_df.select("txn_id", (col("pos") + 1).alias("match_rank"), "col.*")

    def as_of_encoding(self, encoded_df: DataFrame) -> DataFrame:
        """Return each transfer's nearest entry among those known before the transfer was encoded."""
        matched_df = self._search(encoded_df, only_earlier=True)
        is_match = meets_threshold(self._threshold).alias("is_match")
        return matched_df.select(
            "txn_id", "match.entry_id", "match.similarity", is_match, "visible_entries"
        )

    def unmatched(self, encoded_df: DataFrame) -> DataFrame:
        """Return the txn_id and embedding of transfers for which no entry meets the threshold."""
        return (
            self._search(encoded_df)
            .filter(~meets_threshold(self._threshold))
            .select("txn_id", "embedding")
        )

    def usage(self, encoded_df: DataFrame) -> DataFrame:
        """Return the nearest count, match count and mean match similarity of every entry, even unused ones."""
        is_accepted = meets_threshold(self._threshold)
        usage_df = (
            self._search(encoded_df)
            .groupBy("match.entry_id")
            .agg(
                count("*").alias("nearest_count"),
                count_if(is_accepted).alias("match_count"),
                avg(when(is_accepted, col("match.similarity"))).alias(
                    "mean_similarity"
                ),
            )
        )
        entries_df = self._entries.select("entry_id", "typology", "entry_source")
        return entries_df.join(usage_df, "entry_id", "left").fillna(
            0, ["nearest_count", "match_count"]
        )

    def _search(
        self,
        encoded_df: DataFrame,
        *output_cols: str,
        k: int = 1,
        only_earlier: bool = False
    ) -> DataFrame:
        """Add each transfer's `k` nearest entries as `neighbours`, and the first of them as `match`."""
        columns = ["entry_id", *output_cols, "embedding"]
        if only_earlier:
            columns.append(col("learned_at").alias("visible_after"))
        index = EntryIndex(
            filter_valid_embeddings(self._entries, self.dimensions).select(*columns),
            PRECOMPUTED_ENCODER,
        )
        as_of = col("encoded_at") if only_earlier else None
        return index.search(encoded_df, col("embedding"), k, as_of).withColumn(
            "match", get("neighbours", 0)
        )
