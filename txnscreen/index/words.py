"""Route word-count queries to shards using an inverted index with prefix filtering (Bayardo et al., 2007).

The contribution of a query's most frequent words to cosine similarity is bounded both by their norm and by their
dot product with each word's maximum weight over all entries. While that bound is below the query's similarity
threshold (`floor`), any match must also contain one of the rarer words, which form the prefix. Only prefix words
are looked up, which avoids fetching postings for words that occur in nearly every description.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    map_from_arrays,
    sqrt,
    when,
)

from txnscreen.index.layout import BOUND_TOLERANCE, earliest_visibility
from txnscreen.operators.partitioning import materialize_lookup_table


class WordPostings:
    """An inverted index from words to shards, with each posting's maximum weight and earliest visibility.

    Args:
        entries: `shard`, `visible_after`, and a word-count `embedding`.
    """

    def __init__(self, entries: DataFrame) -> None:
        self._postings = materialize_lookup_table(
            _explode_words(entries, "shard", "visible_after")
            .groupBy("word", "shard")
            .agg(
                count("*").alias("holders"),
                F.max("weight").alias("top"),
                earliest_visibility(),
            )
        )
        word_stats = F.sum("holders").alias("holders"), F.max("top").alias("top")
        self._vocabulary = materialize_lookup_table(
            self._postings.groupBy("word").agg(*word_stats)
        )

    def shards_in_reach(self, probes: DataFrame) -> DataFrame:
        """Return the `shards` that may contain a visible match for each `row`, omitting rows with none.

        Args:
            probes: `row`, `as_of`, a similarity `floor` above `BOUND_TOLERANCE`, and the query `embedding`.
        """
        is_visible = col("visible_after").isNull() | (
            col("visible_after") < col("as_of")
        )
        weight = col("weight")
        return (
            self.prefixes(probes)
            .join(self._postings, "word")
            .filter(is_visible)
            .groupBy("row", "shard", "lacking")
            .agg(
                _cosine_upper_bound(
                    F.sum(weight * weight), F.sum(weight * col("top"))
                ).alias("bound")
            )
            .filter(col("bound") >= col("lacking"))
            .groupBy("row")
            .agg(collect_list("shard").alias("shards"))
        )

    def prefixes(self, probes: DataFrame) -> DataFrame:
        """Return each row's prefix words and weights, and the similarity the prefix must contribute (`lacking`)."""
        row_window = Window.partitionBy("row")
        weight = col("weight")
        cumulative = row_window.orderBy(desc("holders"), "word").rowsBetween(
            Window.unboundedPreceding, 0
        )
        bound = _cosine_upper_bound(
            F.sum(weight * weight).over(cumulative),
            F.sum(weight * col("top")).over(cumulative),
        )
        threshold = col("floor") - BOUND_TOLERANCE
        shortfall = col("short_by")
        return (
            _explode_words(probes, "row", "as_of", "floor")
            .join(self._vocabulary, "word")
            .withColumn("short_by", threshold - bound)
            .withColumn(
                "lacking",
                F.min(when(shortfall > 0, shortfall).otherwise(threshold)).over(
                    row_window
                ),
            )
            .filter(shortfall <= 0)
            .select("row", "as_of", "word", "weight", "lacking")
        )


def _cosine_upper_bound(squared_norm: Column, max_dot_product: Column) -> Column:
    """Bound the contribution of a subset of query words to the cosine similarity with any entry."""
    return least(sqrt(squared_norm), max_dot_product)


def _explode_words(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each `embedding` into one row per `word`, with its L2-normalized `weight`."""
    word_counts = map_from_arrays("embedding.words", "embedding.word_counts")
    exploded = df.select(
        *passthrough_cols,
        "embedding.vector_norm",
        explode(word_counts).alias("word", "count")
    )
    return exploded.select(
        *passthrough_cols, "word", (col("count") / col("vector_norm")).alias("weight")
    )
