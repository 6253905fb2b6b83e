"""Rank the documents in an index against a table of queries.

Term weights are computed over the whole corpus. Posting lists for the query terms are sharded by document.
Each (shard, query block) pair is evaluated in one task, which emits only its top-k documents per query.
This avoids skew: neither a frequent term nor a query collects all its documents in one partition.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    row_number,
    size,
)
from pyspark.sql.types import StructType

from txnscreen.llm.search.evaluation import ScoredPostingList, top_k_documents
from txnscreen.llm.search.postings import POSTING_DTYPE, split_terms
from txnscreen.llm.text.batches import map_column, sanitized_text
from txnscreen.llm.text.words import (
    as_lists,
    expand_ranges,
    counts_to_offsets,
    get_bytes_and_offsets,
)
from txnscreen.operators.partitioning import (
    group_by_tile,
    explode_buckets,
    materialize_lookup_table,
    hash_bucket,
)
from txnscreen.scratch import materialize_with_metrics

# These limit task memory and control how posting lists are traversed. They do not affect results.
POSTINGS_PER_SHARD = 3_000_000
TERMS_PER_BLOCK = 100_000
SHORT_LIST_SHARE = 1 / 16


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores and ties do not depend on summation order.

    A term adds its weight (1000 * idf) times 10**6 * tf / (tf + k1 * (1 - b + b * relative length)).

    Attributes:
        k1_tenths: Term frequency saturation parameter k1, in tenths. Higher values saturate more slowly.
        b_percent: Document length normalization parameter b, as a percentage.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, df: Column, documents: int) -> Column:
        return floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))

    def damping(self, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """Return the denominator's length normalization term times 1000. Python ints prevent overflow."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * documents) // terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    def scores(self, weight: int, tf: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return weight * (10**9 * tf // (1000 * tf + damping))


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the exact top `k` documents per query as `query_id`, 1-based `rank`, `doc_id` and `score`.

    A query consists of the distinct terms in the full `text` of all rows with its `query_id`; null is a valid
    ID. Only positive scores are returned, so a null or empty query, or an empty index, produces no rows. Ties
    are broken by ascending `doc_id` with nulls last, and duplicate documents are ranked separately.

    Args:
        index: The result of `build_index`.
        queries: Rows with `query_id` and `text`. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    headers = index.filter("term IS NULL")
    posting_lists = index.filter("term IS NOT NULL")
    segment_length = aggregate("lengths", lit(0).cast("long"), lambda acc, x: acc + x)
    num_segments, num_docs, total_terms = headers.agg(
        F.count("*"), F.sum(size("doc_ids")), F.sum(segment_length)
    ).first()
    query_terms, num_blocks = _build_query_term_blocks(queries)

    matched_lists = posting_lists.join(
        materialize_lookup_table(query_terms.select("term").distinct()),
        "term",
        "left_semi",
    )
    weights = materialize_lookup_table(
        query_terms.select("block", "term")
        .distinct()
        .join(matched_lists.groupBy("term").agg(F.sum("df").alias("holders")), "term")
        .withColumn("weight", scoring.weight(col("holders"), num_docs or 0))
    )
    (max_block_postings,) = (
        weights.groupBy("block").sum("holders").agg(F.max("sum(holders)")).first()
    )
    required_shards = math.ceil(
        ((max_block_postings or 0) + (num_docs or 0)) / POSTINGS_PER_SHARD
    )
    num_shards = max(
        min(
            num_segments,
            max(required_shards, index.sparkSession.sparkContext.defaultParallelism),
        ),
        1,
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _Shard(shard, scoring, num_docs, total_terms).best(block, k)

    block_index_rows = posting_lists.join(weights.drop("holders"), "term").unionByName(
        headers.withColumn("block", explode_buckets(num_blocks)),
        allowMissingColumns=True,
    )
    tile = col("block") * num_shards + pmod("segment", lit(num_shards))
    sides = block_index_rows, query_terms.withColumn(
        "segment", explode_buckets(num_shards)
    )
    shard_side, query_side = (
        group_by_tile(side.withColumn("tile", tile), num_blocks * num_shards)
        for side in sides
    )
    schema = (
        StructType([query_terms.schema["query_id"]])
        .add("doc_id", "long")
        .add("score", "long")
    )

    rank_window = Window.partitionBy("query_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return (
        shard_side.cogroup(query_side)
        .applyInArrow(search_shard, schema)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _build_query_term_blocks(queries: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (`query_id`, `term`) rows with each query's `block`, and the number of blocks."""

    def tokenize(texts: pa.Array) -> pa.Array:
        tokens = split_terms(texts)
        return as_lists(
            tokens.offsets, tokens.distinct.cast(pa.string()).take(tokens.codes)
        )

    term = explode(map_column(sanitized_text(), "array<string>", tokenize)).alias(
        "term"
    )
    query_terms, count = materialize_with_metrics(
        queries.select("query_id", term).distinct(), F.count("*")
    )
    num_blocks = max(math.ceil(count / TERMS_PER_BLOCK), 1)
    return (
        query_terms.withColumn("block", hash_bucket(num_blocks, "query_id")),
        num_blocks,
    )


class _Shard:
    """Segments merged in memory on an executor, with documents numbered in tie-breaking order."""

    def __init__(
        self, rows: pa.Table, scoring: Bm25, documents: int, terms: int
    ) -> None:
        headers = rows.filter(rows["term"].is_null())
        posting_lists = rows.filter(rows["term"].is_valid())
        doc_ids = pc.list_flatten(headers["doc_ids"]).combine_chunks()
        doc_order = pc.sort_indices(doc_ids).to_numpy()
        self._doc_ids = doc_ids.take(doc_order)
        self._lists = {}
        if not len(posting_lists):
            return

        doc_numbers = np.argsort(doc_order).astype(np.int32)
        damping = scoring.damping(
            pc.list_flatten(headers["lengths"]).to_numpy()[doc_order], documents, terms
        )
        doc_offsets = counts_to_offsets(
            pc.list_value_length(headers["doc_ids"]).to_numpy()
        )
        doc_offsets = doc_offsets[
            pc.index_in(posting_lists["segment"], headers["segment"]).to_numpy()
        ]
        postings = get_bytes_and_offsets(posting_lists["postings"].combine_chunks())[
            0
        ].view(POSTING_DTYPE)
        doc_freqs = posting_lists["df"].to_numpy()
        posting_offsets = counts_to_offsets(doc_freqs)
        weights = posting_lists["weight"].to_numpy()
        term_rows = pa.table(
            {"term": posting_lists["term"], "row": np.arange(len(posting_lists))}
        )
        for term, row_indices in zip(
            *_collect_list_by_key(term_rows, "term", "row").to_pydict().values()
        ):
            term_postings = postings[
                expand_ranges(posting_offsets[row_indices], doc_freqs[row_indices])
            ]
            term_docs = doc_numbers[
                np.repeat(doc_offsets[row_indices], doc_freqs[row_indices])
                + term_postings["place"]
            ]
            scores = scoring.scores(
                weights[row_indices[0]],
                term_postings["tf"].astype(np.int64),
                damping[term_docs],
            )
            posting_order = np.argsort(term_docs, kind="stable")
            self._lists[term] = ScoredPostingList.of(
                term_docs[posting_order], scores[posting_order]
            )

    def best(self, block: pa.Table, k: int) -> pa.Table:
        """Return this shard's top `k` documents for each query in `block`."""
        queries = _collect_list_by_key(block, "query_id", "term")
        max_short_length = SHORT_LIST_SHARE * len(self._doc_ids)
        hits = []
        for query_index, terms in enumerate(queries["term_list"].to_pylist()):
            posting_lists = [self._lists[term] for term in terms if term in self._lists]
            hits += [
                (query_index, *hit)
                for hit in top_k_documents(posting_lists, k, max_short_length)
            ]
        query_indices, doc_numbers, scores = np.array(hits, np.int64).reshape(-1, 3).T
        columns = (
            queries["query_id"].take(query_indices),
            self._doc_ids.take(doc_numbers),
            scores,
        )
        return pa.table(columns, ["query_id", "doc_id", "score"])


def _collect_list_by_key(rows: pa.Table, key: str, value: str) -> pa.Table:
    """Group by `key` and collect the `value` column into lists."""
    return (
        rows.group_by(key, use_threads=False)
        .aggregate([(value, "list")])
        .select([key, f"{value}_list"])
    )
