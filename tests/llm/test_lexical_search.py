"""Tests for the inverted index and BM25 ranking, using brute-force scoring as the reference. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import DOCUMENTS_SCHEMA, make_doc, make_edge_case_documents, prose
from tests.support.rows import assert_same_rows, frame, get_query_plan, values
from txnscreen.llm.search import evaluation, ranking
from txnscreen.llm.search.evaluation import ScoredPostingList, top_k_documents
from txnscreen.llm.search.postings import build_index
from txnscreen.llm.search.ranking import Bm25, search
from txnscreen.llm.text import batches
from txnscreen.operators import partitioning

QUERIES_SCHEMA = "query_id string, text string"


def extract_terms(text) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def rank_bm25_reference(docs, queries, k=10, k1_tenths=8, b_percent=90) -> list[dict]:
    doc_term_freqs = [
        (row["doc_id"], tf)
        for row in docs
        if (tf := Counter(extract_terms(row["text"])))
    ]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    terms_by_query, rows = defaultdict(set), []
    for query_id, text in queries:
        terms_by_query[query_id].update(extract_terms(text))
    for query_id, terms in terms_by_query.items():
        hits = []
        for doc_id, tf in doc_term_freqs:
            length_norm = (
                100
                - b_percent
                + b_percent * tf.total() * len(doc_term_freqs) // total_terms
            )
            score = sum(
                math.floor(
                    1000
                    * math.log(
                        (2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1)
                    )
                )
                * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))
                for term in terms & tf.keys()
            )
            hits += [(-score, doc_id is None, doc_id)] * (score > 0)
        rows += [
            {"query_id": query_id, "rank": rank, "doc_id": doc_id, "score": -score}
            for rank, (score, _, doc_id) in enumerate(sorted(hits)[:k], 1)
        ]
    return rows


def make_queries_df(spark, queries):
    return frame(
        spark,
        QUERIES_SCHEMA,
        [{"query_id": query_id, "text": text} for query_id, text in queries],
    )


def make_skewed_corpus() -> tuple[list[dict], list[tuple]]:
    """Return (docs, queries), where docs have unordered IDs, one term in common, and a third are duplicate texts."""
    texts = [
        f"The {prose(n if n % 3 else 0, 5 + (n % 40 if n % 3 else 0))}"
        for n in range(900)
    ]
    docs = [
        make_doc(doc_id, text)
        for doc_id, text in zip(random.Random(0).sample(range(-99, 9999), 900), texts)
    ]
    queries = [(f"q{n}", prose(-n, n)) for n in range(1, 25)]
    return docs, [
        *queries,
        ("copy", texts[0]),
        ("everywhere", "THE, the!"),
        ("nowhere", "zzz"),
    ]


def test_ranking_matches_brute_force(spark):
    docs, queries = make_skewed_corpus()
    result_df = search(
        build_index(frame(spark, DOCUMENTS_SCHEMA, docs)),
        make_queries_df(spark, queries),
    )
    assert_same_rows(result_df, rank_bm25_reference(docs, queries))
    assert "WindowGroupLimit" in get_query_plan(result_df)


def test_results_are_independent_of_index_and_query_partitioning(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(ranking, "POSTINGS_PER_SHARD", 700)
    monkeypatch.setattr(ranking, "TERMS_PER_BLOCK", 100)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", -1)
    docs, queries = make_skewed_corpus()
    first_index, second_index = (
        build_index(frame(spark, DOCUMENTS_SCHEMA, batch), 1000)
        for batch in (docs[:500], docs[500:])
    )
    index = first_index.union(second_index)

    result_df = search(
        index, make_queries_df(spark, queries), k=3, scoring=Bm25(12, 75)
    )

    assert_same_rows(result_df, rank_bm25_reference(docs, queries, 3, 12, 75))
    assert max(values(index.filter("term = 'the'"), "df")) < len(docs) / 8


def test_handles_edge_case_inputs_and_extra_columns(spark):
    docs = [*make_edge_case_documents(), make_doc(200, "Éa ÉA éa_b\x00c 💡")]
    queries = [
        ("a", prose(0, 80)),
        ("a", "46"),
        (None, prose("no id")),
        ("null", None),
        ("empty", ""),
    ]
    queries += (
        ("long", prose("long", 50_000)),
        ("one word", "a" * 200_000),
        ("case", "ÉA 💡 C"),
    )
    extra_columns = dict.fromkeys(
        ("term", "segment", "score", "rank", "block", "tile", "df"), lit("x")
    )
    index = build_index(frame(spark, DOCUMENTS_SCHEMA, docs).withColumns(extra_columns))
    result_df = search(
        index, make_queries_df(spark, queries).withColumns(extra_columns)
    )
    assert_same_rows(result_df, rank_bm25_reference(docs, queries))


def test_handles_corpus_exceeding_segment_capacity(spark):
    text_col = when(col("id") == 299_999, "a rare").otherwise("a").alias("text")
    docs_df = spark.range(300_000, numPartitions=3).select(
        col("id").alias("doc_id"), text_col
    )
    result_df = search(build_index(docs_df), make_queries_df(spark, [("q", "a rare")]))
    assert values(result_df, "rank", "doc_id") == [(1, 299_999)]


@pytest.mark.parametrize(
    ("texts", "queries"), [([None, "?"], [("q", "word")]), (["word"], [])]
)
def test_returns_empty_when_documents_or_queries_have_no_terms(spark, texts, queries):
    index = build_index(
        frame(
            spark,
            DOCUMENTS_SCHEMA,
            [make_doc(*id_and_text) for id_and_text in enumerate(texts)],
        )
    )
    assert search(index, make_queries_df(spark, queries)).collect() == []


def scored_list(scores: dict[int, int]) -> ScoredPostingList:
    doc_ids = sorted(scores)
    return ScoredPostingList.of(
        np.array(doc_ids), np.array([scores[doc_id] for doc_id in doc_ids])
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 30), st.integers(0, 6), min_size=1), max_size=7
    ),
    st.integers(1, 5),
    st.integers(0, 12),
)
def test_hybrid_evaluation_is_exact_for_any_short_list_threshold(
    posting_lists, k, short_list_threshold
):
    total_scores = sum(map(Counter, posting_lists), Counter())
    expected = sorted(total_scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
    assert (
        top_k_documents([*map(scored_list, posting_lists)], k, short_list_threshold)
        == expected
    )


def test_skips_most_postings_in_long_lists(monkeypatch):
    rng = random.Random(1)
    take_calls = []
    original_take = evaluation.PostingCursor.take
    monkeypatch.setattr(
        evaluation.PostingCursor,
        "take",
        lambda *args: take_calls.append(args) or original_take(*args),
    )
    long_lists = [
        {doc_id: rng.randint(1, 10) for doc_id in range(20_000)} for _ in range(4)
    ]
    short_lists = [
        {doc_id: rng.randint(50, 90) for doc_id in rng.sample(range(20_000), 40)}
        for _ in range(6)
    ]

    hits = top_k_documents([*map(scored_list, long_lists + short_lists)], 10, 1000)

    total_scores = sum(map(Counter, long_lists + short_lists), Counter())
    assert [score for _, score in hits] == sorted(total_scores.values(), reverse=True)[
        :10
    ]
    assert len(take_calls) < 1000


def test_length_normalization_does_not_overflow_on_large_corpora():
    damping = Bm25().damping(
        np.array([500, 10**8]), documents=10**11, terms=500 * 10**11
    )
    assert damping.tolist() == [800, 8 * (10 + 90 * 200_000)]
