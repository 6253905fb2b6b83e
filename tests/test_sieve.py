"""Tests for filtering rows by key hash with a Bloom filter."""

import pytest
from pyspark.sql.functions import expr

from tests.support.effort import recorded_writes
from tests.support.rows import get_query_plan, values
from txnscreen.operators import sieve

KEY_EXPR = "xxhash64(id)"


@pytest.mark.parametrize(
    ("max_words", "most_kept"), [(2**20, 1010), (2**8, 1500), (2**2, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_or_duplicates_at_any_size(
    spark, monkeypatch, max_words, most_kept
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    with recorded_writes(count_rows=True) as writes:
        bloom_filter = sieve.BloomFilter(
            spark.range(0, 20_000, 20).selectExpr(KEY_EXPR)
        )
    filtered_df = bloom_filter.keep(spark.range(20_000), expr(KEY_EXPR))

    ids = values(filtered_df, "id")
    assert set(ids) >= set(range(0, 20_000, 20))
    assert len(set(ids)) == len(ids) <= most_kept
    assert max(write.rows for write in writes) <= max_words
    assert "hashpartitioning" not in get_query_plan(filtered_df)


def test_empty_bloom_filter_marks_every_row_false(spark):
    marked_df = sieve.BloomFilter(spark.range(0).selectExpr(KEY_EXPR)).mark(
        spark.range(3), expr(KEY_EXPR), "passes"
    )
    assert values(marked_df, "id", "passes") == [(0, False), (1, False), (2, False)]
