"""Tests for source mixing, using a pure-Python loop over sources and epochs as the reference."""

import re
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, make_doc, make_edge_case_documents
from tests.support.rows import as_dicts, frame, get_query_plan, stored_rows, values
from txnscreen.llm import mixing, queries

SOURCES_SCHEMA = "source string, source_size long, weight double"


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if words_per_weight * uncapped_weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: words_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_matches_source_weights(rows, documents):
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += len((row["text"] or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    for source, target in compute_reference_targets(
        sizes, dict(zip(sorted_sources, cycle((1, 2, 3))))
    ).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert values(source_rows, "source_size", "target") == [
            (sizes[source], pytest.approx(target))
        ] * len(source_rows)
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5 + 1e-6
        assert all(0 <= row["taken"] <= 3 * row["size"] for row in source_rows)
        assert (
            sum(row["taken"] % row["size"] > 0 for row in source_rows if row["size"])
            <= 1
        )
    assert values(rows, "doc_id") == values(documents, "doc_id")


def test_query_meets_source_budgets_and_is_deterministic(spark, sample_dir):
    rows = as_dicts(queries.source_mix(spark, sample_dir))
    assert_matches_source_weights(rows, stored_rows(sample_dir, "documents"))
    assert values(rows, "doc_id", "taken") == values(
        queries.source_mix(spark, sample_dir), "doc_id", "taken"
    )


def test_query_handles_edge_case_documents_without_python_udfs(spark, odd_corpus):
    result_df = queries.source_mix(spark, odd_corpus)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result_df))
    assert_matches_source_weights(as_dicts(result_df), make_edge_case_documents())


@pytest.mark.parametrize(
    ("sources", "share", "expected"),
    [
        # Redistributing the excess from source a pushes source b over its cap too.
        ([("a", 10, 1.0), ("b", 120, 1.0), ("c", 870, 1.0)], 1, [30, 360, 610]),
        (
            [("a", 0, 5.0), ("b", 50, None), ("c", 50, 0.0), (None, 100, 1.0)],
            1,
            [0, 0, 0, 200],
        ),
        ([("a", 10, 1.0), ("b", 20, 9.0)], 5, [30, 60]),
    ],
)
def test_source_targets_match_expected_values(spark, sources, share, expected):
    targets_df = mixing.compute_source_targets(
        spark.createDataFrame(sources, SOURCES_SCHEMA), share
    )
    assert [
        target for _, target in values(targets_df, "source", "target")
    ] == pytest.approx(expected)


def test_mix_plan_matches_sequential_scan_of_shuffled_source(spark):
    docs_df = frame(
        spark, DOCUMENTS_SCHEMA, [make_doc(n, "w " * (n % 7)) for n in range(10_000)]
    )
    targets_df = spark.createDataFrame(
        [("web", 29_994, 44_444.4)], ["source", "source_size", "target"]
    )
    rows = as_dicts(
        mixing.plan_mix(
            mixing.with_size_and_mix_key(docs_df.repartition(5)), targets_df
        )
    )
    rows.sort(key=lambda row: row["mix_key"])
    remaining_budget, expected = 44_444, Counter()
    for row in rows * 2:
        expected[row["doc_id"]] += min(remaining_budget, row["size"])
        remaining_budget -= min(remaining_budget, row["size"])
    assert {row["doc_id"]: row["taken"] for row in rows} == expected


def test_apply_mix_plan_repeats_documents_and_truncates_last_copy(spark):
    rows = [(" a\tb  c ", 3, 8), ("d e", 2, 2), ("f", 1, 0), (None, 0, 0)]
    mixed_df = mixing.apply_mix_plan(
        spark.createDataFrame(rows, "text string, size long, taken long")
    )
    assert values(mixed_df, "epoch", "text", "size") == [
        (0, " a\tb  c ", 3),
        (0, "d e", 2),
        (1, " a\tb  c ", 3),
        (2, " a\tb", 2),
    ]
