"""Tests for hard negative mining, using a brute-force ranking of every row per anchor as the reference."""

import random
from itertools import count, islice

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EMBEDDINGS_SCHEMA
from tests.support.effort import recorded_writes
from tests.support.rows import frame, values
from txnscreen.llm.negatives import mining
from txnscreen.llm.negatives.mining import mine_hard_negatives
from txnscreen.llm.negatives.windows import (
    MiningSettings,
    pack_sort_key,
    sweep,
    unpack_sort_key,
)

LONGS = st.integers(-(2**63), 2**63 - 1)


def make_embedding_row(vec_id, label, *components) -> dict:
    return {"vec_id": vec_id, "label": label, "embedding": list(components)}


def mine_reference_triples(
    rows, anchor_stride: int, settings=MiningSettings()
) -> list[tuple]:
    def score(left, right) -> int:
        pairs = zip(left["embedding"], right["embedding"])
        dot_product = sum(
            int(settings.scale * x // 1) * int(settings.scale * y // 1)
            for x, y in pairs
        )
        return min(max(dot_product, -(2**63)), 2**63 - 1)

    triples = []
    for anchor in (row for row in rows if row["vec_id"] % anchor_stride == 0):
        label, candidates = anchor["label"], [row for row in rows if row is not anchor]
        ranked = sorted(
            (-score(anchor, row), row["vec_id"], row["label"] == label)
            for row in candidates
        )
        for positive_key, positive_id, _ in [entry for entry in ranked if entry[2]][
            : settings.positives
        ]:
            lower_bound, upper_bound = (
                -settings.floor_percent * positive_key,
                -settings.ceiling_percent * positive_key,
            )
            hard_negatives = [
                entry
                for entry in ranked
                if not entry[2] and lower_bound <= -100 * entry[0] <= upper_bound
            ]
            triples += [
                (
                    anchor["vec_id"],
                    positive_id,
                    rank,
                    negative_id,
                    -positive_key,
                    -negative_key,
                )
                for rank, (negative_key, negative_id, _) in enumerate(
                    hard_negatives[: settings.negatives], 1
                )
            ]
    return sorted(triples)


def mine_triples(
    spark, rows, anchor_stride: int, settings=MiningSettings()
) -> list[tuple]:
    extra_columns = dict.fromkeys(
        ("score", "is_anchor", "anchor_id", "tile", "rank", "chosen"), lit("x")
    )
    embeddings_df = frame(spark, EMBEDDINGS_SCHEMA, rows).withColumns(extra_columns)
    result_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % anchor_stride == 0, settings
    )
    return values(result_df, *result_df.columns)


def make_tied_embedding_rows(num_rows: int) -> list[dict]:
    """Generate rows with many score ties: components take few distinct values, and a third share one vector."""
    rng = random.Random(num_rows)
    vectors = [
        [rng.randint(-6, 6) / 8 for _ in range(4)] if n % 3 else [0.5] * 4
        for n in range(num_rows)
    ]
    return [
        make_embedding_row(n - 50, rng.choice([0, 0, 0, 1, 2, n]), *vector)
        for n, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    ("settings", "block"),
    [(MiningSettings(), 10**6), (MiningSettings(2, 7, 50, 95, scale=3), 1500)],
)
def test_negatives_match_brute_force(spark, monkeypatch, settings, block):
    monkeypatch.setattr(mining, "COMPONENTS_PER_BLOCK", block)
    rows = make_tied_embedding_rows(300)
    expected = mine_reference_triples(rows, 5, settings)
    assert len(expected) > 300
    assert mine_triples(spark, rows, 5, settings) == expected


def test_candidate_pairs_are_pruned_before_sorting(spark):
    rows = make_tied_embedding_rows(6000)
    with recorded_writes(count_rows=True) as writes:
        assert mine_triples(spark, rows, 200) == mine_reference_triples(rows, 200)
    assert writes[-1].rows < 30 * len(rows) / 50


def test_handles_edge_case_rows(spark):
    valid_rows = [
        make_embedding_row(0, 1, 1.0, 0.0),
        make_embedding_row(9, 1, 1.0, 5.0),
        make_embedding_row(1, 2, 1.0),
        make_embedding_row(2, 2, 0.875, 1.0, 7.0),
        make_embedding_row(3, 2),
    ]
    valid_rows += (
        make_embedding_row(4, 1, -0.001, 0.0),
        make_embedding_row(5, 1, 0.0, 0.0),
        make_embedding_row(10, 7, 1.0, 1.0),
    )
    valid_rows += (
        make_embedding_row(20, 3, 2.0**60, 1.0),
        make_embedding_row(21, 3, 2.0**-8, 2.0**40),
        make_embedding_row(22, 4, 2.0**70, 3.0),
    )
    valid_rows += (
        make_embedding_row(30, 5, 2.0**22, 2.0**-8),
        make_embedding_row(31, 5, 2.0**22, 2.0**-7),
        make_embedding_row(32, 6, 2.0**22, 2.0**-8),
    )
    invalid_rows = [
        make_embedding_row(40 + n, 2, 1.0, invalid_value)
        for n, invalid_value in enumerate([None, float("nan"), float("-inf")])
    ]
    invalid_rows += (
        make_embedding_row(50, None, 1.0, 0.0),
        make_embedding_row(None, 2, 1.0, 0.0),
        {"vec_id": 60, "label": 2},
    )
    duplicate_rows = [valid_rows[0], valid_rows[2], make_embedding_row(2, 1, 1.0, 1.0)]

    actual = mine_triples(spark, valid_rows + invalid_rows + duplicate_rows, 10)

    assert actual == mine_reference_triples(valid_rows, 10)
    assert (0, 9, 1, 1, 65536, 65536) in actual
    assert (30, 31, 1, 32, 2**60 + 2, 2**60 + 1) in actual


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [make_embedding_row(1, 1, 1.0), make_embedding_row(2, 2, 1.0)],
        [make_embedding_row(0, 1, 1.0), make_embedding_row(1, 1, 1.0)],
    ],
)
def test_returns_empty_without_rows_anchors_or_negatives(spark, rows):
    assert mine_triples(spark, rows, 10) == []


@given(st.lists(st.tuples(LONGS, LONGS, LONGS)))
def test_keys_sort_by_anchor_then_descending_score_then_id(pairs):
    expected = sorted(pairs, key=lambda pair: (pair[0], -pair[1], pair[2]))
    assert [
        unpack_sort_key(key) for key in sorted(pack_sort_key(*pair) for pair in pairs)
    ] == expected


def test_sweep_yields_before_consuming_all_pairs_of_an_anchor():
    infinite_pairs = (
        (pack_sort_key(1, 100, vec_id), vec_id == 1000) for vec_id in count()
    )
    emitted = islice(sweep(MiningSettings(), infinite_pairs), 5)
    assert [*emitted] == [
        (1, 1000, vec_id + 1, vec_id, 100, 100) for vec_id in range(5)
    ]


@pytest.mark.parametrize(
    "given_values", [{"negatives": 0}, {"ceiling_percent": 101}, {"floor_percent": 100}]
)
def test_rejects_invalid_settings(given_values):
    with pytest.raises(ValueError, match=next(iter(given_values))):
        MiningSettings(**given_values)
