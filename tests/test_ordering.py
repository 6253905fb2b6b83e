"""Test batch numbering, running aggregates and as-of joins across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support.effort import recorded_plans
from tests.support.rows import assert_same_rows, frame, get_query_plan, values
from txnscreen.operators import batching, id_ranges
from txnscreen.operators.batching import Batches
from txnscreen.operators.id_ranges import ranges_after, select_ranges, get_full_range
from txnscreen.operators.ordered import with_running_aggregates, as_of_join
from txnscreen.sources.tables import read_table

IDS = [-(2**63), -5, *range(0, 300, 3), 2**40, 2**63 - 1]


@pytest.fixture
def shuffled_ids(spark, monkeypatch):
    monkeypatch.setattr(batching, "ROWS_PER_RANGE", 5)
    monkeypatch.setattr(batching, "MIN_ROWS_PER_RANGE", 7)
    return frame(
        spark,
        "txn_id bigint",
        [{"txn_id": txn_id} for txn_id in random.Random(1).sample(IDS, len(IDS))],
    )


def test_numbering_continues_from_row_offset(shuffled_ids):
    batches = Batches(shuffled_ids, batch_size=10, rows_before=25)

    assert batches.numbers == range(3, 14)
    expected = [
        (txn_id, row_no, (row_no + 9) // 10)
        for row_no, txn_id in enumerate(IDS, start=26)
    ]
    assert values(batches.numbered(), "txn_id", "row_no", "batch_number") == expected


@pytest.mark.parametrize(
    "numbers", [range(1, 2), range(4, 8), range(11, 12), range(12, 15)]
)
def test_reads_only_requested_batches(shuffled_ids, numbers):
    df = Batches(shuffled_ids, batch_size=10).numbered(numbers)
    assert (
        values(df, "txn_id") == IDS[10 * (numbers.start - 1) : 10 * (numbers.stop - 1)]
    )


def test_reading_one_batch_pushes_down_filter_and_avoids_single_partition(
    spark, awkward_dir
):
    plan = get_query_plan(
        Batches(read_table(spark, awkward_dir, "transfers")).numbered(range(2, 3))
    )
    assert "GreaterThanOrEqual(txn_id" in plan
    assert "SinglePartition" not in plan


# IDs are clustered at several scales, so a single histogram pass cannot resolve them.
CLUSTERED_IDS = sorted(
    {
        sign * (2**bit + n)
        for sign in (-1, 1)
        for bit in range(0, 63, 9)
        for n in range(20)
    }
)


@pytest.mark.parametrize(
    ("wanted", "most_rows"),
    [(range(141, 142), 1), (range(3, 250), 40), (range(9, 9), 5)],
)
def test_histograms_locate_row_positions_with_skewed_ids(
    spark, monkeypatch, wanted, most_rows
):
    monkeypatch.setattr(id_ranges, "BUCKETS_PER_PASS", 64)
    df = frame(
        spark,
        "txn_id bigint",
        [{"txn_id": txn_id} for txn_id in reversed(CLUSTERED_IDS)],
    )

    offset, ranges = select_ranges(df, get_full_range(df), wanted, most_rows)

    ids_per_range = [
        [n for n in CLUSTERED_IDS if id_range.first_id <= n <= id_range.last_id]
        for id_range in ranges
    ]
    assert (offset, sum(ids_per_range, [])) == (
        wanted.start,
        CLUSTERED_IDS[wanted.start : wanted.stop],
    )
    assert all(
        len(ids) == id_range.rows <= most_rows
        for ids, id_range in zip(ids_per_range, ranges)
    )


def test_ranges_can_be_split_at_any_id(shuffled_ids):
    _, ranges = select_ranges(
        shuffled_ids, get_full_range(shuffled_ids), range(len(IDS)), 200
    )
    assert ranges_after(shuffled_ids, ranges, 294) == [(297, 2**63 - 1, 3)]
    assert ranges_after(shuffled_ids, ranges, 2**63 - 1) == []


def test_duplicate_ids_get_distinct_row_numbers(spark):
    df = frame(
        spark, "txn_id bigint", [{"txn_id": txn_id} for txn_id in (1, 2, 2, 2, 3)]
    )
    second_batch = Batches(df, batch_size=2, first_batch=2, last_batch=2).numbered()
    assert values(second_batch, "txn_id", "row_no") == [(2, 3), (2, 4)]


@pytest.mark.parametrize("limit", [1, 700])
def test_batch_limit_is_pushed_down_and_shuffles_only_counts(spark, tmp_path, limit):
    spark.range(300_000).selectExpr("id * id AS txn_id").write.parquet(
        path := str(tmp_path / "ids")
    )
    with recorded_plans(spark) as plans:
        numbered = Batches(spark.read.parquet(path), last_batch=limit).numbered()

    assert len(plans) <= 4
    assert all(
        plan.count(") Exchange") == 1 and "partial_count" in plan for plan in plans
    )
    assert f"LessThanOrEqual(txn_id,{(200 * limit - 1) ** 2})" in get_query_plan(
        numbered
    )
    assert (
        numbered.filter("txn_id = pow(row_no - 1, 2)").count()
        == numbered.count()
        == 200 * limit
    )


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_running_aggregates_carry_across_partitions_of_a_skewed_key(
    spark, partition_by
):
    rng = random.Random(2)
    keys = [None] * 8 + ["a", "b"]
    rows = [
        {
            "key": rng.choice(keys),
            "at": ts,
            "total": rng.randrange(-3, 9),
            "peak": rng.choice([None, ts % 97]),
        }
        for ts in range(300)
    ]

    actual = with_running_aggregates(
        frame(spark, "key string, at int, total int, peak int", rows),
        {"total": F.sum, "peak": F.max},
        ["at"],
        partition_by,
    )

    expected = []
    for row in rows:
        window_rows = [
            other
            for other in rows[: row["at"] + 1]
            if not partition_by or other["key"] == row["key"]
        ]
        peaks = [other["peak"] for other in window_rows if other["peak"] is not None]
        expected.append(
            {
                **row,
                "total": sum(other["total"] for other in window_rows),
                "peak": max(peaks, default=None),
            }
        )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("forward", "inclusive", "found"),
    [
        (True, True, [10, 10, 20, 20, None]),
        (True, False, [10, 20, 20, None, None]),
        (False, True, [None, 10, 10, 20, 20]),
        (False, False, [None, None, 10, 10, 20]),
    ],
)
def test_as_of_join_finds_the_nearest_event(spark, forward, inclusive, found):
    timestamps = [5, 10, 15, 20, 25]
    probes = frame(
        spark, "key string, at int", [{"key": "a", "at": ts} for ts in timestamps]
    )
    events = [
        {"key": key, "at": ts, "value": ts}
        for key, ts in (("a", 10), ("a", 20), ("b", 15))
    ]

    joined = as_of_join(
        probes,
        frame(spark, "key string, at int, value int", events),
        ["key"],
        "at",
        "value",
        forward=forward,
        inclusive=inclusive,
    )

    assert values(joined, "at", "value") == list(zip(timestamps, found))
