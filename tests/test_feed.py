"""Tests for ingesting and previewing raw transfer files. The malformed lines are synthetic."""

import gzip

import pytest

from tests.support import by_hand
from tests.support.awkward import HEADERS
from tests.support.effort import recorded_writes
from tests.support.rows import assert_same_rows, frame, stored_rows, values
from txnscreen.plans.ingest import ingest_folder
from txnscreen.queries import feed
from txnscreen.session import configured
from txnscreen.sources import preview
from txnscreen.sources.feed import FeedFormat, load_files
from txnscreen.sources.offsets import OffsetIndex
from txnscreen.sources.preview import preview_folder

LINE_TEMPLATE = "2026/03/01 17:05,010,0A,000,0B,1.5e2,Euro,{amount},Euro,Wire,0"


def read_reference_feed(data_dir) -> by_hand.ParsedFeed:
    return by_hand.read_feed(stored_rows(data_dir, "feed_lines"))


def test_headers(spark, data_dir):
    assert_same_rows(
        feed.normalize_headers(spark, data_dir), read_reference_feed(data_dir).headers
    )


def test_rejects(spark, data_dir):
    assert_same_rows(
        feed.feed_rejects(spark, data_dir), read_reference_feed(data_dir).rejects
    )


def test_preview(spark, data_dir):
    reference_feed = read_reference_feed(data_dir)
    expected = []
    for file_name, column_names in reference_feed.names.items():
        first_rows = [
            row for row in reference_feed.transfers if row["file_name"] == file_name
        ][:5]
        expected += [
            {
                **row,
                "row_no": row_number,
                "column_names": column_names,
                "column_count": len(column_names),
            }
            for row_number, row in enumerate(first_rows, 1)
        ]
    assert_same_rows(feed.preview_feed(spark, data_dir), expected)


def test_numbered_lines_are_parsed_or_quarantined(spark, store, tmp_path, data_dir):
    input_dir = str(tmp_path / "in")
    frame(spark, "feed_lines", stored_rows(data_dir, "feed_lines")).repartition(
        3
    ).write.json(input_dir)

    transfers_df = ingest_folder(store, input_dir, FeedFormat.NUMBERED)

    assert_same_rows(transfers_df, read_reference_feed(data_dir).transfers)
    assert_same_rows(store.quarantine.read(), read_reference_feed(data_dir).rejects)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_ingest_preserves_line_order_across_input_splits(
    store, tmp_path, tiny_splits
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    lines = [LINE_TEMPLATE.format(amount=amount) for amount in range(500)]
    (input_dir / "a.csv").write_text(
        "\r\n".join([HEADERS[0], *lines[:20], "", "broken"]), encoding="utf-8-sig"
    )
    (input_dir / "b.csv").write_text("\n".join([HEADERS[0], *lines[20:450]]))
    (input_dir / "c.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADERS[0], *lines[450:]]).encode())
    )

    transfers = ingest_folder(store, str(input_dir)).orderBy("txn_id").collect()

    assert [(row.amount_paid, row.batch_number) for row in transfers] == [
        (amount, amount // 200 + 1) for amount in range(500)
    ]
    parsed_fields = {
        (str(row.ts), row.from_bank, row.from_account, row.to_bank) for row in transfers
    }
    assert parsed_fields == {("2026-03-01 17:05:00", "10", "0A", "0")}
    assert values(store.quarantine.read(), "line_id", "line_text") == [(23, "broken")]


@pytest.mark.parametrize("feed_format", FeedFormat)
def test_missing_folder_returns_no_rows(store, tmp_path, feed_format):
    assert ingest_folder(store, str(tmp_path / "missing"), feed_format).count() == 0
    assert (
        preview_folder(store.spark, str(tmp_path / "missing"), feed_format).count() == 0
    )


def make_csv_export(good: int, bad: int = 0, blank: int = 0) -> str:
    """Build CSV text: blank lines, the header, malformed lines, then valid transfers with amounts from 0."""
    valid_lines = [LINE_TEMPLATE.format(amount=amount) for amount in range(good)]
    return "\n".join([*[" " * 20] * blank, HEADERS[0], *["broken"] * bad, *valid_lines])


def test_ingest_does_not_materialize_sort_or_shuffle_raw_lines(
    store, tmp_path, tiny_splits
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(make_csv_export(good=900, bad=2, blank=300))

    with recorded_writes(count_rows=True) as writes:
        transfers_df = ingest_folder(store, str(tmp_path / "in"))

    assert values(transfers_df, "txn_id", "amount_paid") == [
        (304 + amount, amount) for amount in range(900)
    ]
    counts_write, _, parsed_write, *_ = writes
    assert counts_write.rows == 30 and "SortAggregate" not in counts_write.plan
    assert (
        parsed_write.rows == 902
        and "amount_paid" in parsed_write.columns
        and ") Exchange" not in parsed_write.plan
    )
    assert sum(write.rows for write in writes) < 2 * 902 + 50


def test_line_ids_are_stable_when_split_size_changes(spark, tmp_path):
    (tmp_path / "a b%.csv").write_bytes(
        b"\n".join(b"%d\xff" % line_number for line_number in range(1, 2001))
    )
    (tmp_path / "empty.csv").touch()
    (tmp_path / "z.csv").write_bytes(b"2001\xff")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        index = OffsetIndex(
            load_files(spark.read, str(tmp_path), FeedFormat.CSV), ids_after=5000
        )
    lines_df = index.lines().selectExpr("line_id", "binary(line_text) AS raw")
    assert values(lines_df, "line_id", "raw") == [
        (5000 + n, b"%d\xff" % n) for n in range(1, 2002)
    ]


def test_preview_skips_malformed_lines_without_materializing_them(
    spark, tmp_path, monkeypatch
):
    files = {
        "a": (3000, 0),
        "b": (7, 1000),
        "c": (2, 99),
        "d": (9, 30_000),
        "e": (0, 0),
        "f": (3, 97),
    }
    for name, (good, bad) in files.items():
        (tmp_path / name).write_text(make_csv_export(good, bad))
    head_dfs, original_heads = [], preview._heads
    monkeypatch.setattr(
        preview,
        "_heads",
        lambda *args: head_dfs.append(original_heads(*args)) or head_dfs[-1],
    )

    with recorded_writes(count_rows=True) as writes:
        preview_rows = values(
            preview_folder(spark, str(tmp_path)), "file_name", "txn_id", "amount_paid"
        )

    assert [(path[-1], *rest) for path, *rest in preview_rows] == [
        (name, bad + 2 + n, n)
        for name, (good, bad) in files.items()
        for n in range(min(good, 5))
    ]
    assert [{path[-1] for path in values(df, "file_name")} for df in head_dfs] == [
        {*files},
        {*"bcdf"},
    ]
    assert not any(
        "line_text" in write.columns or write.rows > len(preview_rows)
        for write in writes
    )


def test_preview_does_not_read_entire_file(spark, tmp_path):
    compressed = gzip.compress(
        make_csv_export(good=1_500_000).encode(), compresslevel=1
    )
    (tmp_path / "cut-off.csv.gz").write_bytes(compressed[:-1000])
    with recorded_writes(count_rows=True) as writes:
        assert values(preview_folder(spark, str(tmp_path), rows=2), "txn_id") == [2, 3]
    assert [write.rows for write in writes] == [1, 2]
