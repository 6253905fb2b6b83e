"""Tests for persistent Parquet tables and scratch tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support.faults import killed_at
from tests.support.rows import frame, get_query_plan, values
from txnscreen.filesystem import HadoopFolder
from txnscreen.scratch import materialize, scratch_scope, share, get_scratch_root
from txnscreen.sources.parquet_table import ParquetTable

TABLE_SCHEMA = "id bigint, name string"


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "names"), ["id"], TABLE_SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda **ids_by_name: frame(
        spark,
        TABLE_SCHEMA,
        [{"id": row_id, "name": name} for name, row_id in ids_by_name.items()],
    )


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, table):
    assert table.read().columns == ["id", "name"]
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        ParquetTable(spark, table.path).read()


def test_tagged_append_is_idempotent_after_compaction(table, rows):
    table.append(rows(a=1), tag="arrival-1")
    table.compact()
    table.append(rows(a=1), tag="arrival-1")
    table.append(rows(b=2), tag="arrival-11")
    assert values(table.read(), "name") == ["a", "b"]


def test_only_compaction_preserves_table_version(spark, table, rows):
    table.append(rows(a=1))
    table.upsert(rows(b=1))
    original_version = table.version
    table.compact()
    table.compact()
    assert ParquetTable(spark, table.path).version == original_version
    assert values(table.read(), "name") == ["b"]

    versions = [original_version]
    for operation in (
        lambda: table.append(rows(c=2)),
        lambda: table.replace(rows(b=1)),
        table.clear,
    ):
        operation()
        table.compact()
        versions.append(table.version)
    assert len(set(versions)) == len(versions)


def test_latest_upsert_takes_precedence(table, rows):
    table.append(rows(a=1, b=2, c=3))
    table.upsert(rows(d=1, e=4), removed_keys=rows(b=2))
    table.upsert(rows(f=4, g=2), removed_keys=rows(d=1))
    assert values(table.read(), "id", "name") == [(2, "g"), (3, "c"), (4, "f")]


def test_append_reinserts_deleted_key(table, rows):
    table.append(rows(first=1))
    table.upsert(rows(), removed_keys=rows(first=1))
    table.append(rows(last=1))
    assert values(table.read(), "name") == ["last"]


def make_bulk_df(spark):
    """Return a DataFrame larger than all other data in a test, with IDs starting at 100."""
    return spark.range(100, 5100).selectExpr("id", "md5(string(id)) AS name")


@pytest.mark.parametrize("write_bulk", [ParquetTable.append, ParquetTable.upsert])
def test_null_and_duplicate_keys_merge_consistently_for_small_and_large_upserts(
    spark, table, rows, write_bulk
):
    write_bulk(table, make_bulk_df(spark))
    table.append(
        rows(twin=1, other_twin=1, old=2, also_old=2, removed=3, keyless=None, back=6)
    )
    table.upsert(
        rows(new=2, first_null=None, resent=4, resent_again=4).coalesce(1),
        rows(a=3, b=6),
    )
    table.append(rows(after_upsert=2, between=5, after_removal=6))
    table.upsert(rows(last_null=None, last=5))
    table.upsert(rows())

    assert values(table.read().filter("id < 100 OR id IS NULL"), "id", "name") == [
        (1, "other_twin"),
        (1, "twin"),
        (2, "after_upsert"),
        (2, "new"),
        (4, "resent_again"),
        (5, "last"),
        (6, "after_removal"),
        (None, "keyless"),
        (None, "last_null"),
    ]


def test_read_after_large_upsert_uses_one_scan_and_one_shuffle(spark, table, rows):
    table.append(rows(kept=1, replaced=100))
    table.upsert(make_bulk_df(spark))
    plan = get_query_plan(table.read())
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 1)
    assert table.read().count() == 5001


def test_read_after_small_upsert_uses_broadcast_anti_join(spark, table, rows):
    table.append(make_bulk_df(spark))
    table.upsert(rows(new=100))
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(table.read())


def test_read_after_compaction_does_not_list_or_scan_history(
    spark, table, rows, monkeypatch
):
    for _ in range(200):
        table.clear()
    table.append(rows(a=1))
    table.upsert(rows(b=2))
    table.compact()
    probed_names = []
    original_holds = HadoopFolder.holds
    monkeypatch.delattr(HadoopFolder, "glob")
    monkeypatch.setattr(
        HadoopFolder,
        "holds",
        lambda folder, name: probed_names.append(name) or original_holds(folder, name),
    )

    df = ParquetTable(spark, table.path).read()

    assert values(df, "name") == ["a", "b"]
    assert len({Path(file).parent for file in df.inputFiles()}) == 1
    assert len(probed_names) < 20


def test_interrupted_write_leaves_table_unchanged(table, rows):
    table.append(rows(a=1))
    with killed_at("names"):
        table.replace(rows(lost=1))
    assert values(table.read(), "name") == ["a"]
    table.replace(rows(b=2))
    assert values(table.read(), "name") == ["b"]


def test_read_provides_snapshot_isolation(table, rows):
    table.append(rows(a=1))
    snapshot_df = table.read()
    table.clear()
    assert values(snapshot_df, "name") == ["a"]
    assert table.read().isEmpty()


def test_new_column_requires_schema_evolution_and_is_null_in_existing_rows(
    spark, table, rows
):
    table.append(rows(a=1))
    evolved_table = ParquetTable(spark, table.path, ["id"], f"{TABLE_SCHEMA}, size int")
    new_df = frame(spark, "size int, id bigint", [{"id": 2, "size": 7}])
    with pytest.raises(ValueError, match="size"):
        evolved_table.append(new_df)
    evolved_table.prepare()
    evolved_table.append(new_df)
    assert values(evolved_table.read(), "id", "name", "size") == [
        (1, "a", None),
        (2, None, 7),
    ]


def test_scope_removes_only_its_own_scratch_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_file = get_first_input_file(materialize(spark.range(3)))
        assert inner_file.is_relative_to(urlparse(get_scratch_root(spark)).path)
    assert outer_file.exists()
    assert not inner_file.exists()


@pytest.mark.parametrize("flags", [[], [True], [True, False, None, False, True]])
def test_partitioned_scratch_table_preserves_rows_and_writes_one_file_per_value(
    spark, flags
):
    df = frame(
        spark, "id bigint, flag boolean", [{"id": 1, "flag": flag} for flag in flags]
    )

    materialized_df = materialize(df.coalesce(1), split_by="flag")

    assert materialized_df.schema == df.schema
    assert values(materialized_df, "id", "flag") == values(df, "id", "flag")
    assert len(materialized_df.inputFiles()) == len(set(flags))


def test_scope_destroys_only_its_own_broadcasts(spark):
    with scratch_scope(spark):
        outer = share(spark, "outer")
        with scratch_scope(spark):
            inner = share(spark, "inner")
        assert (outer._jbroadcast.isValid(), inner._jbroadcast.isValid()) == (
            True,
            False,
        )
    assert not outer._jbroadcast.isValid()


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
