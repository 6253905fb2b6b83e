"""Helpers for building test data and comparing results."""

import contextlib
import io
import math
from datetime import datetime, timedelta
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnscreen.sources.tables import SCHEMAS

START_TIME = datetime(2026, 3, 6)


def timestamp_at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def transfer(
    txn_id, sender="1/A", receiver="2/B", amount=100.0, hours=0.0, **others
) -> dict:
    """Build a transfer row between accounts given as "bank/account". The defaults match no rule."""
    (from_bank, from_account), (to_bank, to_account) = sender.split(
        "/"
    ), receiver.split("/")
    return {
        "txn_id": txn_id,
        "ts": timestamp_at(hours),
        "from_bank": from_bank,
        "from_account": from_account,
        "to_bank": to_bank,
        "to_account": to_account,
        "amount_received": amount,
        "receiving_currency": "Euro",
        "amount_paid": amount,
        "payment_currency": "Euro",
        "payment_format": "Wire",
        "is_laundering": 0,
        **others,
    }


def reply(typology="Stack", risk_level="High", reasoning="Looks relayed.") -> str:
    """Build a synthetic model reply."""
    return f"TYPOLOGY: {typology}\nRISK_LEVEL: {risk_level}\nREASONING: {reasoning}"


def make_model_call(call_id, txn_id, text, **others) -> dict:
    return {
        "call_id": call_id,
        "txn_id": txn_id,
        "called_at": START_TIME,
        "model_name": "m",
        "reply": text,
        **others,
    }


def typology(
    entry_id="loop_1", name="Cycle", description="Circles.", indicators="ring"
) -> dict:
    return {
        "entry_id": entry_id,
        "typology": name,
        "risk_level": "Critical",
        "description": description,
        "indicators": indicators,
    }


def make_unit_vector(cosine: float) -> list[float]:
    """Return a unit vector with the given cosine similarity to the first axis."""
    return [cosine, (1 - cosine**2) ** 0.5, *[0.0] * 62]


def make_kb_entry(entry_id, name, cosine, **others) -> dict:
    metadata = {"document": entry_id, "typology": name, "risk_level": "High"}
    return {
        "entry_id": entry_id,
        **metadata,
        "embedding": make_unit_vector(cosine),
        **others,
    }


def make_arrow_table(table: str, rows) -> pa.Table:
    """Build an Arrow table from dict rows. `table` is an input table name or a DDL schema string."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS.get(table, table)))
    )


def frame(spark, table: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), SCHEMAS.get(table, table)
    )


def write_data_dir(directory, **tables) -> str:
    """Write every input table as Parquet and return the directory. Tables not given are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


@cache
def stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def as_dicts(result) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def values(result, *columns) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    projected_rows = [tuple(row[name] for name in columns) for row in as_dicts(result)]
    sorted_rows = sorted(
        projected_rows, key=lambda row: [(value is None, value) for value in row]
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, rounded: tuple[str, ...] = ()) -> None:
    """Assert rows match on the columns of `actual`, in any order. `rounded` columns may differ by 0.0001."""
    actual, expected = as_dicts(actual), as_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(actual[0]) if actual else []
    non_float_columns = [
        name
        for name in columns
        if not any(isinstance(row[name], float) for row in actual)
    ]

    def sort_key(row):
        return [repr(row[name]) for name in (*non_float_columns, *columns)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in columns:
            tolerance = 1.001e-4 if name in rounded else 1e-11
            assert _values_equal(
                actual_row[name], expected_row[name], tolerance
            ), f"{name} should be {expected_row[name]!r} in {actual_row}"
