"""Helpers for running the library's SQL statements in DuckDB."""

import duckdb
import pyarrow as pa

from txnscreen.queries import sql
from txnscreen.sources.tables import SCHEMAS


def query_duckdb_table(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql.build_statement(query_name)).to_arrow_table()


def query_duckdb_rows(query_name: str, data_dir: str) -> list[dict]:
    return query_duckdb_table(query_name, data_dir).to_pylist()
