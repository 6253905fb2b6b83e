"""Check that each query has the expected schema and scalable plans, and matches its reference SQL, if any."""

import pytest
from pyspark.sql.types import StructType

from tests.support.duck import query_duckdb_table
from tests.support.effort import recorded_writes
from tests.support.query_schemas import QUERY_SCHEMAS
from tests.support.rows import assert_same_rows, get_query_plan
from txnscreen.queries import sql
from txnscreen.queries.index import discover_queries

QUERIES = {
    name: query for name, query in discover_queries().items() if name in sql.names()
}
WITH_ROUNDED_SIMILARITY = {
    "match_typologies",
    "screen_frozen",
    "merge_decisions",
    "nearest_entry",
    "rematch_backlog",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def run_and_validate_query(spark, data_dir, name):
    """Run a query and validate its schema and query plans, including those of intermediate writes."""
    with recorded_writes() as writes:
        result = discover_queries()[name](spark, data_dir)
    plans = "".join([get_query_plan(result), *(write.plan for write in writes)])
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(QUERY_SCHEMAS[name]).simpleString()
    )
    return result


@pytest.mark.parametrize("name", sorted(discover_queries().keys() - QUERIES.keys()))
def test_query_without_reference_sql_has_expected_schema_and_scalable_plans(
    spark, awkward_dir, name
):
    run_and_validate_query(spark, awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = query_duckdb_table(name, data_dir)

    result = run_and_validate_query(spark, data_dir, name)

    assert result.columns == expected.column_names
    assert_same_rows(
        result,
        expected.to_pylist(),
        rounded=("similarity",) if name in WITH_ROUNDED_SIMILARITY else (),
    )
