"""Parsing and querying the model gateway log, which may contain duplicate rows for a call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, max_by, min_by, struct

from txnscreen.functions.replies import answer_columns, gate_outcome, is_usable


def parse_calls(model_calls: DataFrame) -> DataFrame:
    """Add the parsed answer columns and `outcome`, the result of validating the answer for learning."""
    return model_calls.withColumns(answer_columns()).withColumn(
        "outcome", gate_outcome()
    )


def deduplicate_calls(model_calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Return call_id and `columns` once per call. Duplicates are identical, so only these columns are shuffled."""
    return model_calls.select("call_id", *columns).distinct()


def get_usable_answers(model_calls: DataFrame) -> DataFrame:
    """Return the log rows that pass validation for learning, with their parsed answers."""
    answer = struct(*(value.alias(name) for name, value in answer_columns().items()))
    # A generator blocks predicate pushdown. With a plain projection, each condition would re-parse the reply.
    return model_calls.select("*", inline(array(answer))).filter(is_usable())


def first_calls(model_calls: DataFrame, *columns: str) -> DataFrame:
    """Return txn_id and `columns` from the call with the lowest call_id for each transfer."""
    first_call = min_by(struct(*columns), "call_id").alias("call")
    return model_calls.groupBy("txn_id").agg(first_call).select("txn_id", "call.*")


def get_latest_answers(model_calls: DataFrame) -> DataFrame:
    """Return each transfer's latest successful call and its parsed answer, breaking ties by highest call_id."""
    latest_call = max_by(
        struct("call_id", "reply", "error_text"), struct("called_at", "call_id")
    )
    return (
        model_calls.filter(col("reply").isNotNull())
        .groupBy("txn_id")
        .agg(latest_call.alias("call"))
        .select("txn_id", "call.*")
        .withColumns(answer_columns())
    )
