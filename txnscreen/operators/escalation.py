"""The third screening stage: escalate weak matches to the model and apply its answers to the decisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct, when

from txnscreen.functions.replies import ANSWER_COLUMNS, answer_columns
from txnscreen.operators.matching import SIMILARITY_DECIMALS, is_weak_match


def select_escalations(
    matched: DataFrame, threshold: float, call_limit: Column | int
) -> DataFrame:
    """Return weak matches ranked per batch as `escalation_no`, with `llm_called` set up to `call_limit`."""
    rank_in_batch = row_number().over(
        Window.partitionBy("batch_number").orderBy("txn_id")
    )
    ranked = matched.filter(is_weak_match(threshold)).withColumn(
        "escalation_no", rank_in_batch
    )
    return ranked.withColumn("llm_called", col("escalation_no") <= call_limit)


def to_requests(escalations: DataFrame) -> DataFrame:
    """Build model requests for the transfers where `llm_called` is true."""
    similarity = F.round("match.similarity", SIMILARITY_DECIMALS).alias("similarity")
    return escalations.filter("llm_called").select(
        "txn_id", "transaction_text", similarity
    )


def apply_replies(decisions: DataFrame, replies: DataFrame) -> DataFrame:
    """Overwrite each decision that has a reply, even one with empty text, and set `llm_reasoning`."""
    parsed = replies.withColumns(answer_columns())
    answers = parsed.select("txn_id", struct(*ANSWER_COLUMNS).alias("answer"))
    answer = col("answer")
    updates = {
        name: when(answer.isNull(), col(name)).otherwise(answer[name])
        for name in ANSWER_COLUMNS
    }
    return (
        decisions.withColumn("llm_reasoning", lit(None).cast("string"))
        .join(answers, "txn_id", "left")
        .withColumns(updates)
        .drop("answer")
    )
