"""Queries that run individual stages of the screening pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnscreen.functions import rules
from txnscreen.functions.descriptions import transaction_text
from txnscreen.functions.prompts import format_typology_menu, build_prompt
from txnscreen.functions.replies import ANSWER_COLUMNS, USABLE
from txnscreen.operators import batching
from txnscreen.operators.call_log import deduplicate_calls, parse_calls
from txnscreen.operators.encoders import WORD_COUNT_ENCODER
from txnscreen.operators.escalation import select_escalations, to_requests
from txnscreen.operators.matching import (
    apply_rules,
    describe_undecided,
    is_weak_match,
    match_decision_columns,
)
from txnscreen.operators.partitioning import ensure_min_partitions
from txnscreen.plans.embedding import embed_transfers
from txnscreen.queries.workspace import build_catalogue_matcher, create_empty_store
from txnscreen.scratch import new_scratch_path
from txnscreen.settings import CALL_LIMIT, MATCH_THRESHOLD
from txnscreen.sources.parquet_table import publish
from txnscreen.sources.tables import read_table


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the transfers in input order and assign them to batches of 200."""
    return batching.assign_batches(
        read_table(spark, data_dir, "transfers").select("txn_id")
    )


def rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer's rule predicates and the decision of the first matching rule."""
    return apply_rules(read_table(spark, data_dir, "transfers")).select(
        "txn_id",
        rules.is_same_account().alias("same_account"),
        rules.is_same_bank().alias("same_bank"),
        rules.cross_currency().alias("cross_currency"),
        "rule_no",
        *rules.RULE_COLUMNS,
    )


def transfer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer's text description, as used in matching, prompts and learned entries."""
    transfers = read_table(spark, data_dir, "transfers")
    return transfers.select("txn_id", transaction_text().alias("transaction_text"))


def embed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the word-count embedding of each transfer's description."""
    embedded = embed_transfers(
        create_empty_store(spark),
        read_table(spark, data_dir, "transfers"),
        WORD_COUNT_ENCODER,
    )
    return embedded.select("txn_id", "embedding.*")


def match_typologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest catalogue entry for transfers that match no rule, marking weak matches for escalation."""
    undecided = ensure_min_partitions(
        read_table(spark, data_dir, "transfers").filter(rules.first_rule().isNull())
    )
    decision_columns = match_decision_columns(MATCH_THRESHOLD) | {
        "escalated_to_llm": is_weak_match(MATCH_THRESHOLD).cast("int")
    }
    matched = build_catalogue_matcher(spark, data_dir).match(
        describe_undecided(undecided)
    )
    return matched.withColumns(decision_columns).select("txn_id", *decision_columns)


def _rank_model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weak catalogue matches with their position in each batch's LLM escalation queue."""
    described = describe_undecided(
        batching.assign_batches(read_table(spark, data_dir, "transfers"))
    )
    return select_escalations(
        build_catalogue_matcher(spark, data_dir).match(described),
        MATCH_THRESHOLD,
        CALL_LIMIT,
    )


def escalation_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weak match and whether it falls within its batch's call limit."""
    return _rank_model_requests(spark, data_dir).select(
        "txn_id", "batch_number", "escalation_no", "llm_called"
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a request to an outbox for each transfer selected for an LLM call, and return the requests."""
    prompt = build_prompt(
        format_typology_menu(read_table(spark, data_dir, "typologies"))
    )
    return publish(
        to_requests(_rank_model_requests(spark, data_dir)).withColumn("prompt", prompt),
        new_scratch_path(spark, "outbox"),
    )


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the status, typology, risk level and reasoning of each logged call."""
    return deduplicate_calls(
        parse_calls(read_table(spark, data_dir, "model_calls")),
        "txn_id",
        *ANSWER_COLUMNS,
    )


def learning_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each logged answer is eligible for the knowledge base, with any rejection reason."""
    calls = deduplicate_calls(
        parse_calls(read_table(spark, data_dir, "model_calls")), "txn_id", "outcome"
    )
    return calls.withColumn("passes", col("outcome") == USABLE)
