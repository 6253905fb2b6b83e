"""What-if analyses of the screening pipeline. No decisions are stored."""

from pyspark.sql import DataFrame, SparkSession

from txnscreen.operators.batching import assign_batches
from txnscreen.operators.cascade import Cascade
from txnscreen.operators.encoders import WORD_COUNT_ENCODER
from txnscreen.operators.matching import describe_undecided
from txnscreen.operators.partitioning import ensure_min_partitions
from txnscreen.queries.workspace import (
    build_catalogue_matcher,
    load_recorded_model,
    build_vector_matcher,
    load_transfer_vectors,
)
from txnscreen.reports import studies
from txnscreen.settings import LearningMode, ScreeningSettings
from txnscreen.sources.tables import read_table


def _load_described_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    described = describe_undecided(
        assign_batches(read_table(spark, data_dir, "transfers"))
    )
    return described.select(
        "txn_id", "batch_number", "rule_no", "transaction_text", "is_laundering"
    )


def _run_cascade(
    spark: SparkSession, data_dir: str, learning: LearningMode
) -> DataFrame:
    cascade = Cascade(
        load_recorded_model(spark, data_dir),
        WORD_COUNT_ENCODER,
        ScreeningSettings(learning=learning),
    )
    return cascade.decide(
        _load_described_transfers(spark, data_dir),
        build_catalogue_matcher(spark, data_dir),
    ).decisions


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each rule matches and which earlier rule takes precedence."""
    return studies.rule_overlap(read_table(spark, data_dir, "transfers"))


def rule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transfers that narrowly miss a rule by category, with the laundering cases among them."""
    return studies.rule_blind_spots(read_table(spark, data_dir, "transfers"))


def knowledge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payment formats and days where gaps in catalogue coverage cause LLM escalations."""
    described = describe_undecided(
        ensure_min_partitions(read_table(spark, data_dir, "transfers"))
    )
    return studies.knowledge_gaps(
        build_catalogue_matcher(spark, data_dir).match(described)
    )


def match_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agreement rate between the nearest stored entry and the LLM answer at each threshold."""
    matched = build_vector_matcher(spark, data_dir).match(
        load_transfer_vectors(spark, data_dir)
    )
    return studies.match_agreement(matched, read_table(spark, data_dir, "model_calls"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matches, calls, backlog and cost across seven thresholds and three call limits."""
    return studies.threshold_sweep(
        build_catalogue_matcher(spark, data_dir).match(
            _load_described_transfers(spark, data_dir)
        )
    )


def learning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare LLM calls per batch with and without learning."""
    return studies.learning_gain(
        _run_cascade(spark, data_dir, LearningMode.PER_TRANSFER)
    )


def entry_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers resolved and LLM escalations avoided by each entry in a self-learning run."""
    return studies.entry_payoff(
        _run_cascade(spark, data_dir, LearningMode.PER_TRANSFER)
    )


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each screening stage against the investigators' labels, with learning disabled."""
    return studies.detection_quality(_run_cascade(spark, data_dir, LearningMode.OFF))
