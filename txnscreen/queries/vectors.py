"""Vector search queries over embeddings precomputed by an external encoder."""

from pyspark.sql import DataFrame, SparkSession

from txnscreen.operators import approximate
from txnscreen.queries.workspace import build_vector_matcher, load_transfer_vectors
from txnscreen.sources.tables import read_table


def nearest_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedded transfer's nearest entry and whether it meets the match threshold."""
    return build_vector_matcher(spark, data_dir).decisions(
        load_transfer_vectors(spark, data_dir)
    )


def nearest_entries_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest entries for each embedded transfer."""
    return build_vector_matcher(spark, data_dir).top_entries(
        load_transfer_vectors(spark, data_dir), k=5
    )


def nearest_entry_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedded transfer's nearest entry among those learned before it, for point-in-time audits."""
    return build_vector_matcher(spark, data_dir).as_of_encoding(
        load_transfer_vectors(spark, data_dir)
    )


def entry_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage per entry, to identify entries that save LLM calls and entries that never match."""
    return build_vector_matcher(spark, data_dir).usage(
        load_transfer_vectors(spark, data_dir)
    )


def nearest_entry_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedded transfer's approximate nearest entry by searching a subset of the knowledge base."""
    entries = read_table(spark, data_dir, "kb_entries")
    return approximate.nearest_entry(load_transfer_vectors(spark, data_dir), entries)


def similar_cases_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unmatched transfer, find similar transfers that the LLM has already explained."""
    return approximate.find_similar_cases(
        load_transfer_vectors(spark, data_dir),
        read_table(spark, data_dir, "kb_entries"),
        read_table(spark, data_dir, "model_calls"),
    )
