"""Query helpers that build scratch stores, matchers and the recorded model from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txnscreen.operators.encoders import WORD_COUNT_ENCODER
from txnscreen.operators.entries import build_catalogue_entries
from txnscreen.operators.matching import Matcher
from txnscreen.operators.models import RecordedModel
from txnscreen.operators.vector_matching import VectorMatcher
from txnscreen.operators.vectors import deduplicate_transfer_vectors
from txnscreen.plans.knowledge import load_catalogue
from txnscreen.scratch import new_scratch_path
from txnscreen.sources.store import Store
from txnscreen.sources.tables import read_table


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_catalogue_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store whose knowledge base is seeded from the typology catalogue."""
    store = create_empty_store(spark)
    load_catalogue(store, read_table(spark, data_dir, "typologies"))
    return store


def create_results_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store with a copy of the decisions in `data_dir`."""
    store = create_empty_store(spark)
    store.results.replace(read_table(spark, data_dir, "transaction_results"))
    return store


def load_recorded_model(spark: SparkSession, data_dir: str) -> RecordedModel:
    return RecordedModel(read_table(spark, data_dir, "model_calls"))


def build_catalogue_matcher(spark: SparkSession, data_dir: str) -> Matcher:
    """Build a matcher over the typology catalogue, without any learned entries."""
    return Matcher(
        build_catalogue_entries(
            read_table(spark, data_dir, "typologies"), WORD_COUNT_ENCODER
        ),
        WORD_COUNT_ENCODER,
    )


def load_transfer_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transfer embeddings, deduplicated to one row per transfer."""
    return deduplicate_transfer_vectors(read_table(spark, data_dir, "transfer_vectors"))


def build_vector_matcher(spark: SparkSession, data_dir: str) -> VectorMatcher:
    """Build a matcher over the knowledge base embeddings in `data_dir`."""
    return VectorMatcher(read_table(spark, data_dir, "kb_entries"))
