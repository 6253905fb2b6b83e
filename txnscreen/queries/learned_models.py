"""Model training queries. Each model is saved with its evaluation metrics in a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from txnscreen.ml import laundering_score, novel_clusters, typology_classifier
from txnscreen.queries.workspace import build_vector_matcher, load_transfer_vectors
from txnscreen.scratch import new_scratch_path
from txnscreen.sources.tables import read_table

HOLDOUT_START_TS = "2026-04-15 00:00:00"


def learn_laundering_score(
    spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_START_TS
) -> DataFrame:
    """Train on the labels before `cutoff`, and score every transfer to prioritize review."""
    transfers = read_table(spark, data_dir, "transfers")
    return laundering_score.train_and_score(
        transfers, cutoff, new_scratch_path(spark, "laundering-score")
    )


def learn_typology(
    spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_START_TS
) -> DataFrame:
    """Train on the LLM answers before `cutoff`, and predict a typology for every embedded transfer."""
    labelled = typology_classifier.label_vectors(
        read_table(spark, data_dir, "transfer_vectors"),
        read_table(spark, data_dir, "model_calls"),
        read_table(spark, data_dir, "typologies"),
    )
    return typology_classifier.train_and_predict(
        labelled, cutoff, new_scratch_path(spark, "typology-classifier")
    )


def cluster_novel_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched transfers into eight candidate patterns, each with one example for the LLM."""
    unmatched = build_vector_matcher(spark, data_dir).unmatched(
        load_transfer_vectors(spark, data_dir)
    )
    return novel_clusters.cluster_transfers(
        unmatched, new_scratch_path(spark, "cluster-centres")
    )
