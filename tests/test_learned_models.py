"""Test the holdout performance and reproducibility of the trained models."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import by_hand
from tests.support.duck import query_duckdb_rows
from tests.support.rows import (
    START_TIME,
    as_dicts,
    assert_same_rows,
    frame,
    stored_rows,
    values,
)
from txnscreen.ml import laundering_score, novel_clusters, typology_classifier
from txnscreen.ml.holdout import is_held_out
from txnscreen.operators import clustering
from txnscreen.operators.vectors import deduplicate_transfer_vectors
from txnscreen.queries import learned_models
from txnscreen.queries.learned_models import HOLDOUT_START_TS
from txnscreen.sources.parquet_table import ParquetTable
from txnscreen.sources.tables import read_table


def test_score_ranks_holdout_laundering_high_without_label_leakage(
    spark, sample_dir, tmp_path
):
    transfers = read_table(spark, sample_dir, "transfers")
    label = col("is_laundering")
    scores = as_dicts(
        laundering_score.train_and_score(
            transfers, HOLDOUT_START_TS, f"{tmp_path}/first"
        )
    )

    labels = {
        row["txn_id"]: row["is_laundering"]
        for row in stored_rows(sample_dir, "transfers")
    }
    positive_scores, negative_scores = (
        [
            row["score"]
            for row in scores
            if row["held_out"] and labels[row["txn_id"]] == value
        ]
        for value in (1, 0)
    )
    roc_auc = (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2
    assert roc_auc >= 0.75
    metrics = ParquetTable(spark, f"{tmp_path}/first/quality").read()
    assert values(metrics, "roc_auc") == [pytest.approx(roc_auc)]

    flipped_label = when(is_held_out("ts", HOLDOUT_START_TS), 1 - label).otherwise(
        label
    )
    flipped = transfers.withColumn("is_laundering", flipped_label).repartition(5)
    assert_same_rows(
        laundering_score.train_and_score(
            flipped, HOLDOUT_START_TS, f"{tmp_path}/second"
        ),
        scores,
    )


def test_every_transfer_gets_a_score(spark, data_dir):
    scores = as_dicts(learned_models.learn_laundering_score(spark, data_dir))
    assert values(scores, "txn_id") == values(
        stored_rows(data_dir, "transfers"), "txn_id"
    )
    assert all(0 <= row["score"] <= 1 for row in scores)


def test_typology_classifier_meets_minimum_holdout_accuracy(spark, sample_dir):
    rows = as_dicts(learned_models.learn_typology(spark, sample_dir))
    labelled_holdout = [row for row in rows if row["held_out"] and row["label"]]
    assert (
        np.mean([row["predicted"] == row["label"] for row in labelled_holdout]) >= 0.55
    )


def test_predictions_are_subset_of_training_labels(spark, data_dir):
    rows = as_dicts(learned_models.learn_typology(spark, data_dir))

    known_typologies = values(stored_rows(data_dir, "typologies"), "typology")
    replies = values(
        query_duckdb_rows("parse_replies", data_dir), "call_id", "txn_id", "typology"
    )
    llm_labels = {txn_id: name for _, txn_id, name in reversed(replies)}
    encoded_ids = values(query_duckdb_rows("usable_vectors", data_dir), "txn_id")
    assert values(rows, "txn_id", "label") == [
        (
            txn_id,
            llm_labels[txn_id] if llm_labels.get(txn_id) in known_typologies else None,
        )
        for txn_id in encoded_ids
    ]
    training_labels = {
        row["label"] for row in rows if row["label"] and not row["held_out"]
    }
    assert {row["predicted"] for row in rows} <= (training_labels or {None})


@pytest.mark.parametrize("label", ["Stack", None])
def test_classifier_handles_zero_or_one_training_label(spark, tmp_path, label):
    rows = [
        {
            "txn_id": 1,
            "encoded_at": START_TIME,
            "embedding": [0.5, 0.5],
            "label": label,
        },
        {"txn_id": 2, "embedding": [0.0, 1.0], "label": "Cycle"},
    ]
    labelled = frame(
        spark,
        "txn_id bigint, encoded_at timestamp_ntz, embedding array<float>, label string",
        rows,
    )
    predictions = typology_classifier.train_and_predict(
        labelled, HOLDOUT_START_TS, str(tmp_path)
    )
    assert values(predictions, "predicted") == [label, label]


def test_clusters_are_compact_numbered_in_order_and_have_one_example(spark, data_dir):
    rows = as_dicts(
        learned_models.cluster_novel_transfers(spark, data_dir).orderBy("txn_id")
    )

    unmatched = [
        row
        for row in query_duckdb_rows("nearest_entry", data_dir)
        if row["detection_status"] == "LLM_ESCALATION"
    ]
    assert values(rows, "txn_id") == values(unmatched, "txn_id")
    if not rows:
        return
    vectors = {
        row["txn_id"]: row["embedding"]
        for row in by_hand.usable_vectors(stored_rows(data_dir, "transfer_vectors"))
    }
    points = np.array([vectors[row["txn_id"]] for row in rows])
    assignments = np.array([row["cluster_no"] - 1 for row in rows])
    assert list(dict.fromkeys(assignments)) == list(range(8))
    centroids = [points[assignments == cluster].mean(axis=0) for cluster in range(8)]
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    np.testing.assert_allclose(
        [row["distance_sq"] for row in rows], assigned_distances, atol=1e-12
    )
    assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.95
    assert (
        assigned_distances.sum() <= 0.92 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    nearest_by_cluster = {
        cluster: txn_id
        for _, txn_id, cluster in reversed(
            values(rows, "distance_sq", "txn_id", "cluster_no")
        )
    }
    assert [row["txn_id"] for row in rows if row["is_example"]] == sorted(
        nearest_by_cluster.values()
    )


def test_clusters_do_not_depend_on_partitioning(spark, awkward_dir, tmp_path):
    vectors = deduplicate_transfer_vectors(
        read_table(spark, awkward_dir, "transfer_vectors")
    )
    assert_same_rows(
        *(
            novel_clusters.cluster_transfers(vectors.repartition(n), str(tmp_path))
            for n in (1, 5)
        )
    )


def test_few_distinct_vectors_get_separate_clusters_despite_bad_initial_centroids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        clustering, "fit_sample", lambda sample, k: np.full_like(sample[:k], 99)
    )
    rows = [
        {"txn_id": txn_id, "embedding": [float(value)]}
        for txn_id, value in enumerate([5, 1, 5, 2, 1])
    ]

    clusters = novel_clusters.cluster_transfers(
        frame(spark, "transfer_vectors", rows), str(tmp_path)
    )

    assert values(clusters, "txn_id", "cluster_no") == list(enumerate([1, 2, 1, 3, 2]))
    centroids = ParquetTable(spark, str(tmp_path)).read()
    assert values(centroids, "cluster_no", "centre") == [
        (1, [5.0]),
        (2, [1.0]),
        (3, [2.0]),
    ]
