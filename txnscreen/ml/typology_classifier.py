"""A classifier distilled from the LLM's typology answers, using only transfer embeddings as features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get, lit

from txnscreen.functions.replies import answer_columns
from txnscreen.ml.holdout import is_held_out
from txnscreen.operators.call_log import first_calls
from txnscreen.operators.partitioning import prefilter_by_txn_id
from txnscreen.operators.vectors import deduplicate_transfer_vectors
from txnscreen.scratch import materialize
from txnscreen.sources.parquet_table import publish


def label_vectors(
    transfer_vectors: DataFrame, model_calls: DataFrame, typologies: DataFrame
) -> DataFrame:
    """Deduplicate transfer vectors and add `label`: the first call's typology, if it is in the catalogue."""
    calls = prefilter_by_txn_id(model_calls, transfer_vectors)
    answers = first_calls(
        calls.withColumn("typology", answer_columns()["typology"]), "typology"
    )
    labels = answers.join(typologies, "typology", "left_semi").withColumnRenamed(
        "typology", "label"
    )
    return deduplicate_transfer_vectors(transfer_vectors).join(labels, "txn_id", "left")


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("embedding")))


def train(df: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression on the labelled rows, or return None if there are none."""
    labelled_df = df.dropna(subset="label")
    if labelled_df.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="label", outputCol="label_no", stringOrderType="alphabetAsc"
        ),
        LogisticRegression(
            labelCol="label_no",
            family="multinomial",
            regParam=0.01,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(_with_features(labelled_df))


def with_prediction(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a `predicted` column, which is null if `model` is None. Rows must have valid embeddings."""
    if model is None:
        return df.withColumn("predicted", lit(None).cast("string"))
    indexer, classifier = model.stages
    predicted = get(lit(list(indexer.labels)), col("prediction").cast("int"))
    return classifier.transform(_with_features(df)).select(
        *df.columns, predicted.alias("predicted")
    )


def train_and_predict(
    labelled_df: DataFrame, cutoff: str, output_dir: str
) -> DataFrame:
    """Train on vectors encoded before `cutoff`, then save and reload the model and classify all rows.

    Writes `model`, `predictions` and `quality` (holdout metrics) to the new directory `output_dir`.
    """
    df = materialize(
        labelled_df.withColumn("held_out", is_held_out("encoded_at", cutoff))
    )
    model = train(df.filter("NOT held_out"))
    if model is not None:
        model.save(f"{output_dir}/model")
        model = PipelineModel.load(f"{output_dir}/model")
    predictions = with_prediction(df, model).select(
        "txn_id", "label", "held_out", "predicted"
    )
    predictions = publish(predictions, f"{output_dir}/predictions")
    accuracy = avg((col("predicted") == col("label")).cast("int"))
    metrics = predictions.filter("held_out").agg(
        count("label").alias("labelled"), accuracy.alias("accuracy")
    )
    publish(metrics, f"{output_dir}/quality")
    return predictions
