"""A money laundering risk model trained on investigator labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    hour,
    lit,
    log10,
    rint,
    try_divide,
    weekday,
    when,
)

from txnscreen.functions import rules
from txnscreen.functions.numbers import is_finite
from txnscreen.ml.holdout import is_held_out
from txnscreen.operators.ordered import with_running_aggregates
from txnscreen.scratch import materialize
from txnscreen.sources.parquet_table import publish

_HASH_BUCKETS = 4096
# Partial gradients are summed in nondeterministic order; round scores to remove the floating-point noise.
_SCORE_DECIMALS = 6


def _categorical_features() -> dict[str, Column]:
    """Return the transfer features, all categorical so that missing values form their own category."""
    amount = col("amount_paid")
    features = {
        "format": col("payment_format"),
        "currency": col("payment_currency"),
        "magnitude": when(is_finite(amount) & (amount > 0), floor(log10(amount) * 4)),
        "even_amount": when(is_finite(amount), rint(amount / 100) * 100 == amount),
        "below_threshold": rules.is_just_below_threshold(),
        "one_bank": rules.is_same_bank(),
        "one_account": rules.is_same_account(),
        "converted": rules.cross_currency(),
        "time_of_day": floor(hour("ts") / 3),
        "weekend": weekday(col("ts").cast("date")) >= 5,
    }
    return {
        name: coalesce(value.cast("string"), lit("missing"))
        for name, value in features.items()
    }


def _with_features(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_HASH_BUCKETS
    ).transform(df)


def train(transfers: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the labelled `transfers`, or return None if either class is missing.

    Transfers are first aggregated by features and label, so training iterates over weighted combinations,
    whose number grows very slowly with input size.
    """
    features = _categorical_features()
    label = col("is_laundering")
    weighted_df = materialize(
        transfers.filter(label.isin(0, 1))
        .withColumns(features)
        .groupBy(*features, label)
        .count()
    )
    if weighted_df.select(label).distinct().count() < 2:
        return None
    classifier = LogisticRegression(
        labelCol="is_laundering",
        weightCol="count",
        regParam=0.005,
        maxIter=30,
        tol=1e-5,
    )
    return classifier.fit(_with_features(weighted_df, list(features)))


def with_score(
    transfers: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add a `score` between 0 and 1. If `model` is None, every transfer scores 0.5."""
    if model is None:
        return transfers.withColumn("score", lit(0.5))
    features = _categorical_features()
    scored_df = model.transform(
        _with_features(transfers.withColumns(features), list(features))
    )
    score = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
    return scored_df.select(*transfers.columns, score.alias("score"))


def evaluate_ranking(scored_df: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC. Tied scores get half credit."""
    label = col("is_laundering")
    counts_by_score = scored_df.groupBy("score").agg(
        count_if(label == 1).alias("laundering"), count_if(label == 0).alias("honest")
    )
    cumulative_df = with_running_aggregates(
        counts_by_score.withColumn("honest_so_far", col("honest")),
        {"honest_so_far": F.sum},
        ["score"],
    )
    u_statistic = F.sum(col("laundering") * (col("honest_so_far") - col("honest") / 2))
    positives = F.sum("laundering")
    negatives = F.sum("honest")
    roc_auc = try_divide(u_statistic, positives.cast("double") * negatives)
    return cumulative_df.agg(
        positives.alias("laundering"),
        negatives.alias("honest"),
        roc_auc.alias("roc_auc"),
    )


def train_and_score(transfers: DataFrame, cutoff: str, output_dir: str) -> DataFrame:
    """Train on transfers before `cutoff`, then save and reload the model and score all transfers.

    Writes `model`, `scores` and `quality` (holdout metrics) to the new directory `output_dir`.
    """
    df = transfers.withColumn("held_out", is_held_out("ts", cutoff))
    model = train(df.filter("NOT held_out"))
    if model is not None:
        model.save(f"{output_dir}/model")
        model = LogisticRegressionModel.load(f"{output_dir}/model")
    scored_df = publish(
        with_score(df, model).select("txn_id", "held_out", "score", "is_laundering"),
        f"{output_dir}/scores",
    )
    publish(evaluate_ranking(scored_df.filter("held_out")), f"{output_dir}/quality")
    return scored_df.drop("is_laundering")
