"""Fan-Out Micro: runs of payments just under the reporting threshold from one sender to several receivers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag

from txnscreen.functions import rules
from txnscreen.functions.times import hours_interval, period_number
from txnscreen.patterns.payments import prepare_payments
from txnscreen.scratch import materialize

MAX_GAP_HOURS = 24
MIN_RECEIVERS = 3
SENDER_COLUMNS = ["from_bank", "from_account"]


def _activity_aggregates() -> list[Column]:
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("transfer_count").alias("transfer_count"),
    ]


def aggregate_structuring_activity(
    transfers: DataFrame, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Aggregate cross-bank payments just below the threshold by sender, receiver and period.

    A period is no longer than the maximum gap within a burst, so it never spans two bursts. Aggregates
    from separate sets of transfers can be safely unioned.
    """
    period = period_number(col("ts"), max_gap_hours).alias("period")
    return (
        prepare_payments(
            transfers.filter(rules.is_just_below_threshold() & ~rules.is_same_bank())
        )
        .groupBy(*SENDER_COLUMNS, period, "receiver")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("transfer_count"),
        )
    )


def sessionize_bursts(
    activity: DataFrame,
    max_gap_hours: int = MAX_GAP_HOURS,
    min_receivers: int = MIN_RECEIVERS,
) -> DataFrame:
    """Sessionize each sender's periods into bursts, windowing over one row per period to limit skew."""
    sender_window = Window.partitionBy(*SENDER_COLUMNS).orderBy("period")
    is_new_burst = col("first_ts") > lag("last_ts").over(
        sender_window
    ) + hours_interval(max_gap_hours)
    period_bursts = (
        activity.groupBy(*SENDER_COLUMNS, "period")
        .agg(*_activity_aggregates())
        .withColumn("after_gap", is_new_burst)
        .select(
            *SENDER_COLUMNS,
            "period",
            count_if("after_gap").over(sender_window).alias("burst")
        )
    )
    # Materializing this side lets Spark split a skewed sender's periods across several join tasks.
    return (
        activity.join(materialize(period_bursts), [*SENDER_COLUMNS, "period"])
        .groupBy(*SENDER_COLUMNS, "burst")
        .agg(*_activity_aggregates(), count_distinct("receiver").alias("receivers"))
        .filter(col("receivers") >= min_receivers)
        .drop("burst")
    )


def structuring_bursts(
    transfers: DataFrame,
    max_gap_hours: int = MAX_GAP_HOURS,
    min_receivers: int = MIN_RECEIVERS,
) -> DataFrame:
    """Return one row per burst, in which consecutive payments are at most `max_gap_hours` apart."""
    return sessionize_bursts(
        aggregate_structuring_activity(transfers, max_gap_hours),
        max_gap_hours,
        min_receivers,
    )
