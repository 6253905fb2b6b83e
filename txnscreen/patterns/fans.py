"""Fan-Out and Fan-In detection: one-to-many and many-to-one payment patterns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    lit,
    min_by,
    stack,
    struct,
    xxhash64,
)

from txnscreen.functions.rules import REPORTING_THRESHOLD
from txnscreen.functions.times import hours_interval, period_number
from txnscreen.operators.ordered import with_running_aggregates
from txnscreen.operators.sieve import BloomFilter
from txnscreen.patterns.payments import prepare_payments
from txnscreen.scratch import materialize


def fan_out_days(
    transfers: DataFrame, min_receivers: int = 5, min_banks: int = 2
) -> DataFrame:
    """Detect Fan-Out: days on which an account paid many distinct accounts across multiple banks."""
    outgoing = prepare_payments(transfers).withColumn(
        "pay_date", col("ts").cast("date")
    )
    sender_day_hash = xxhash64("sender", "pay_date")
    candidate_filter = BloomFilter.of_groups(
        outgoing, sender_day_hash, count("*") >= min_receivers
    )
    per_bank = (
        candidate_filter.keep(outgoing, sender_day_hash)
        .groupBy("from_bank", "from_account", "pay_date", "to_bank")
        .agg(
            count_distinct("to_account").alias("receivers"),
            count("*").alias("transfer_count"),
        )
    )
    per_day = per_bank.groupBy("from_bank", "from_account", "pay_date").agg(
        F.sum("receivers").alias("receivers"),
        count("*").alias("receiver_banks"),
        F.sum("transfer_count").alias("transfer_count"),
    )
    return per_day.filter(
        (col("receivers") >= min_receivers) & (col("receiver_banks") >= min_banks)
    )


def fan_in_peaks(
    transfers: DataFrame, min_senders: int = 5, within_hours: int = 24
) -> DataFrame:
    """Detect Fan-In: each account's earliest `within_hours` window with the most distinct senders."""
    incoming = prepare_payments(transfers).withColumn(
        "period", period_number(col("ts"), within_hours)
    )
    # A window spans two periods, so one of them has at least half its payments. This prunes most periods.
    account_hash = xxhash64("receiver")
    period = col("period")
    per_period = incoming.groupBy(account_hash.alias("account"), "period").count()
    neighbor_hashes = explode(
        array(*(xxhash64("account", period + offset) for offset in (-1, 0, 1)))
    )
    candidate_filter = BloomFilter(
        per_period.filter(2 * col("count") >= min_senders).select(neighbor_hashes)
    )
    incoming = candidate_filter.keep(incoming, xxhash64(account_hash, period))

    sender_counts = _rolling_sender_counts(incoming, within_hours).filter(
        col("senders") >= min_senders
    )
    earliest_peak = min_by("moment", struct(-col("senders"), "moment"))
    peaks = sender_counts.groupBy("receiver").agg(earliest_peak.alias("peak_end"))

    ts, peak_end = col("ts"), col("peak_end")
    per_bank = (
        incoming.join(materialize(peaks), "receiver")
        .filter((ts > peak_end - hours_interval(within_hours)) & (ts <= peak_end))
        .groupBy("to_bank", "to_account", "peak_end", "from_bank")
        .agg(
            count_distinct("from_account").alias("senders"),
            count("*").alias("transfer_count"),
        )
    )
    return per_bank.groupBy("to_bank", "to_account", "peak_end").agg(
        F.sum("senders").alias("senders"),
        count("*").alias("sender_banks"),
        F.sum("transfer_count").alias("transfer_count"),
    )


def _rolling_sender_counts(incoming: DataFrame, within_hours: int) -> DataFrame:
    """Count each receiver's distinct `senders` in the window ending at each change point (`moment`).

    A sender counts from a payment until `within_hours` later. Its payments within one period are merged
    into a single interval, which is clipped to start no earlier than the previous one ends. No sender is
    counted twice, so the distinct count is a running sum of +1 per interval start and -1 per interval end.
    """
    intervals = incoming.groupBy("receiver", "sender", "period").agg(
        F.min("ts").alias("begin"),
        (F.max("ts") + hours_interval(within_hours)).alias("end"),
    )
    previous_end = lag("end").over(
        Window.partitionBy("receiver", "sender").orderBy("period")
    )
    deltas = (
        intervals.withColumn("begin", greatest("begin", previous_end))
        .select(
            "receiver",
            stack(lit(2), "begin", lit(1), "end", lit(-1)).alias("moment", "change"),
        )
        .groupBy("receiver", "moment")
        .agg(F.sum("change").alias("senders"))
    )
    return with_running_aggregates(
        deltas, {"senders": F.sum}, order_by=["moment"], partition_by=["receiver"]
    )


def slow_aggregation(
    transfers: DataFrame,
    small_below: float = 1000,
    min_senders: int = 10,
    min_days: int = 14,
    min_total: float = REPORTING_THRESHOLD,
) -> DataFrame:
    """Detect Fan-In Aggregation: small payments from many senders adding up in one account and currency."""
    small_payments = prepare_payments(transfers).filter(col("amount") < small_below)
    ledger_hash = xxhash64("receiver", "currency")
    # The tolerances allow for floating-point summation order and for rounding to cents.
    is_candidate = (count("*") >= min_senders) & (
        F.sum("amount") * 1.001 + 0.01 >= min_total
    )
    totals = (
        BloomFilter.of_groups(small_payments, ledger_hash, is_candidate)
        .keep(small_payments, ledger_hash)
        .groupBy("to_bank", "to_account", col("currency").alias("payment_currency"))
        .agg(
            count_distinct("sender").alias("senders"),
            count("*").alias("transfer_count"),
            F.sum("amount").alias("total_paid"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return totals.filter(
        (col("senders") >= min_senders)
        & (col("last_ts") >= col("first_ts") + hours_interval(24 * min_days))
        & (F.round("total_paid", 2) >= min_total)
    )
