"""Streaming queries that incrementally maintain the count, verdict and alert tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from txnscreen.functions.replies import answer_columns
from txnscreen.functions.times import truncate_to_hour, period_number
from txnscreen.operators.matching import get_rule_alerts
from txnscreen.patterns.structuring import (
    MAX_GAP_HOURS,
    MIN_RECEIVERS,
    SENDER_COLUMNS,
    sessionize_bursts,
    aggregate_structuring_activity,
)
from txnscreen.reports.overview import total_columns
from txnscreen.scratch import materialize, materialize_with_metrics
from txnscreen.session import configured
from txnscreen.sources.parquet_table import ParquetTable
from txnscreen.sources.store import Store
from txnscreen.streaming.runtime import (
    ROCKSDB_STATE_CONFIG,
    compact_when_due,
    start,
    make_upsert_handler,
)

FIRST_MARGIN_PERIODS = 16
# Maximum number of time ranges in the activity filter built for each micro-batch.
_MAX_TIME_RANGES = 64


def risk_counts(store: Store) -> ParquetTable:
    columns = "risk_level string, total bigint, clean bigint, flagged bigint, escalated bigint"
    return store.table("risk_counts", ["risk_level"], columns)


def hourly_alerts(store: Store) -> ParquetTable:
    columns = "hour_start timestamp_ntz, typology string, alert_count bigint, first_txn_id bigint"
    return store.table("hourly_alerts", ["hour_start", "typology"], columns)


def verdicts(store: Store) -> ParquetTable:
    columns = """
        txn_id bigint, from_bank string, from_account string, ts timestamp_ntz, call_count bigint,
        call_id bigint, detection_status string, typology string, risk_level string
    """
    return store.table("verdicts", ["txn_id"], columns)


def structuring_alerts(store: Store) -> ParquetTable:
    columns = """
        from_bank string, from_account string, first_ts timestamp_ntz, last_ts timestamp_ntz,
        transfer_count bigint, receivers bigint
    """
    return store.table("structuring_alerts", [*SENDER_COLUMNS, "first_ts"], columns)


def start_overview(
    results: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain overview counts per risk level in `risk_counts`; a null level counts as 'Unknown'."""
    counts = (
        results.fillna({"risk_level": "Unknown"})
        .groupBy("risk_level")
        .agg(*total_columns())
    )
    return start(
        counts, store, "overview", make_upsert_handler(risk_counts(store)), interval
    )


def start_hourly_alerts(
    transfers: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain rule alert counts per event-time hour and typology in `hourly_alerts`.

    Transfers can arrive weeks late, so there is no watermark. The state grows by only three rows an hour.
    """
    counts = (
        get_rule_alerts(transfers.dropna(subset="ts"))
        .groupBy(truncate_to_hour(col("ts")).alias("hour_start"), "typology")
        .agg(count("*").alias("alert_count"), F.min("txn_id").alias("first_txn_id"))
    )
    return start(
        counts,
        store,
        "hourly_alerts",
        make_upsert_handler(hourly_alerts(store)),
        interval,
    )


def start_verdicts(
    transfers: DataFrame,
    model_calls: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each transfer's latest model reply, or its latest failed call if it has no reply, into `verdicts`.

    A transfer and its calls can arrive in any order, with unbounded delay. Instead of a stream-stream join,
    the streams are unioned and aggregated into one small state row per transfer, which does not grow with
    retries. State never expires, so it is stored on disk in RocksDB, where each micro-batch reads and
    writes only the affected rows.
    """
    has_reply = col("reply").isNotNull().alias("answered")
    ranked_call = struct(
        has_reply, "called_at", "call_id", "detection_status", "typology", "risk_level"
    )
    calls = model_calls.withColumns(answer_columns()).select(
        "txn_id", "call_id", ranked_call.alias("call")
    )
    transfer_details = transfers.select(
        "txn_id", struct("from_bank", "from_account", "ts").alias("transfer")
    )
    latest_verdicts = (
        calls.dropDuplicates(["call_id"])
        .unionByName(transfer_details, allowMissingColumns=True)
        .groupBy("txn_id")
        .agg(
            F.max("transfer").alias("transfer"),
            count("call_id").alias("call_count"),
            F.max("call").alias("call"),
        )
        .dropna(subset=["transfer", "call"])
        .select("txn_id", "transfer.*", "call_count", "call.*")
        .drop("answered", "called_at")
    )
    with configured(store.spark, ROCKSDB_STATE_CONFIG):
        return start(
            latest_verdicts,
            store,
            "verdicts",
            make_upsert_handler(verdicts(store)),
            interval,
        )


def start_structuring(
    transfers: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the current structuring bursts in `structuring_alerts`.

    A late transfer can extend a burst or merge two. Each micro-batch therefore appends to an aggregated
    activity table, recomputes the affected bursts, and deletes their superseded alerts.
    """
    activity_table = store.table("structuring_activity")
    alerts_table = structuring_alerts(store)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_activity = materialize(aggregate_structuring_activity(batch_df))
        activity_table.append(
            new_activity.sortWithinPartitions("period"), tag=f"arrival-{batch_id}"
        )
        bursts = _find_affected_bursts(new_activity, activity_table.read())
        min_ts, max_ts = bursts.selectExpr(
            "string(min(first_ts))", "string(max(last_ts))"
        ).first()
        existing_alerts = alerts_table.read().filter(
            col("first_ts").between(min_ts, max_ts)
        )
        same_sender = [existing_alerts[name] == bursts[name] for name in SENDER_COLUMNS]
        is_superseded = (existing_alerts.first_ts > bursts.first_ts) & (
            existing_alerts.first_ts <= bursts.last_ts
        )
        alerts_table.upsert(
            bursts.filter(col("receivers") >= MIN_RECEIVERS),
            removed_keys=existing_alerts.join(
                bursts, [*same_sender, is_superseded], "left_semi"
            ),
        )
        compact_when_due(batch_id, activity_table, alerts_table)

    return start(transfers, store, "structuring", update_alerts, interval)


def _find_affected_bursts(new_activity: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the bursts that overlap `new_activity`, regardless of receiver count.

    Only periods within a margin of the new activity are read. A burst at least as long as the margin may
    be truncated, so the search is repeated with a wider margin.
    """
    period_bounds = F.min("period"), F.max("period")
    affected_keys, min_period, max_period = materialize_with_metrics(
        new_activity.select(*SENDER_COLUMNS, "period").distinct(), *period_bounds
    )
    bucket_width = ((max_period or 0) - (min_period or 0)) // (_MAX_TIME_RANGES - 1) + 1
    period_ranges = (
        affected_keys.groupBy(floor(col("period") / bucket_width))
        .agg(*period_bounds)
        .collect()
    )
    first_period, last_period = (
        period_number(col(name), MAX_GAP_HOURS) for name in ("first_ts", "last_ts")
    )
    margin = FIRST_MARGIN_PERIODS
    while True:
        predicates = [
            f"period BETWEEN {lower - margin} AND {upper + margin}"
            for _, lower, upper in period_ranges
        ]
        activity_in_range = activity.filter(" OR ".join(predicates) or "false")
        bursts = materialize(
            sessionize_bursts(
                activity_in_range.join(affected_keys, SENDER_COLUMNS, "left_semi"),
                min_receivers=1,
            )
            .withColumn("period", explode(sequence(first_period, last_period)))
            .join(affected_keys, [*SENDER_COLUMNS, "period"], "left_semi")
            .drop("period")
            .distinct()
        )
        if bursts.filter(last_period - first_period >= margin).isEmpty():
            return bursts
        margin *= 8
