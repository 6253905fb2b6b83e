"""Scatter-Gather detection: funds split from an origin across intermediaries, then pooled in a collector.

Joining all inbound legs of an intermediary (`helper`) to all its outbound legs is quadratic for a hot account.
However, an origin and a collector with n intermediaries share either one that is not hot, or a hot one and
n - 1 hotter ones. So a non-hot intermediary joins all its legs, while a hot one joins only those whose
endpoints also share a combination of hotter intermediaries. The hot intermediaries of the resulting
candidate pairs are then looked up.

Combinations grow by one intermediary at a time, and only while both an origin and a collector have them. An
account with at least as many possible extensions as there are accounts on the other side is joined to those
directly instead. Neither approach misses a pair or an intermediary.

Most accounts have too few payments to be hot, so their payments are joined directly. Only the payments of
the remaining, active accounts are aggregated into legs and materialized.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from txnscreen.functions.times import (
    block_number,
    explode_lookahead_blocks,
    hours_interval,
    period_number,
)
from txnscreen.operators.ordered import as_of_join, with_row_number
from txnscreen.operators.partitioning import semi_join
from txnscreen.operators.sieve import BloomFilter
from txnscreen.patterns.payments import account_columns, prepare_payments
from txnscreen.scratch import materialize

HOT_KEY_MIN_LEGS = 64
# Periods per time block when joining individual payments, sized so few are replicated into two blocks.
_BLOCK_SIZE = 8
_PAIR_KEYS = ["origin", "collector"]
_EDGE_KEYS = ["sender", "receiver"]
_ENDPOINT_KEYS = ["is_origin", "partner"]


def scatter_gather(
    transfers: DataFrame,
    min_helpers: int = 3,
    within_hours: int = 72,
    busy_from_legs: int = HOT_KEY_MIN_LEGS,
) -> DataFrame:
    """Return origin-collector pairs with at least `min_helpers` intermediaries relaying funds between them.

    Args:
        transfers: The transfers to search.
        min_helpers: Minimum number of distinct intermediaries per pair.
        within_hours: Maximum delay between an intermediary receiving from the origin and paying the collector.
        busy_from_legs: Minimum legs in each direction for an intermediary to be treated as a hot key.
            Does not affect results.
    """
    payments = prepare_payments(transfers).select("sender", "receiver", "ts")
    relays = _find_relays(payments, min_helpers, within_hours, busy_from_legs)
    pairs = relays.groupBy(*_PAIR_KEYS).count().filter(col("count") >= min_helpers)
    relays = materialize(semi_join(relays, pairs, _PAIR_KEYS))

    edges = relays.select("origin", "helper").union(
        relays.select("helper", "collector")
    )
    edge_hash = xxhash64(*_EDGE_KEYS)
    payments = materialize(
        BloomFilter(edges.toDF(*_EDGE_KEYS).select(edge_hash))
        .keep(payments, edge_hash)
        .distinct()
    )
    scattered = _with_nearest_payment_time(
        relays, payments, ["origin", "helper"], "not_before", "first_ts", forward=True
    )
    gathered = _with_nearest_payment_time(
        relays, payments, ["helper", "collector"], "not_after", "last_ts", forward=False
    )
    return (
        scattered.unionByName(gathered, allowMissingColumns=True)
        .groupBy(
            *account_columns("origin", "origin_"),
            *account_columns("collector", "collector_"),
        )
        .agg(
            count("first_ts").alias("helpers"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def _flag_active_accounts(payments: DataFrame, min_payments: int) -> DataFrame:
    """Add `sender_active` and `receiver_active` flags for accounts with `min_payments` or more each way.

    Uses a Bloom filter, so the flags may include false positives.
    """
    account_hashes = {side: xxhash64(side) for side in _EDGE_KEYS}
    roles = payments.select(
        posexplode(array(*account_hashes.values())).alias("role", "account")
    )
    load = least(count_if(col("role") == 0), count_if(col("role") == 1))
    active_filter = BloomFilter.of_groups(roles, col("account"), load >= min_payments)
    for side, account_hash in account_hashes.items():
        payments = active_filter.mark(payments, account_hash, f"{side}_active")
    return payments


def _aggregate_legs(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate the payments of active accounts into inbound and outbound legs, one per edge and period."""
    legs = materialize(
        payments.filter("sender_active OR receiver_active")
        .groupBy(*_EDGE_KEYS, "period", "sender_active", "receiver_active")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    leg_cols = [*_EDGE_KEYS, "period", "first", "last"]
    inbound = legs.filter("receiver_active").select(leg_cols)
    outbound = legs.filter("sender_active").select(leg_cols)
    return (
        inbound.toDF("origin", "helper", "period", "in_first", "in_last"),
        outbound.toDF("helper", "collector", "period", "out_first", "out_last"),
    )


def _pair_inactive_account_payments(payments: DataFrame) -> DataFrame:
    """Join each inactive account's inbound and outbound payments by time block, one leg per payment."""
    period = col("period")
    inbound = payments.filter("NOT receiver_active").select(
        *_EDGE_KEYS, "ts", explode_lookahead_blocks(period, _BLOCK_SIZE)
    )
    outbound = payments.filter("NOT sender_active").select(
        *_EDGE_KEYS, "ts", block_number(period, _BLOCK_SIZE)
    )
    return (
        inbound.toDF("origin", "helper", "in_first", "block")
        .join(
            outbound.toDF("helper", "collector", "out_first", "block"),
            ["helper", "block"],
        )
        .withColumns({"in_last": col("in_first"), "out_last": col("out_first")})
    )


def _find_relays(
    payments: DataFrame, min_helpers: int, within_hours: int, busy_from_legs: int
) -> DataFrame:
    """Return one row per origin, intermediary and collector; complete for pairs that reach `min_helpers`."""
    payments = _flag_active_accounts(payments, busy_from_legs).withColumn(
        "period", period_number(col("ts"), within_hours)
    )
    inbound, outbound = _aggregate_legs(payments)
    hot_edges = _rank_hot_intermediaries(inbound, outbound, busy_from_legs)
    inbound = inbound.withColumn("period", explode(array("period", col("period") + 1)))

    hot_keys = materialize(hot_edges.select("helper").distinct())
    buckets = _assign_join_buckets(hot_edges, min_helpers)
    leg_pairs = _replicate_legs_by_bucket(inbound, "origin", hot_keys, buckets).join(
        _replicate_legs_by_bucket(outbound, "collector", hot_keys, buckets),
        ["helper", "period", "lane"],
    )
    seed_relays = materialize(
        _filter_relays_in_window(leg_pairs, within_hours).union(
            _filter_relays_in_window(
                _pair_inactive_account_payments(payments), within_hours
            )
        )
    )
    hot_leg_pairs = (
        _find_candidate_intermediaries(seed_relays, hot_edges, min_helpers)
        .join(inbound, ["origin", "helper"])
        .join(outbound, ["helper", "collector", "period"])
    )
    relays = seed_relays.unionByName(
        materialize(_filter_relays_in_window(hot_leg_pairs, within_hours))
    )
    pair_hash = xxhash64(*_PAIR_KEYS)
    frequent_pair_filter = BloomFilter.of_groups(
        relays, pair_hash, count("*") >= min_helpers
    )
    return materialize(frequent_pair_filter.keep(relays, pair_hash).distinct())


def _rank_hot_intermediaries(
    inbound: DataFrame, outbound: DataFrame, busy_from_legs: int
) -> DataFrame:
    """Rank hot intermediaries by descending load per `partner` and side, as the zero-based `busier`."""
    origin_edges = inbound.select("origin", "helper", lit(True))
    collector_edges = outbound.select("collector", "helper", lit(False))
    edges = origin_edges.union(collector_edges).toDF("partner", "helper", "is_origin")
    load = least(count_if("is_origin"), count_if(~col("is_origin")))
    hot_keys = materialize(
        edges.groupBy("helper")
        .agg(load.alias("load"))
        .filter(col("load") >= busy_from_legs)
    )
    ranked = with_row_number(
        edges.join(hot_keys, "helper").distinct(),
        "rank",
        [desc("load"), "helper"],
        _ENDPOINT_KEYS,
    )
    return materialize(
        ranked.select(*_ENDPOINT_KEYS, "helper", (col("rank") - 1).alias("busier"))
    )


def _assign_join_buckets(hot_edges: DataFrame, min_helpers: int) -> DataFrame:
    """Assign the buckets (`lane`) in which a `partner`'s legs join the other side's at a hot intermediary.

    Each combination has two buckets: one for the origins that stop extending at it plus all of its
    collectors, and one with the roles reversed.
    """
    is_origin = col("is_origin")
    num_hotter = col("busier")
    buckets = []
    extensions = hot_edges.toDF(*_ENDPOINT_KEYS, "next_helper", "next_busier")
    combinations = hot_edges.withColumn("combination", xxhash64("helper"))
    for remaining in reversed(range(min_helpers)):
        combinations = combinations.filter(num_hotter >= remaining)
        shared = materialize(
            combinations.join(
                _match_combination_sides(combinations), ["combination", "is_origin"]
            )
        )
        should_stop = col("others.count") <= num_hotter if remaining else is_origin
        other_side_stops = (
            col("own.count") <= col("others.busier") if remaining else ~is_origin
        )
        for in_bucket, side in (
            (should_stop, is_origin),
            (other_side_stops, ~is_origin),
        ):
            buckets.append(
                shared.filter(in_bucket).select(
                    *_ENDPOINT_KEYS, "helper", xxhash64("combination", side)
                )
            )

        updates = {
            "busier": col("next_busier"),
            "combination": xxhash64("combination", "next_helper"),
        }
        extended = (
            shared.filter(~should_stop)
            .join(extensions, _ENDPOINT_KEYS)
            .filter(col("next_busier") < num_hotter)
        )
        combinations = extended.withColumns(updates).select(combinations.columns)
    return reduce(DataFrame.union, buckets).toDF(*_ENDPOINT_KEYS, "helper", "lane")


def _match_combination_sides(combinations: DataFrame) -> DataFrame:
    """Return each side's `count` and maximum `busier` for combinations with both origins and collectors."""

    def aggregate_side(on_side: Column) -> Column:
        max_hotter = F.max(when(on_side, col("busier")))
        return struct(count_if(on_side).alias("count"), max_hotter.alias("busier"))

    side_stats = aggregate_side(col("is_origin")).alias("origins"), aggregate_side(
        ~col("is_origin")
    ).alias("collectors")
    shared = (
        combinations.groupBy("combination")
        .agg(*side_stats)
        .filter("origins.count > 0 AND collectors.count > 0")
    )
    unpivot_expr = "stack(2, true, origins, collectors, false, collectors, origins) AS (is_origin, own, others)"
    return materialize(shared.selectExpr("combination", unpivot_expr))


def _replicate_legs_by_bucket(
    legs: DataFrame, account_col: str, hot_keys: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Replicate each leg into its join buckets. All legs of a non-hot intermediary share one bucket."""
    side_buckets = buckets.filter(
        col("is_origin") == (account_col == "origin")
    ).withColumnRenamed("partner", account_col)
    non_hot_legs = legs.join(hot_keys, "helper", "left_anti").withColumn("lane", lit(0))
    return non_hot_legs.unionByName(
        legs.join(side_buckets.drop("is_origin"), [account_col, "helper"])
    )


def _find_candidate_intermediaries(
    seed_relays: DataFrame, hot_edges: DataFrame, min_helpers: int
) -> DataFrame:
    """For each pair that can reach `min_helpers`, list the hot intermediaries of the endpoint with fewer."""
    degrees = materialize(hot_edges.groupBy(_ENDPOINT_KEYS).count())
    origin_degrees = degrees.filter("is_origin").selectExpr(
        "partner AS origin", "count AS of_origin"
    )
    collector_degrees = degrees.filter("NOT is_origin").selectExpr(
        "partner AS collector", "count AS of_collector"
    )
    origin_filter = BloomFilter(origin_degrees.select(xxhash64("origin")))
    return (
        origin_filter.keep(seed_relays, xxhash64("origin"))
        .groupBy(*_PAIR_KEYS)
        .count()
        .join(origin_degrees, "origin")
        .join(collector_degrees, "collector")
        .filter(col("count") + least("of_origin", "of_collector") >= min_helpers)
        .withColumn("is_origin", col("of_origin") <= col("of_collector"))
        .withColumn(
            "partner", when(col("is_origin"), col("origin")).otherwise(col("collector"))
        )
        .join(hot_edges, _ENDPOINT_KEYS)
        .select(*_PAIR_KEYS, "helper")
    )


def _filter_relays_in_window(leg_pairs: DataFrame, within_hours: int) -> DataFrame:
    """Return the relays that forward funds within `within_hours`, with time bounds for their payments.

    Expects aggregated legs to be paired with legs from the same or the next period.
    """
    max_delay = hours_interval(within_hours)
    in_window = (col("in_first") < col("out_last")) & (
        col("out_first") <= col("in_last") + max_delay
    )
    return (
        leg_pairs.filter(in_window & (col("origin") != col("collector")))
        .groupBy(*_PAIR_KEYS, "helper")
        .agg(
            F.min(greatest("in_first", col("out_first") - max_delay)).alias(
                "not_before"
            ),
            F.max(least("out_last", col("in_last") + max_delay)).alias("not_after"),
        )
    )


def _with_nearest_payment_time(
    relays: DataFrame,
    payments: DataFrame,
    edge_cols: list[str],
    bound_col: str,
    output_col: str,
    forward: bool,
) -> DataFrame:
    """Add `output_col`: the edge's nearest payment time at or after `bound_col` (before, if not `forward`)."""
    payment_times = payments.toDF(*edge_cols, bound_col).withColumn(
        output_col, col(bound_col)
    )
    return as_of_join(
        relays, payment_times, edge_cols, bound_col, output_col, forward=forward
    )
