"""Rapid Cycle detection: an identical amount returning to its sender within hours, in two to four transfers.

Cycles are never enumerated, because quadratically many can pass through a hub account. Instead:

* Only the earliest continuation matters, so each step is an as-of join against precomputed paths.
* Two-hop paths are precomputed only through accounts with a lower degree than one of the path's
  endpoints. Starting from any of its transfers, every cycle can be composed of these paths and single
  hops, without a two-hop path through its highest-degree account.
* A walk that visits an account twice contains a cycle that closes no later and has fewer hops, so the best
  walk is always a simple cycle and needs no explicit check.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    least,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from txnscreen.functions.times import hours_interval, period_number, seconds_between
from txnscreen.operators.ordered import as_of_join
from txnscreen.operators.sieve import BloomFilter
from txnscreen.patterns.payments import prepare_payments
from txnscreen.scratch import materialize

_MAX_HOPS = 4


def rapid_cycles(transfers: DataFrame, within_hours: int = 24) -> DataFrame:
    """Return each transfer that starts a cycle, with its first cycle by closing time, txn_id, then hops."""
    edges = materialize(_build_windowed_edges(transfers, within_hours))
    start = struct("src", "dst", "ts").alias("start")
    one_hop = edges.groupBy(start).agg(F.min("txn_id").alias("txn_id"))
    arrival = struct("start.ts", "txn_id").alias("arrival")
    one_hop = one_hop.select(
        "start", col("start.dst").alias("reached"), lit(1).alias("hops"), arrival
    )
    node_triples = materialize(
        _find_two_hop_paths(edges.select("src", "dst").distinct())
    )

    def extend_in_window(
        paths: DataFrame, dst_col: str, leg_hops: Column, legs: DataFrame
    ) -> DataFrame:
        extended = _extend_paths(paths.withColumn("leg_hops", leg_hops), dst_col, legs)
        return extended.filter(
            col("arrival.ts") <= col("start.ts") + hours_interval(within_hours)
        )

    src, dst = col("start.src"), col("start.dst")
    first_edges = one_hop.join(
        node_triples, (src == col("first")) & (dst == col("middle"))
    )
    second_edges = one_hop.join(
        node_triples, (src == col("middle")) & (dst == col("last"))
    )
    two_hops = materialize(extend_in_window(first_edges, "last", lit(1), one_hop))
    three_hops = extend_in_window(second_edges, "first", lit(2), two_hops)
    closing_hops = explode(sequence(lit(1), least(lit(2), _MAX_HOPS - col("hops"))))
    cycles = extend_in_window(
        one_hop.union(two_hops).union(three_hops),
        "start.src",
        closing_hops,
        one_hop.union(two_hops),
    )

    earliest_cycles = materialize(
        cycles.groupBy("start").agg(F.min(struct("arrival", "hops")).alias("loop"))
    )
    return (
        edges.filter("opens_window")
        .select("txn_id", start)
        .join(earliest_cycles, "start")
        .select(
            col("txn_id").alias("first_txn_id"),
            col("loop.arrival.txn_id").alias("closing_txn_id"),
            "loop.hops",
            seconds_between(col("start.ts"), col("loop.arrival.ts")).alias(
                "elapsed_seconds"
            ),
        )
    )


def _build_windowed_edges(transfers: DataFrame, within_hours: int) -> DataFrame:
    """Convert payments to edges between nodes keyed by account, amount, currency and two-period window.

    Only edges between nodes that both receive and send are needed, which leaves very few. A first pass
    that ignores time prunes most payments before the rest are exploded into their two windows.
    """
    period = period_number(col("ts"), within_hours)
    payments = _filter_relay_edges(prepare_payments(transfers), "currency", "amount")
    payments = materialize(
        payments.select("txn_id", "ts", "sender", "receiver", "currency", "amount")
    )
    payments = payments.withColumn("window", explode(array(period, period - 1)))
    payments = _filter_relay_edges(payments, "currency", "amount", "window")
    opens_window = (col("window") == period).alias("opens_window")
    return payments.select(
        "txn_id",
        "ts",
        opens_window,
        _node_key("sender").alias("src"),
        _node_key("receiver").alias("dst"),
    )


def _filter_relay_edges(payments: DataFrame, *match_cols: str) -> DataFrame:
    """Keep payments whose accounts each send and receive payments with the same `match_cols` values.

    Uses a Bloom filter, so the result may include false positives.
    """
    node_hashes = [
        xxhash64(account_col, *match_cols) for account_col in ("sender", "receiver")
    ]
    roles = payments.select(posexplode(array(*node_hashes)).alias("role", "node"))
    relay_filter = BloomFilter.of_groups(
        roles, col("node"), F.min("role") < F.max("role")
    )
    for node_hash in node_hashes:
        payments = relay_filter.keep(payments, node_hash)
    return payments


def _node_key(account_col: str) -> Column:
    return concat_ws(
        "|", account_col, "currency", "amount", "window", length(account_col)
    )


def _find_two_hop_paths(edges: DataFrame) -> DataFrame:
    """Return the paths (`first`, `middle`, `last`) whose middle node does not rank highest by degree."""
    nodes = edges.select(explode(array("src", "dst")).alias("node"))
    degree_ranks = materialize(
        nodes.groupBy("node").agg(
            struct(count("*").alias("partners"), "node").alias("rank")
        )
    )
    ranked_edges = (
        edges.join(degree_ranks.toDF("src", "src_rank"), "src")
        .join(degree_ranks.toDF("dst", "dst_rank"), "dst")
        .select("src", "dst", (col("src_rank") < col("dst_rank")).alias("rises"))
    )
    # An edge that descends in rank may be followed by any edge, an ascending one only by an ascending one.
    next_directions = explode(array_distinct(array("rises", lit(True))))
    first_edges = ranked_edges.select("src", "dst", next_directions).toDF(
        "first", "middle", "rises"
    )
    paths = first_edges.join(
        ranked_edges.toDF("middle", "last", "rises"), ["middle", "rises"]
    )
    return paths.filter(col("first") != col("last")).drop("rises")


def _extend_paths(paths: DataFrame, dst_col: str, legs: DataFrame) -> DataFrame:
    """Extend each path to the node in `dst_col` with the earliest-arriving later leg of `leg_hops` hops."""
    join_keys = ["src", "dst", "leg_hops"]
    probes = paths.select(
        col("reached").alias("src"),
        col(dst_col).alias("dst"),
        "leg_hops",
        "arrival.ts",
        "start",
        "hops",
    )
    candidate_legs = legs.select(
        "start.src",
        col("reached").alias("dst"),
        col("hops").alias("leg_hops"),
        "start.ts",
        "arrival",
    )
    joined = as_of_join(
        probes,
        candidate_legs,
        join_keys,
        "ts",
        "arrival",
        forward=True,
        inclusive=False,
    )
    return joined.select(
        "start",
        col("dst").alias("reached"),
        (col("hops") + col("leg_hops")).alias("hops"),
        "arrival",
    )
