"""Stack and Cycle detection: trace chains of onward payments over any number of hops.

Each payment has at most one onward payment, so the links form trees with edges directed towards the root.
Chains are never traversed hop by hop: the number of iterations is logarithmic in the longest chain's length.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when, xxhash64

from txnscreen.functions.times import seconds_between
from txnscreen.operators.ordered import as_of_join
from txnscreen.patterns.onward import DEFAULT_SEARCH, OnwardSearch
from txnscreen.patterns.payments import account_columns
from txnscreen.scratch import materialize

MIN_STACK_HOPS = 3


def money_cycles(
    transfers: DataFrame, search: OnwardSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return each transfer whose onward chain leads back to its sender, with the closing transfer."""
    return _build_cycles(
        _find_closing_transfers(_resolve_chain_links(transfers, search))
    )


def stack_chains(
    transfers: DataFrame,
    min_hops: int = MIN_STACK_HOPS,
    search: OnwardSearch = DEFAULT_SEARCH,
) -> DataFrame:
    """Return maximal chains of at least `min_hops` transfers that never lead back to the first sender."""
    links = _resolve_chain_links(transfers, search)
    heads = _heads(links, min_hops)
    return _build_stacks(links, heads, _find_closing_transfers(links, starts=heads))


def find_stacks_and_cycles(
    transfers: DataFrame,
    min_hops: int = MIN_STACK_HOPS,
    search: OnwardSearch = DEFAULT_SEARCH,
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `stack_chains` and `money_cycles`, resolving the chains only once."""
    links = _resolve_chain_links(transfers, search)
    cycles = materialize(_find_closing_transfers(links))
    return _build_stacks(links, _heads(links, min_hops), cycles), _build_cycles(cycles)


def _build_cycles(cycles: DataFrame) -> DataFrame:
    return cycles.select(
        col("txn_id").alias("first_txn_id"),
        *account_columns("payment.sender", "from_"),
        col("closing.txn_id").alias("closing_txn_id"),
        (col("distance") - col("closing.distance") + 2).alias("hops"),
        seconds_between(col("payment.ts"), col("closing.ts")).alias("elapsed_seconds"),
        (col("closing.amount") / col("payment.amount")).alias("returned_share"),
    )


def _heads(links: DataFrame, min_hops: int) -> DataFrame:
    return links.filter(col("is_head") & (col("distance") + 1 >= min_hops))


def _build_stacks(links: DataFrame, heads: DataFrame, cycles: DataFrame) -> DataFrame:
    tails = (
        links.filter(col("distance") == 1)
        .select("target", col("onward").alias("last"))
        .distinct()
    )
    return (
        heads.join(cycles.select("txn_id"), "txn_id", "left_anti")
        .join(tails, "target")
        .select(
            col("txn_id").alias("first_txn_id"),
            col("target").alias("last_txn_id"),
            (col("distance") + 1).alias("hops"),
            col("payment.ts").alias("first_ts"),
            col("last.ts").alias("last_ts"),
            col("payment.amount").alias("first_paid"),
            col("last.amount").alias("last_paid"),
        )
    )


def _resolve_chain_links(transfers: DataFrame, search: OnwardSearch) -> DataFrame:
    """Return each link with its chain's last transfer (`target`), `distance` to it and segment (`strand`).

    Uses pointer jumping: each iteration doubles the distance a link's pointer covers. A segment is the set
    of links that share the same minimum hash over their upstream heads. It is an unbranched part of a
    chain, and since the hashes are effectively random, a chain crosses only O(log n) segments. Hashes of
    distinct 64-bit ids never collide, because xxhash64 is a bijection on them.
    """
    links = materialize(
        search.links(transfers).withColumn("target", col("onward.txn_id"))
    )
    non_heads = links.select(
        col("target").alias("txn_id"), lit(False).alias("is_head")
    ).distinct()
    links = links.join(non_heads, "txn_id", "left").fillna({"is_head": True})
    pointers = links.withColumns(
        {
            "distance": lit(1),
            "strand": when(col("is_head"), xxhash64("txn_id")),
            "at_end": lit(False),
        }
    )
    while True:
        downstream = pointers.select(
            "txn_id", struct("target", "distance", "at_end")
        ).toDF("target", "ahead")
        upstream = (
            pointers.groupBy("target").agg(F.min("strand")).toDF("txn_id", "upstream")
        )
        updates = {
            "target": coalesce("ahead.target", "target"),
            "distance": col("distance") + coalesce("ahead.distance", lit(0)),
            "at_end": coalesce("ahead.at_end", lit(True)),
            "strand": least("strand", "upstream"),
        }
        joined = pointers.join(upstream, "txn_id", "left").join(
            downstream, "target", "left"
        )
        pointers = materialize(joined.withColumns(updates).drop("ahead", "upstream"))
        if pointers.filter("NOT at_end").isEmpty():
            return pointers


def _find_closing_transfers(
    links: DataFrame, starts: DataFrame | None = None
) -> DataFrame:
    """Return the `starts` that lead back to their sender, with the first transfer to do so as `closing`."""
    closing = struct("distance", "onward.txn_id", "onward.ts", "onward.amount").alias(
        "closing"
    )
    closing_candidates = links.select(
        "strand",
        col("onward.receiver").alias("home"),
        col("distance").alias("place"),
        closing,
    )
    segments = _find_traversed_segments(links, links if starts is None else starts)
    probes = segments.withColumn("home", col("payment.sender"))
    return (
        as_of_join(
            probes,
            closing_candidates,
            ["strand", "home"],
            "place",
            "closing",
            forward=False,
        )
        .dropna(subset="closing")
        .groupBy("txn_id", "payment", "distance")
        .agg(F.max("closing").alias("closing"))
    )


def _find_traversed_segments(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the segments each start traverses, with the distance from entry to chain end as `place`."""
    next_links = links.select(
        col("txn_id").alias("next_id"),
        col("strand").alias("next_strand"),
        col("distance").alias("place"),
    )
    transitions = materialize(
        links.select("strand", col("onward.txn_id").alias("next_id"))
        .join(next_links, "next_id")
        .filter(col("strand") != col("next_strand"))
    )
    start_cols = ["txn_id", "payment", "distance"]
    frontiers = [starts.select(*start_cols, "strand", col("distance").alias("place"))]
    while not frontiers[-1].isEmpty():
        expanded = frontiers[-1].drop("place").join(transitions, "strand")
        frontiers.append(
            materialize(
                expanded.select(
                    *start_cols, col("next_strand").alias("strand"), "place"
                )
            )
        )
    return reduce(DataFrame.union, frontiers)
