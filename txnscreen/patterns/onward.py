"""Pass-through detection: match each incoming payment to the next outgoing one of nearly the same amount.

A Bloom filter first prunes most payments, because their account has no similar amount moving in the opposite
direction around that time. The rest are bucketed by account, currency and period, and each incoming payment
probes the two buckets that its time window overlaps. If every bucket of an account is small on at least one
side, a plain join takes linear work. Accounts that are hot keys on both sides use a search tree of min/max
statistics instead, which takes logarithmic work per payment.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    log,
    log1p,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnscreen.functions.times import (
    block_number,
    explode_lookahead_blocks,
    hours_interval,
    period_number,
    seconds_between,
)
from txnscreen.operators.ordered import with_row_number
from txnscreen.operators.partitioning import explode_buckets, hash_bucket
from txnscreen.operators.sieve import BloomFilter
from txnscreen.patterns.payments import prepare_payments
from txnscreen.scratch import materialize

# `ledger` is a hash of the other two keys and is faster to sort and group by. It replaces them only where a
# collision would at worst cause an account to be treated as a hot key.
_LEDGER_KEYS = ["ledger", "holder", "currency"]
_TREE_KEYS = [*_LEDGER_KEYS, "band"]
MAX_NODE_COPIES = 256
# Number of time windows and amount ranges per prefilter region, sized so most payments probe only one region.
_REGION_SPAN = 4


@dataclass(frozen=True)
class OnwardSearch:
    """Finds onward payments.

    Attributes:
        within_hours: Maximum delay before the onward payment, which must be strictly later.
        min_share: Minimum fraction of the incoming amount to forward. The onward amount may not exceed
            the incoming amount.
        max_joined: Maximum payments on the smaller side of a bucket before the tree search replaces the join.
        fan_out: Children per node of the search tree.

    `max_joined` and `fan_out` only affect performance, not results.
    """

    within_hours: int = 72
    min_share: float = 0.9
    max_joined: int = 256
    fan_out: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.min_share < 1 or self.fan_out < 2:
            raise ValueError(
                "min_share must lie strictly between 0 and 1, and fan_out be at least 2"
            )

    def links(self, transfers: DataFrame) -> DataFrame:
        """Return each forwarded `payment` with its txn_id and first `onward` match by time, then txn_id."""
        candidates = materialize(self._candidates(transfers))
        candidates = candidates.withColumn(
            "period", period_number(col("ts"), self.within_hours)
        )
        outgoing = _key_by_account(
            candidates.filter("is_sent"), "sender", other_side="receiver", name="onward"
        )
        incoming = _key_by_account(
            candidates.filter("NOT is_sent"),
            "receiver",
            other_side="sender",
            name="payment",
        )
        probes = incoming.withColumn(
            "period", explode(array("period", col("period") + 1))
        )

        hot_keys = self._crowded(
            probes.join(self._crowded(outgoing), ["ledger", "period"], "left_semi")
        )
        pairs = probes.join(
            outgoing.join(hot_keys, "ledger", "left_anti"), [*_LEDGER_KEYS, "period"]
        )
        sent_at = col("onward.ts")
        is_match = self._in_range(col("onward.amount")) & _overlaps_time_window(
            sent_at, sent_at
        )
        matches = (
            self._with_deadline(pairs).filter(is_match).select("payment", "onward")
        )
        if not hot_keys.isEmpty():
            hot_sides = (
                side.join(hot_keys, "ledger", "left_semi")
                for side in (incoming, outgoing)
            )
            matches = matches.union(self._search_trees(*hot_sides))
        return matches.groupBy("payment.txn_id", "payment").agg(
            F.min("onward").alias("onward")
        )

    def _candidates(self, transfers: DataFrame) -> DataFrame:
        """Return the outgoing (`is_sent`) and incoming payments that may have a match.

        A payment is a candidate if its region, a hash of account, currency, amount bucket and time block,
        contains payments in both directions.
        """

        def amount_bucket(amount: Column) -> Column:
            return floor(log1p(amount) / (-_REGION_SPAN * math.log(self.min_share)))

        def key_by_region(df: DataFrame, account_col: str) -> DataFrame:
            region = xxhash64(account_col, "currency", "size", "block")
            return df.select(
                *payment_cols,
                lit(account_col == "sender").alias("is_sent"),
                region.alias("region"),
            )

        payment_cols = "txn_id", "ts", "sender", "receiver", "amount", "currency"
        payments = prepare_payments(transfers)
        amount = col("amount")
        period = period_number(col("ts"), self.within_hours)
        sent = payments.withColumns(
            {"size": amount_bucket(amount), "block": block_number(period, _REGION_SPAN)}
        )
        received = payments.withColumn(
            "size",
            explode(
                sequence(amount_bucket(amount * self.min_share), amount_bucket(amount))
            ),
        )
        received = received.withColumn(
            "block", explode_lookahead_blocks(period, _REGION_SPAN)
        )
        combined = key_by_region(sent, "sender").union(
            key_by_region(received, "receiver")
        )
        region_filter = BloomFilter.of_groups(
            combined, col("region"), F.min("is_sent") < F.max("is_sent")
        )
        return region_filter.keep(combined, col("region")).drop("region").distinct()

    def _crowded(self, df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy("ledger", "period")
            .count()
            .filter(col("count") > self.max_joined)
        )

    def _with_deadline(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "deadline", col("payment.ts") + hours_interval(self.within_hours)
        )

    def _in_range(self, amount: Column) -> Column:
        received_amount = col("payment.amount")
        return amount.between(received_amount * self.min_share, received_amount)

    def _may_hold_a_hit(self, child: Column) -> Column:
        in_range = self._in_range(child["low"]) | self._in_range(child["high"])
        return _overlaps_time_window(child["first"], child["last"]) & in_range

    def _band(self, amount: Column) -> Column:
        """Return the log-scale band of `amount`. Bands are slightly narrower than the matching amount range.

        The range therefore never lies strictly inside a band, so a set of payments from one band has an
        amount in the range if and only if its minimum or maximum is in the range.
        """
        return floor(log(amount) / (-0.99 * math.log(self.min_share)))

    def _search_trees(self, incoming: DataFrame, outgoing: DataFrame) -> DataFrame:
        """Search each band's tree from the root down for the earliest matching payment."""
        received_amount = col("payment.amount")
        bands = sequence(
            self._band(received_amount * self.min_share), self._band(received_amount)
        )
        num_partitions = int(
            incoming.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        incoming = incoming.repartition(num_partitions, "payment.txn_id")
        probes = self._with_deadline(incoming).withColumns(
            {"band": explode(bands), "node": lit(0)}
        )
        probe_cols = [*_TREE_KEYS, "payment", "deadline"]

        # A child that starts at or before the payment may only have earlier matches, so also probe the next.
        may_be_too_early = get("children", 0)["first"] <= col("payment.ts")
        children_to_probe = inline(
            F.slice("children", 1, when(may_be_too_early, 2).otherwise(1))
        )
        # There are few hot accounts, so the join sorts faster with `node` as its first key.
        join_keys = ["node", "copy", "band", *_LEDGER_KEYS]
        for height, level in reversed(list(enumerate(self._tree_levels(outgoing)))):
            # Salt the join to avoid skew: higher nodes receive more probes and get proportionally more copies.
            num_salts = min(self.fan_out**height, num_partitions, MAX_NODE_COPIES)
            salted_probes = probes.select(
                *probe_cols,
                "node",
                hash_bucket(num_salts, "payment.txn_id").alias("copy"),
            )
            joined = salted_probes.join(
                level.withColumn("copy", explode_buckets(num_salts)), join_keys
            )
            pruned = joined.withColumn(
                "children", F.filter("children", self._may_hold_a_hit)
            )
            probes = pruned.select(*probe_cols, children_to_probe)
        return probes.select("payment", "onward")

    def _tree_levels(self, outgoing: DataFrame) -> list[DataFrame]:
        """Build the tree levels bottom-up. Nodes hold time-ordered `children` with time and amount bounds."""
        banded = outgoing.withColumn("band", self._band(col("onward.amount")))
        ts = col("onward.ts")
        amount = col("onward.amount")
        bounds = {"first": ts, "last": ts, "low": amount, "high": amount}
        numbered = with_row_number(
            banded, "position", ["onward.ts", "onward.txn_id"], _TREE_KEYS
        )
        nodes = numbered.withColumns({"node": col("position") - 1, **bounds})

        child = struct("node", *bounds, "onward")
        levels = []
        while not levels or not nodes.filter(col("node") > 0).isEmpty():
            parents = nodes.groupBy(
                *_TREE_KEYS, expr(f"node div {self.fan_out:d}").alias("node")
            ).agg(
                sort_array(collect_list(child)).alias("children"),
                *(F.min(name).alias(name) for name in ("first", "low")),
                *(F.max(name).alias(name) for name in ("last", "high")),
            )
            nodes = materialize(parents)
            child = struct("node", *bounds)
            levels.append(nodes)
        return levels


DEFAULT_SEARCH = OnwardSearch()


def _key_by_account(
    payments: DataFrame, account_col: str, other_side: str, name: str
) -> DataFrame:
    """Key payments by their sender or receiver, and pack the payment fields into the struct `name`."""
    return payments.select(
        xxhash64(account_col, "currency").alias("ledger"),
        col(account_col).alias("holder"),
        "currency",
        "period",
        struct("ts", "txn_id", "amount", other_side).alias(name),
    )


def _overlaps_time_window(first_ts: Column, last_ts: Column) -> Column:
    """Check whether [`first_ts`, `last_ts`] overlaps the window in which `payment` may be forwarded."""
    return (last_ts > col("payment.ts")) & (first_ts <= col("deadline"))


def onward_transfers(
    transfers: DataFrame, search: OnwardSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return each forwarded transfer with its onward transfer, the delay and the fraction forwarded."""
    return search.links(transfers).select(
        "txn_id",
        col("onward.txn_id").alias("onward_txn_id"),
        seconds_between(col("payment.ts"), col("onward.ts")).alias("wait_seconds"),
        (col("onward.amount") / col("payment.amount")).alias("passed_share"),
    )
