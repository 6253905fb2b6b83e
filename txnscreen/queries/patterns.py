"""Queries that run the laundering pattern detectors on the input transfers."""

from pyspark.sql import DataFrame, SparkSession

from txnscreen.patterns import (
    chains,
    fans,
    loops,
    networks,
    onward,
    pooling,
    structuring,
)
from txnscreen.plans.watchlist import build_watchlist
from txnscreen.queries.workspace import create_empty_store
from txnscreen.sources.tables import read_table


def flagged_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by rule-flagged transfers."""
    return networks.flagged_networks(read_table(spark, data_dir, "transfers"))


def fan_out_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which one account paid five or more accounts at multiple banks."""
    return fans.fan_out_days(read_table(spark, data_dir, "transfers"))


def fan_in_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's 24-hour window with the most distinct senders, requiring at least five."""
    return fans.fan_in_peaks(read_table(spark, data_dir, "transfers"))


def slow_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts where small payments from many senders added up to a reportable amount over weeks."""
    return fans.slow_aggregation(read_table(spark, data_dir, "transfers"))


def structuring_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of payments just under the reporting threshold from one sender to three or more receivers."""
    return structuring.structuring_bursts(read_table(spark, data_dir, "transfers"))


def scatter_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origin-collector pairs that moved funds through three or more intermediaries within 72 hours."""
    return pooling.scatter_gather(read_table(spark, data_dir, "transfers"))


def onward_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transfer, find the next payment in which its receiver forwarded nearly the same amount."""
    return onward.onward_transfers(read_table(spark, data_dir, "transfers"))


def stack_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acyclic transfer chains that forward nearly the full amount at each hop."""
    return chains.stack_chains(read_table(spark, data_dir, "transfers"))


def money_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfer chains that return funds to the original sender."""
    return chains.money_cycles(read_table(spark, data_dir, "transfers"))


def rapid_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles in which an identical amount returned to its sender within a day."""
    return loops.rapid_cycles(read_table(spark, data_dir, "transfers"))


def typology_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts matching any of the eight typologies, marking those also flagged by the rules."""
    transfers = read_table(spark, data_dir, "transfers")
    return build_watchlist(
        create_empty_store(spark), transfers, read_table(spark, data_dir, "typologies")
    )
