"""Arithmetic on `timestamp_ntz` columns that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, floor, hour, sequence, unix_date


def hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {hours:d} HOURS")


def seconds_interval(seconds: int) -> Column:
    return expr(f"INTERVAL {seconds:d} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def period_number(ts: Column, period_hours: int) -> Column:
    """Return the period index of `ts`. For timestamps at most one period apart, it differs by at most 1."""
    epoch_hours = unix_date(ts.cast("date")).cast("bigint") * 24 + hour(ts)
    return floor(epoch_hours / period_hours)


def block_number(period: Column, periods_per_block: int) -> Column:
    """Return the index of the block that contains `period`."""
    return floor(period / periods_per_block)


def explode_lookahead_blocks(period: Column, periods_per_block: int) -> Column:
    """Emit one row for the block of `period`, and another for the next period's block if it differs."""
    return explode(
        sequence(
            block_number(period, periods_per_block),
            block_number(period + 1, periods_per_block),
        )
    )


def truncate_to_hour(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz") + hours_interval(1) * hour(ts)
