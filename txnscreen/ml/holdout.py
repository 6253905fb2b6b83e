"""Time-based train/test split, so models are evaluated on transfers later than all their training data."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def is_held_out(time_column: str, cutoff: str) -> Column:
    """Return true for timestamps at or after `cutoff`, and for nulls, whose actual time could be after it."""
    return ~(col(time_column) < lit(cutoff).cast("timestamp_ntz")).eqNullSafe(True)
