"""Bloom filter for dropping irrelevant rows before a shuffle.

A search first groups 64-bit hashes, which are much narrower than the rows, to find the keys that can produce
a result. Those keys are added to a Bloom filter, stored as a table of bounded size and applied with a
broadcast join. It has no false negatives but some false positives, so the exact search must still follow.
Adding keys raises the false positive rate, but never grows the table beyond its bound.
"""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

from txnscreen.scratch import materialize

# Must be a power of two. A key's low bits select a word, and its high bits select four bits in that word.
MAX_WORDS = 2**20
_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """A Bloom filter built from `keys_df`, a DataFrame with a single column of 64-bit hashes."""

    def __init__(self, keys_df: DataFrame) -> None:
        keys_by_word = keys_df.toDF("_key").groupBy(_word().alias("_word"))
        self._words = materialize(keys_by_word.agg(bit_or(_bits()).alias("_bits")))

    @classmethod
    def of_groups(cls, rows: DataFrame, key: Column, having: Column) -> Self:
        """Build a filter containing each hash `key` whose `rows` satisfy the aggregate condition `having`.

        `having` must be monotonic (more rows never make it false), so hash collisions only add false positives.
        """
        groups_df = rows.groupBy(key.alias("_key")).agg(having.alias("_wanted"))
        return cls(groups_df.filter("_wanted").select("_key"))

    def mark(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Add the boolean column `name`, true if the hash `key` passes. Equal keys get the same result."""
        keyed_df = rows.withColumn("_key", key).withColumn("_word", _word())
        missing_bits = _bits().bitwiseAND(bitwise_not("_bits"))
        flagged_df = keyed_df.join(broadcast(self._words), "_word", "left").withColumn(
            name, missing_bits.eqNullSafe(0)
        )
        return flagged_df.drop("_key", "_word", "_bits")

    def keep(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the `rows` whose hash `key` passes the filter."""
        return self.mark(rows, key, "_passes").filter("_passes").drop("_passes")


def _word() -> Column:
    return col("_key").bitwiseAND(MAX_WORDS - 1)


def _bits() -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
