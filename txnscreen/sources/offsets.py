"""Assign sequential IDs to the lines of text files on read, without sorting or copying the data.

A single task reads each file block in order, so the first pass only counts the lines per block. The
cumulative sums of these counts form an offset index. Later passes add a line's position within its block to
the block's offset. Large files stay split across tasks throughout.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    mode,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    trim,
    when,
)

from txnscreen.operators.partitioning import materialize_lookup_table

_BLOCK_KEYS = ["file_name", "block_start"]


def is_non_blank_line() -> Column:
    return trim("line_text") != ""


class OffsetIndex:
    """An index of block offsets that assigns line IDs, ordered by file name and position.

    Args:
        scan_df: A text file scan with file_name, block_start, block_length and line_text.
        ids_after: IDs start at this value plus one.
        per_file: Whether to restart numbering in each file.
    """

    def __init__(
        self, scan_df: DataFrame, ids_after: int = 0, per_file: bool = False
    ) -> None:
        self._placed = with_fixed_blocks(scan_df).withColumn(
            "place", monotonically_increasing_id()
        )
        blocks = self._placed.groupBy(_BLOCK_KEYS).agg(
            count("*").alias("lines"),
            F.max("place").alias("last_place"),
            min_by(
                struct("place", "line_text"), when(is_non_blank_line(), col("place"))
            ).alias("opening"),
            # Including mode() makes Spark use hash aggregation for the text instead of sorting all lines.
            mode("block_length").alias("bytes"),
        )
        # The window has only one row per block, no more than the driver already lists to plan the scan.
        block_window = Window.partitionBy(
            "file_name" if per_file else spark_partition_id()
        ).orderBy(*_BLOCK_KEYS)
        offset = ids_after + F.sum("lines").over(block_window) - col("last_place")
        self._blocks = materialize_lookup_table(
            blocks.coalesce(1).withColumn("offset", offset)
        )

    def lines(self) -> DataFrame:
        """Return line_id, file_name and line_text for all lines. Each action rescans the files."""
        return _numbered(
            self._placed.join(self._blocks.select(*_BLOCK_KEYS, "offset"), _BLOCK_KEYS)
        )

    def opening_lines(self) -> DataFrame:
        """Return each block's first non-blank line, with the same schema as `lines`, without scanning the files."""
        return _numbered(
            self._blocks.dropna(subset="opening").select(
                "file_name", "offset", "opening.*"
            )
        )


def _numbered(df: DataFrame) -> DataFrame:
    return df.select(
        (col("offset") + col("place")).alias("line_id"), "file_name", "line_text"
    )


def with_fixed_blocks(scan_df: DataFrame) -> DataFrame:
    """Pin the scan's file blocks and partitions so that they are identical on every read.

    Spark recomputes block sizes for each action from the cluster's current core count. Converting the scan to
    a JVM RDD plans them only once. Nothing is persisted, and no rows are serialized to Python.
    """
    spark = scan_df.sparkSession
    java_df = scan_df.withColumn("line_text", col("line_text").cast("binary"))._jdf
    pinned_df = DataFrame(
        spark._jsparkSession.createDataFrame(java_df.toJavaRDD(), java_df.schema()),
        spark,
    )
    return pinned_df.withColumn("line_text", col("line_text").cast("string"))
