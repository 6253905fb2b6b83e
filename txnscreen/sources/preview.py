"""Preview the first records of each input file while scanning as little as possible."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from txnscreen.filesystem import HadoopFolder
from txnscreen.scratch import materialize
from txnscreen.session import configured
from txnscreen.sources.feed import PREVIEW_ROWS, Feed, FeedFormat, load_files, read_feed
from txnscreen.sources.offsets import OffsetIndex, with_fixed_blocks

# Per-file line limit for each pass. Files that still have too few transfers after the last are read in full.
HEAD_LINE_LIMITS = (100, 10_000)

# These settings make Spark read each file as a single block in its own partition.
_FILE_PER_TASK_CONFIG = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "4t"
)
_IDS_PER_PARTITION = 2**33


def preview_folder(
    spark: SparkSession,
    folder: str,
    feed_format: FeedFormat = FeedFormat.CSV,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return each file's column names and first `rows` transfers, skipping any number of invalid lines.

    CSV line IDs restart at 1 in each file, since the line counts of the preceding files are unknown.
    """
    if feed_format is not FeedFormat.CSV or not HadoopFolder(spark, folder).exists():
        return read_feed(spark, folder, feed_format).preview(rows)
    scan_df = load_files(spark.read, folder, feed_format)
    previews = []
    for line_limit in HEAD_LINE_LIMITS:
        head_lines = _heads(scan_df, line_limit).persist()
        preview_df = materialize(Feed(head_lines).preview(rows))
        files_at_limit = head_lines.filter(col("line_id") == line_limit).select(
            "file_name"
        )
        pending_files = files_at_limit.join(
            preview_df.filter(col("row_no") == rows), "file_name", "left_anti"
        )
        # Safe to collect: this is a subset of the file names that the driver already listed for the scan.
        pending_names = [name for (name,) in pending_files.collect()]
        head_lines.unpersist()
        previews.append(preview_df.filter(~col("file_name").isin(pending_names)))
        scan_df = scan_df.filter(col("file_name").isin(pending_names))
        if not pending_names:
            break
    else:
        index = OffsetIndex(scan_df, per_file=True)
        previews.append(Feed(index.lines(), index.opening_lines()).preview(rows))
    return reduce(DataFrame.union, previews)


def _heads(scanned: DataFrame, reach: int) -> DataFrame:
    """Read the first `reach` lines of each file, using one task per file that stops at the limit."""
    with configured(scanned.sparkSession, _FILE_PER_TASK_CONFIG):
        head_lines = with_fixed_blocks(
            _local_limit(scanned.select("file_name", "line_text"), reach)
        )
    line_id = monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    return head_lines.select(line_id.alias("line_id"), "file_name", "line_text")


def _local_limit(rows: DataFrame, count: int) -> DataFrame:
    """Limit each partition to `count` rows using Spark's LocalLimit operator.

    It is the only part of a limit that stops a scan early, and the DataFrame API does not expose it.
    """
    spark = rows.sparkSession
    local_limit_plan = rows.limit(count)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )
