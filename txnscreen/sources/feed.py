"""Parse raw CSV transfer files into lines, headers and typed transfers.

Each file has its own header and column order, and invalid lines must be kept with a rejection reason. Spark's
CSV reader supports neither, so files are read as text, which splits large files across tasks, and each
line is joined to its file's header.
"""

import logging
from collections.abc import Callable
from enum import Enum
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    row_number,
    size,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from txnscreen.filesystem import HadoopFolder
from txnscreen.functions import csv_fields
from txnscreen.scratch import materialize
from txnscreen.sources import tables
from txnscreen.sources.offsets import OffsetIndex, is_non_blank_line

logger = logging.getLogger(__name__)

# Maps each transfer column to its source header name and optional type converter.
FIELDS = {
    "ts": ("timestamp", csv_fields.to_time),
    "from_bank": ("from_bank", csv_fields.to_bank_code),
    "from_account": ("from_account", None),
    "to_bank": ("to_bank", csv_fields.to_bank_code),
    "to_account": ("to_account", None),
    "amount_received": ("amount_received", csv_fields.to_amount),
    "receiving_currency": ("receiving_currency", None),
    "amount_paid": ("amount_paid", csv_fields.to_amount),
    "payment_currency": ("payment_currency", None),
    "payment_format": ("payment_format", None),
    "is_laundering": ("is_laundering", csv_fields.to_label),
}
PREVIEW_ROWS = 5

# Remaps the line_id, and optionally the file_name, of parsed lines to an external system's identifiers.
# Lines can be identified by their file and `record_no`, their position after the header.
Relabel = Callable[[DataFrame], DataFrame]


class FeedFormat(Enum):
    """Input format of the transfer files."""

    CSV = "csv"
    """Raw CSV exports. Lines are numbered from 1, ordered by file path and position."""

    NUMBERED = "numbered"
    """JSON Lines with line_id, file_name and line_text, where an upstream collector assigns the IDs."""


def load_files(
    reader: DataFrameReader | DataStreamReader, folder: str, feed_format: FeedFormat
) -> DataFrame:
    """Scan `folder` recursively, in batch or streaming mode, as input for `Feed.of_scan`."""
    reader = reader.option("recursiveFileLookup", True)
    if feed_format is FeedFormat.NUMBERED:
        return (
            reader.schema(tables.FEED_LINES_SCHEMA)
            .option("mode", "FAILFAST")
            .json(folder)
        )
    return reader.text(folder).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("_metadata.file_block_length").alias("block_length"),
        col("value").alias("line_text"),
    )


def read_feed(
    spark: SparkSession, folder: str, feed_format: FeedFormat = FeedFormat.CSV
) -> "Feed":
    """Read all files in `folder`. Return an empty feed if the folder does not exist."""
    if not HadoopFolder(spark, folder).exists():
        logger.warning("The input folder %s does not exist", folder)
        return Feed(spark.createDataFrame([], tables.FEED_LINES_SCHEMA))
    return Feed.of_scan(load_files(spark.read, folder, feed_format))


class Feed:
    """The contents of a set of transfer files. Each line is blank, a header, a rejected record or a transfer.

    Args:
        lines: A DataFrame with line_id, file_name and line_text.
        header_candidates: A small subset of `lines` that includes every header, used to avoid a full scan.
    """

    def __init__(
        self, lines: DataFrame, header_candidates: DataFrame | None = None
    ) -> None:
        self._lines = lines.filter(is_non_blank_line())
        raw_headers = (
            (header_candidates or self._lines)
            .groupBy("file_name")
            .agg(
                F.min("line_id").alias("header_id"),
                csv_fields.split_fields(min_by("line_text", "line_id")).alias(
                    "raw_names"
                ),
            )
        )
        # Materialize the headers to get accurate size statistics: Spark broadcasts them if they are small,
        # and otherwise splits the skewed join partition of a very large file across tasks.
        self._headers = materialize(
            raw_headers.withColumn(
                "column_names", csv_fields.column_names(col("raw_names"))
            )
        )

    @classmethod
    def of_scan(cls, scan_df: DataFrame, ids_after: int = 0) -> Self:
        """Build a feed from `load_files` output. Lines without IDs are numbered from `ids_after` + 1."""
        if "line_id" in scan_df.columns:
            return cls(scan_df)
        index = OffsetIndex(scan_df, ids_after)
        return cls(index.lines(), index.opening_lines())

    def header_fields(self) -> DataFrame:
        """Return one row per header field of each file, with the column name it maps to."""
        fields = self._headers.select(
            "file_name", posexplode(arrays_zip("raw_names", "column_names"))
        )
        return fields.select(
            "file_name",
            (col("pos") + 1).alias("field_no"),
            col("col.raw_names").alias("raw_name"),
            col("col.column_names").alias("column_name"),
        )

    def rejects(self) -> DataFrame:
        """Return the lines that failed validation, with their raw text and rejection reason."""
        return _select_rejected_records(self._records())

    def transfers(self) -> DataFrame:
        """Return the valid lines as typed transfers, using line_id as txn_id."""
        return _select_valid_records(self._records())

    def transfers_and_rejects(
        self, relabel: Relabel | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return (transfers, rejects), parsing the lines once. Raw text is materialized only for rejects."""
        rejected_text = when(col("reason").isNotNull(), col("line_text"))
        records = self._records().withColumn("line_text", rejected_text)
        records = materialize(
            (relabel(records) if relabel else records).drop("record_no")
        )
        return _select_valid_records(records), _select_rejected_records(records)

    def preview(self, rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return each file's column names and first `rows` transfers. Tasks apply the limit before the shuffle."""
        row_no = row_number().over(Window.partitionBy("file_name").orderBy("txn_id"))
        first_transfers = (
            self.transfers().withColumn("row_no", row_no).filter(col("row_no") <= rows)
        )
        column_count = size("column_names").alias("column_count")
        return first_transfers.join(self._headers, "file_name").select(
            "file_name", "row_no", "column_names", column_count, "txn_id", *FIELDS
        )

    def _records(self) -> DataFrame:
        """Parse the data lines into typed fields and a rejection reason, which is null for valid records."""
        names = [field for field, _ in FIELDS.values()]
        layouts = self._headers.select(
            "file_name",
            "header_id",
            size("column_names").alias("width"),
            transform(lit(names), lambda name: array_position("column_names", name) - 1)
            .cast("array<int>")
            .alias("places"),
        )
        records = (
            self._lines.withColumn("fields", csv_fields.split_fields(col("line_text")))
            .join(layouts, "file_name")
            .filter(col("line_id") > col("header_id"))
        )
        positions, empty = col("places"), lit("")
        raw_columns = {
            name: nullif(get("fields", positions[index]), empty)
            for index, name in enumerate(names)
        }
        typed_columns = [
            (convert(col(field)) if convert else col(field)).alias(column)
            for column, (field, convert) in FIELDS.items()
        ]
        id_columns = (
            "line_id",
            "file_name",
            (col("line_id") - col("header_id")).alias("record_no"),
        )
        reason = _reject_reason().alias("reason")
        return records.withColumns(raw_columns).select(
            *id_columns, "line_text", reason, *typed_columns
        )


def _select_valid_records(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NULL").select(
        col("line_id").alias("txn_id"), "file_name", *FIELDS
    )


def _select_rejected_records(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NOT NULL").select(
        "line_id", "file_name", "reason", "line_text"
    )


def _reject_reason() -> Column:
    is_malformed = (size("fields") != col("width")) | csv_fields.has_malformed_quotes(
        col("line_text")
    )
    amounts_ok = csv_fields.is_valid_amount(
        col("amount_paid")
    ) & csv_fields.is_valid_amount(col("amount_received"))
    return when(is_malformed, "bad_fields").when(~amounts_ok, "bad_amount")
