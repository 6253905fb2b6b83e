"""Pre-run validation of raw transfer files."""

from pyspark.sql import DataFrame, SparkSession

from txnscreen.queries.workspace import create_empty_store
from txnscreen.sources.feed import Feed
from txnscreen.sources.tables import read_table


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its standard column name, disambiguating the two account columns."""
    return Feed(read_table(spark, data_dir, "feed_lines")).header_fields()


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that cannot be screened, and return them with their rejection reason."""
    quarantine = create_empty_store(spark).quarantine
    quarantine.replace(Feed(read_table(spark, data_dir, "feed_lines")).rejects())
    return quarantine.read()


def preview_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and first five transfers of each file."""
    return Feed(read_table(spark, data_dir, "feed_lines")).preview()
