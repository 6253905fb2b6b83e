"""SparkSession setup and the default configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for a downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every commit reuses hundreds of generated classes, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods; interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column adds many JVM calls while building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Let partitioned writes use concurrent writers for two partitions instead of sorting. A task falls back to
# sorting its remaining rows only if it encounters a third partition.
UNSORTED_WRITE_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("txnscreen").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. Streaming queries started in the block keep the overrides."""
    previous_config = {key: spark.conf.get(key, None) for key in config}
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
