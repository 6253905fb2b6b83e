"""Test instrumentation for capturing query plans, write metrics and Spark job counts."""

import uuid
from collections.abc import Callable
from contextlib import contextmanager
from typing import NamedTuple
from unittest import mock

from pyspark.sql import DataFrameWriter

from tests.support.rows import get_query_plan


class WriteMetrics(NamedTuple):
    plan: str
    columns: list[str]
    rows: int | None


@contextmanager
def recorded_writes(count_rows: bool = False):
    """Yield a list that collects `WriteMetrics` for every Parquet write inside the block."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        original_write(writer, path)
        df = writer._df
        row_count = (
            df.sparkSession.read.schema(df.schema).parquet(path).count()
            if count_rows
            else None
        )
        writes.append(WriteMetrics(get_query_plan(df), df.columns, row_count))

    with mock.patch.object(DataFrameWriter, "parquet", write_and_record):
        yield writes


@contextmanager
def recorded_plans(spark):
    """Yield a list that records the query plan of every DataFrame collected or written inside the block."""
    plans, df_class = [], type(spark.range(0))

    def patch_action(name):
        action = getattr(df_class, name)
        return mock.patch.object(
            df_class, name, lambda df: plans.append(get_query_plan(df)) or action(df)
        )

    with patch_action("collect"), patch_action("toArrow"), recorded_writes() as writes:
        yield plans
    plans += [write.plan for write in writes]


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
