"""Intermediate tables on shared storage, so that completed steps survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, Self

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from txnscreen.filesystem import HadoopFolder
from txnscreen.session import UNSORTED_WRITE_CONFIG, configured

# Scratch tables are read only a few times, so write speed matters more than file size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Halve Parquet's default row group size because each task buffers two files at once.
_SPLIT_OPTIONS = {**_WRITE_OPTIONS, "parquet.block.size": str(64 * 2**20)}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnscreen-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/txnscreen/{prefix}-{uuid.uuid4().hex}"


class _ScratchFolder(HadoopFolder):
    """A uniquely named scratch directory. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark, "scratch"))

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._root)


def create_session_folder(spark: SparkSession) -> HadoopFolder:
    """Create an empty scratch directory that is deleted when the application exits."""
    folder = _ScratchFolder(spark)
    folder.create()
    folder.remove_on_exit()
    return folder


class ScratchSpace:
    """Owns the tables and broadcast variables created by `materialize` and `share` while it is active."""

    def __init__(self, spark: SparkSession) -> None:
        self.folder = _ScratchFolder(spark)
        self.broadcasts: list[Broadcast] = []
        self._outer: ScratchSpace | None = None
        self._inner: set[ScratchSpace] = set()

    @classmethod
    def nested(cls, spark: SparkSession) -> Self:
        """Create a child of the active scratch space. It is freed with its parent unless freed earlier."""
        space = cls(spark)
        if parent := _current_scratch_space.get():
            space._outer = parent
            parent._inner.add(space)
        return space

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Activate this space for the block. Its resources live until `free` or application exit."""
        token = _current_scratch_space.set(self)
        try:
            yield
        finally:
            _current_scratch_space.reset(token)
            self.folder.remove_on_exit()

    def free(self) -> None:
        """Release all tables, broadcast variables and nested spaces. The space remains reusable."""
        if self._outer:
            self._outer._inner.discard(self)
        while self._inner:
            self._inner.pop().free()
        while self.broadcasts:
            self.broadcasts.pop().destroy()
        self.folder.remove()


_current_scratch_space: ContextVar[ScratchSpace | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free the block's `materialize` and `share` resources on exit, to avoid leaks in long-running jobs."""
    space = ScratchSpace(spark)
    try:
        with space.in_use():
            yield
    finally:
        space.free()


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a `value` of bounded size, kept until the enclosing `scratch_scope` or application exits."""
    broadcast = spark.sparkContext.broadcast(value)
    if space := _current_scratch_space.get():
        space.broadcasts.append(broadcast)
    return broadcast


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and gives later steps column pruning, predicate pushdown and size
    statistics for join planning. The table lives until the enclosing `scratch_scope` or application exits.

    `split_by` names a boolean column to partition the table by, so that filters on it benefit from
    partition pruning. That column comes last in the returned schema.
    """
    spark = df.sparkSession
    space = _current_scratch_space.get()
    folder = space.folder if space else _ScratchFolder(spark)
    path = f"{folder.path}/{uuid.uuid4().hex}"
    if split_by is None:
        df.write.options(**_WRITE_OPTIONS).parquet(path)
    else:
        with configured(spark, UNSORTED_WRITE_CONFIG):
            df.write.options(**_SPLIT_OPTIONS).partitionBy(split_by).parquet(path)
    if space is None:
        folder.remove_on_exit()
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize `df` and return it, followed by the values of `aggregates` observed during the write."""
    observation = Observation()
    metrics = {
        f"measure_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    materialized = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, *(observation.get[name] for name in metrics)
