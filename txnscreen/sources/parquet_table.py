"""A Parquet table with atomic commits.

Each change writes its rows to a new folder and is committed by publishing the next numbered manifest. Manifests
are self-contained, so readers and writers never list the table's history. Files are never overwritten
or deleted, and an interrupted job leaves the table unchanged. Only one writer at a time is supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct
from pyspark.sql.types import StructType

from txnscreen.filesystem import HadoopFolder


@dataclass(frozen=True)
class _Manifest:
    """The table's state as of commit `number`.

    Attributes:
        added: The active folders that contain base rows.
        upserts: The active folders whose rows update or delete earlier rows with the same key.
        tags: The highest committed sequence number for each series of tagged appends.
        same_as: After a compaction, the number of the last commit that changed the data.
    """

    number: int = 0
    schema: dict | None = None
    added: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    tags: dict[str, int] = field(default_factory=dict)
    same_as: int | None = None

    @property
    def content_number(self) -> int:
        return self.number if self.same_as is None else self.same_as


def _manifest_name(number: int) -> str:
    return f"{number:09d}.json"


class ParquetTable:
    """A manifest-based Parquet table stored at `path`.

    Args:
        spark: The Spark session.
        path: The table's root folder.
        key: The primary key columns. Required for upserts.
        columns: The declared schema as a DDL string. If set, a missing table reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        columns: str | None = None,
    ) -> None:
        self.path = path
        self._spark = spark
        self._key = list(key)
        self._columns = columns
        self._folder = HadoopFolder(spark, path)
        self._last_seen = _Manifest()

    def exists(self) -> bool:
        return self._folder.holds(_manifest_name(1))

    @property
    def schema(self) -> StructType:
        return self._schema_of(self._manifest())

    @property
    def version(self) -> str:
        """A version identifier for the table's data. It changes on every commit except a compaction."""
        return f"{self.path}@{self._manifest().content_number}"

    def prepare(self) -> None:
        """Create the table with its declared schema, or add any missing columns if it already exists."""
        if not self.exists():
            self.clear()
        elif self._columns:
            self.add_columns(self._columns)

    def add_columns(self, schema: str) -> None:
        """Add any missing columns from a DDL schema string. They are null for existing rows."""
        manifest = self._manifest()
        current_schema = self._schema_of(manifest)
        new_columns = [
            column
            for column in StructType.fromDDL(schema)
            if column.name not in current_schema.names
        ]
        if new_columns:
            self._commit(
                "alter", manifest, StructType(current_schema.fields + new_columns)
            )

    def clear(self) -> None:
        """Truncate the table, preserving its schema."""
        manifest = self._manifest()
        self._commit(
            "clear", replace(manifest, added=[], upserts=[]), self._schema_of(manifest)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema with `df`."""
        manifest = self._manifest()
        self._commit(
            "replace",
            replace(manifest, added=self._write(df, manifest), upserts=[]),
            df.schema,
        )

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `df` and return the appended rows, read back from storage.

        A `tag` of the form `<series>-<number>` makes retries idempotent: the append is skipped if the series
        has already reached that sequence number.
        """
        manifest = self._manifest()
        schema = self._schema_for(df, manifest)
        tags = manifest.tags
        if tag is not None:
            series, _, sequence_number = tag.rpartition("-")
            if int(sequence_number) <= tags.get(series, -1):
                return self._scan(schema, [])
            tags = tags | {series: int(sequence_number)}
        written = self._write(df, manifest)
        self._commit(
            "append",
            replace(manifest, added=manifest.added + written, tags=tags),
            schema,
        )
        return self._scan(schema, written)

    def upsert(self, df: DataFrame, removed_keys: DataFrame | None = None) -> None:
        """Upsert `df` by key and delete the rows matching `removed_keys`, which must not overlap with `df`.

        Uses merge-on-read: only the delta is written, and `read` applies it to the rows committed before it.
        """
        if not self._key:
            raise ValueError(f"{self.path} has no key to upsert by")
        manifest = self._manifest()
        schema = self._schema_for(df, manifest)
        delta_df = df.withColumn("_removed", lit(False))
        if removed_keys is not None:
            tombstones = removed_keys.select(*self._key, lit(True).alias("_removed"))
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        self._commit(
            "upsert",
            replace(
                manifest, upserts=manifest.upserts + self._write(delta_df, manifest)
            ),
            schema,
        )

    def compact(self) -> None:
        """Rewrite the table into a single folder. Lower-numbered folders can then be archived."""
        manifest, df = self._manifest(), self.read()
        compacted_manifest = replace(
            manifest, added=self._write(df, manifest), upserts=[]
        )
        self._commit("replace", compacted_manifest, df.schema, same_content=True)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        manifest = self._manifest()
        schema = self._schema_of(manifest)
        if not manifest.upserts:
            return self._scan(schema, manifest.added)
        if not self._key:
            raise ValueError(
                f"{self.path} holds upserts and must be opened with its key"
            )

        read_schema = (
            StructType(list(schema))
            .add("_removed", "boolean")
            .add("_change", "integer")
        )
        if self._size(manifest.upserts) < self._size(manifest.added):
            merged = self._patched(
                self._scan(read_schema, manifest.added),
                self._scan(read_schema, manifest.upserts),
            )
        else:
            merged = self._folded(
                self._scan(read_schema, manifest.added + manifest.upserts)
            )
        return merged.select(schema.names)

    def _patched(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge the smaller `delta_df` into `base_df`. Scanning the delta twice can avoid shuffling the base."""
        latest = delta_df.groupBy(*self._key).agg(
            max_by(struct(*delta_df.columns), "_change").alias("row")
        )
        active_upserts = latest.select("row.*").filter(~col("_removed"))
        key_conditions = [base_df[name] == delta_df[name] for name in self._key]
        is_superseded = [*key_conditions, base_df["_change"] < delta_df["_change"]]
        return base_df.join(delta_df, is_superseded, "left_anti").union(active_upserts)

    def _folded(self, history_df: DataFrame) -> DataFrame:
        """Drop tombstones and rows superseded by a later upsert, using one scan and one shuffle.

        `_removed` is non-null only for upserts. A base row with a null key column is never superseded.
        """
        key_window = Window.partitionBy(*self._key).orderBy("_change")
        is_latest = expr("lead(_removed) IGNORE NULLS").over(key_window).isNull()
        is_null_key_base_row = isnull("_removed") & reduce(or_, map(isnull, self._key))
        is_active = (is_latest | is_null_key_base_row) & ~col("_removed").eqNullSafe(
            True
        )
        return history_df.withColumn("_stands", is_active).filter("_stands")

    def _size(self, folders: list[str]) -> int:
        return sum(
            HadoopFolder(self._spark, f"{self.path}/{folder}").size()
            for folder in folders
        )

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate downstream joins.
        return df if folders else df.limit(0)

    def _manifest(self) -> _Manifest:
        """Find the latest manifest by exponential search from the cached one. Manifest numbers are contiguous."""

        def is_missing(offset: int) -> bool:
            return not self._folder.holds(
                _manifest_name(self._last_seen.number + offset)
            )

        bound = 1
        while not is_missing(bound):
            bound *= 2
        if bound > 1:
            latest_number = (
                self._last_seen.number
                + bisect_left(range(bound), True, bound // 2, key=is_missing)
                - 1
            )
            self._last_seen = _Manifest(
                **json.loads(self._folder.read(_manifest_name(latest_number)))
            )
        return self._last_seen

    def _schema_of(self, manifest: _Manifest) -> StructType:
        if manifest.schema:
            return StructType.fromJson(manifest.schema)
        if self._columns:
            return StructType.fromDDL(self._columns)
        raise FileNotFoundError(f"There is no table in {self.path}")

    def _schema_for(self, df: DataFrame, manifest: _Manifest) -> StructType:
        """Validate `df` against the table schema and return that schema. `df` may omit columns."""
        if not manifest.schema and not self._columns:
            return df.schema
        schema = self._schema_of(manifest)
        expected = {column.simpleString() for column in schema}
        unexpected = [
            column.simpleString()
            for column in df.schema
            if column.simpleString() not in expected
        ]
        if unexpected:
            raise ValueError(f"{self.path} lacks the columns {unexpected}")
        return schema

    def _write(self, df: DataFrame, manifest: _Manifest) -> list[str]:
        """Write the data for the next commit. A random folder suffix isolates it from incomplete attempts."""
        change_id = f"{manifest.number + 1:09d}.{uuid.uuid4().hex[:12]}"
        return self._write_files(
            df.withColumn("_change", lit(manifest.number + 1)), change_id
        )

    def _write_files(self, df: DataFrame, change_id: str) -> list[str]:
        """Write `df` as Parquet and return the output folders, relative to the table path."""
        df.write.parquet(f"{self.path}/{change_id}")
        return [change_id]

    def _commit(
        self,
        operation: str,
        pending: _Manifest,
        schema: StructType,
        same_content: bool = False,
    ) -> None:
        same_as = pending.content_number if same_content else None
        manifest = replace(
            pending,
            number=pending.number + 1,
            schema=schema.jsonValue(),
            same_as=same_as,
        )
        temp_name = f"{manifest.number:09d}.{operation}.{uuid.uuid4().hex[:12]}.draft"
        self._folder.write(temp_name, json.dumps(asdict(manifest)).encode())
        self._folder.publish(temp_name, _manifest_name(manifest.number))
        self._last_seen = manifest


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the rows, read back from storage."""
    table = ParquetTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
