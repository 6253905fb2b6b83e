"""The decision table, partitioned by run and batch group.

Spark writes the partitions and prunes them on read. Upserts are copy-on-write: only the affected partitions are
rewritten, so reads never have to merge. Unlike Spark's dynamic partition overwrite, an upsert writes to a new
folder and swaps partitions atomically via the manifest: an interrupted job loses no data, and no files are deleted.
"""

import dataclasses
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from txnscreen.scratch import materialize, scratch_scope
from txnscreen.sources.parquet_table import ParquetTable

# One million decisions per partition at the typical batch size.
BATCHES_PER_GROUP = 5_000

_KEY_COLUMN = "result_id"
_PARTITION_COLUMNS = ["run_id", "batch_group"]
_PARTITION_PATH_PATTERN = re.compile(
    r"[^/]+/run_id=(?:(-?\d+)|[^/]+)/batch_group=(?:(-?\d+)|[^/]+)\Z"
)


class DecisionTable(ParquetTable):
    """A decision table stored at `path`, with the schema declared in `columns`."""

    def __init__(self, spark: SparkSession, path: str, columns: str) -> None:
        super().__init__(spark, path, [_KEY_COLUMN], columns)

    def prepare(self) -> None:
        """Prepare the table, and partition it if an earlier library version wrote it unpartitioned."""
        super().prepare()
        if not self._is_partitioned():
            self.compact()

    def read(self) -> DataFrame:
        if self._is_partitioned():
            return super().read()
        return ParquetTable(self._spark, self.path, [_KEY_COLUMN]).read()

    def read_run(self, run_id: int, batches: range | None = None) -> DataFrame:
        """Read a run's decisions, optionally limited to `batches`. Partitions are pruned before file listing."""
        predicate = col("run_id") == run_id
        if batches is not None:
            predicate &= col("batch_number").between(batches.start, batches.stop - 1)
        if not self._is_partitioned():
            return self.read().filter(predicate)

        def matches_partition(
            partition_run_id: int | None, batch_group: int | None
        ) -> bool:
            if partition_run_id != run_id or batches is None:
                return partition_run_id == run_id
            return batch_group in range(
                _get_batch_group(batches.start), _get_batch_group(batches.stop - 1) + 1
            )

        folders = [
            folder
            for folder in self._manifest().added
            if matches_partition(*_parse_partition_path(folder))
        ]
        return self._scan(self.schema, folders).filter(predicate)

    def replace(self, df: DataFrame) -> None:
        super().replace(_rebalance_for_write(df))

    def upsert(self, df: DataFrame, removed_keys: DataFrame | None = None) -> None:
        """Upsert decisions by result_id.

        A decision's run_id and batch_number must not change, and `removed_keys` must include both columns.
        """
        if not self._is_partitioned():
            self.compact()
        manifest = self._manifest()
        schema = self._schema_for(df, manifest)
        key_columns = [_KEY_COLUMN, "run_id", "batch_number"]
        with scratch_scope(self._spark):
            df = materialize(df)
            keys_df = (
                df[key_columns]
                if removed_keys is None
                else df[key_columns].union(removed_keys[key_columns])
            )
            affected_partitions = {
                *map(
                    tuple,
                    keys_df.select("run_id", _batch_group_column())
                    .distinct()
                    .collect(),
                )
            }
            if not affected_partitions:
                return
            folders = {
                folder
                for folder in manifest.added
                if _parse_partition_path(folder) in affected_partitions
            }
            unchanged = self._scan(schema, sorted(folders)).join(
                keys_df.select(_KEY_COLUMN), _KEY_COLUMN, "left_anti"
            )
            written = self._write(
                _rebalance_for_write(
                    unchanged.unionByName(df, allowMissingColumns=True)
                ),
                manifest,
            )
        retained = [folder for folder in manifest.added if folder not in folders]
        self._commit(
            "upsert", dataclasses.replace(manifest, added=retained + written), schema
        )

    def compact(self) -> None:
        """Compact each partition that spans multiple folders into one, leaving other partitions untouched.

        A stream only appends to its latest partition, so the cost does not grow with the table's history.
        """
        if not self._is_partitioned():
            self.replace(self.read())
            return
        manifest, schema = self._manifest(), self.schema
        folder_counts = Counter(map(_parse_partition_path, manifest.added))
        retained = [
            folder
            for folder in manifest.added
            if folder_counts[_parse_partition_path(folder)] == 1
        ]
        if fragmented := sorted({*manifest.added} - {*retained}):
            written = self._write(
                _rebalance_for_write(self._scan(schema, fragmented)), manifest
            )
            self._commit(
                "replace",
                dataclasses.replace(manifest, added=retained + written),
                schema,
                same_content=True,
            )

    def _is_partitioned(self) -> bool:
        manifest = self._manifest()
        return all(
            map(_PARTITION_PATH_PATTERN.match, manifest.added + manifest.upserts)
        )

    def _write_files(self, df: DataFrame, change_id: str) -> list[str]:
        folder = f"change={change_id}"
        missing_columns = {
            name: lit(None).cast("long")
            for name in {"run_id", "batch_number"} - {*df.columns}
        }
        output_df = df.withColumns(missing_columns).withColumn(
            "batch_group", _batch_group_column()
        )
        output_df.write.partitionBy(_PARTITION_COLUMNS).parquet(f"{self.path}/{folder}")
        return [
            _PARTITION_PATH_PATTERN.search(path)[0]
            for path in self._folder.glob(f"{folder}/run_id=*/*=*")
        ]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return super()._scan(schema, folders)
        read_schema = (
            StructType(list(schema)).add("change", "string").add("batch_group", "long")
        )
        reader = self._spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            schema.names
        )


def _get_batch_group(batch_number: int) -> int:
    return (batch_number - 1) // BATCHES_PER_GROUP


def _batch_group_column() -> Column:
    return floor((col("batch_number") - 1) / BATCHES_PER_GROUP)


def _parse_partition_path(folder: str) -> tuple[int | None, int | None]:
    """Parse (run_id, batch_group) from a partition path."""
    return tuple(
        value and int(value) for value in _PARTITION_PATH_PATTERN.match(folder).groups()
    )


def _rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by partition columns to avoid small files. Spark still splits large partitions across tasks."""
    with_batch_group = df.withColumn("batch_group", _batch_group_column())
    return with_batch_group.hint("rebalance", *_PARTITION_COLUMNS).drop("batch_group")
