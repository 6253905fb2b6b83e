"""Apply vectorized functions to a column in small slices to keep task memory bounded."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from txnscreen.llm.frames import temp_column_name
from txnscreen.operators.partitioning import ensure_min_partitions

SLICE_BYTES = 2 << 20
MAX_SLICE_ROWS = 1 << 15
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def prepare_for_python_udf(rows: DataFrame) -> DataFrame:
    """Ensure `rows` has enough partitions to use all cores, and limit Arrow batches to about one slice.

    Spark's default batches are up to 64 MB, with several copies held off-heap. If the session has no batch
    size limit configured, this sets one that remains in effect after the call.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 7 // 8)
    return ensure_min_partitions(rows)


def iter_slices(rows: Sliceable, sizes: pa.Array | None = None) -> Iterator[Sliceable]:
    """Yield consecutive slices of about `SLICE_BYTES`. An oversized value gets its own slice, unsplit.

    `sizes` defaults to the byte length for strings and the element count for lists.
    """
    if sizes is None:
        sizes = (
            pc.list_value_length(rows)
            if pa.types.is_nested(rows.type)
            else pc.binary_length(rows)
        )
    cumulative_sizes = np.cumsum(
        sizes.fill_null(0).to_numpy() + SLICE_BYTES // MAX_SLICE_ROWS, dtype=np.int64
    )
    start = 0
    while start < len(cumulative_sizes):
        consumed_size = cumulative_sizes[start - 1] if start else 0
        stop = max(
            start + 1,
            int(
                np.searchsorted(cumulative_sizes, consumed_size + SLICE_BYTES, "right")
            ),
        )
        yield rows.slice(start, stop - start)
        start = stop


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices bounded by the byte size of their `text` column."""
    for batch in batches:
        yield from iter_slices(batch, pc.binary_length(batch["text"]))


def map_column(
    source: Column, result_type: str, compute: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply `compute` to slices of `source`. Nested calls run in one worker without a JVM round trip."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_slices(batch))

    return arrow_udf(process_batches, result_type)(source)


def with_computed_columns(
    rows: DataFrame,
    schema: str,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    source: Column | None = None,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of `source` (default: sanitized `text`).

    Only `source` is serialized to Python, and only the computed columns are sent back.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in map(compute, iter_slices(batch)):
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and evaluate it twice.
    compute_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    result_col = temp_column_name("results")
    return (
        rows.withColumn(
            result_col, compute_udf(sanitized_text() if source is None else source)
        )
        .withColumns({name: col(result_col)[name] for name in result_type.names})
        .drop(result_col)
    )
