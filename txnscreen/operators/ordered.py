"""Skew-resistant running aggregates over groups of any size.

A window function processes each group in one task, which fails when one account, model or day holds a large
share of the rows. Instead, the rows are range-partitioned into evenly sized slices, and each slice starts
with a prefix row that aggregates the earlier slices of its group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, lit, spark_partition_id, xxhash64

from txnscreen.scratch import materialize

Aggregate = Callable[[str], Column]


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, Aggregate],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running aggregate, from the group's first row through the current row.

    Args:
        df: The input DataFrame.
        aggregates: Maps each column name to `F.sum`, `F.min` or `F.max`.
        order_by: The sort key within a group. Tied rows share a slice, so it should be nearly unique.
        partition_by: The grouping columns. If empty, all rows form one group.
    """
    partitioned_df = df.repartitionByRange(*partition_by, *order_by)
    sliced_df = materialize(
        partitioned_df.withColumns(
            {"_slice": spark_partition_id(), "_carried": lit(False)}
        )
    )
    num_slices = len(sliced_df.inputFiles())
    if num_slices > 1:
        prefixes_df = _compute_slice_prefixes(sliced_df, aggregates, partition_by)
        # Assign one slice per task. Hash partitioning would give some tasks several slices and others none.
        sliced_df = sliced_df.unionByName(
            prefixes_df, allowMissingColumns=True
        ).repartitionById(num_slices, "_slice")

    running_window = (
        Window.partitionBy(*partition_by, "_slice")
        .orderBy(desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        name: aggregate(name).over(running_window)
        for name, aggregate in aggregates.items()
    }
    return (
        sliced_df.withColumns(running_cols)
        .filter("NOT _carried")
        .drop("_slice", "_carried")
    )


def _compute_slice_prefixes(
    sliced_df: DataFrame,
    aggregates: Mapping[str, Aggregate],
    partition_by: Sequence[str],
) -> DataFrame:
    """Aggregate the preceding slices for each slice after a group's first. The window reads one row per slice."""
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = {
        name: aggregate(name).over(preceding_window)
        for name, aggregate in aggregates.items()
    }
    return (
        sliced_df.groupBy(*partition_by, "_slice")
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .withColumns({**prefix_cols, "_carried": count("*").over(preceding_window) > 0})
        .filter("_carried")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group."""
    ones_df = df.withColumn(output_col, lit(1).cast("bigint"))
    return with_running_aggregates(ones_df, {output_col: F.sum}, order_by, partition_by)


def as_of_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    forward: bool,
    inclusive: bool = True,
) -> DataFrame:
    """Join each probe to the minimum value of later events with its keys, or the maximum of earlier ones.

    Both sides are unioned and scanned in order, so a probe never fans out to multiple events.

    Args:
        probes_df: Rows with `join_keys` and `time_col`. Those without a matching event get null.
        events_df: Distinct rows with `join_keys`, `time_col` and `value_col`.
        join_keys: The columns to join on.
        time_col: The column that orders probes and events.
        value_col: The event column to add to the probes.
        forward: Whether to match later events rather than earlier ones.
        inclusive: Whether to include events at the same time as the probe.
    """
    combined_df = probes_df.withColumn("_probe", lit(True)).unionByName(
        events_df.select(*join_keys, time_col, value_col, lit(False).alias("_probe")),
        allowMissingColumns=True,
    )
    # Salt the sort key with a hash so that many rows with the same time can span several slices.
    salted_df = combined_df.withColumn("_spread", xxhash64(*combined_df.columns))
    sort_order = [
        desc(time_col) if forward else asc(time_col),
        asc("_probe") if inclusive else desc("_probe"),
        "_spread",
    ]
    aggregated_df = with_running_aggregates(
        salted_df, {value_col: F.min if forward else F.max}, sort_order, join_keys
    )
    return aggregated_df.filter("_probe").drop("_probe", "_spread")
