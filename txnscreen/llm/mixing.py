"""Sample a weighted mix of sources using only DataFrame operations.

Each source gets a word budget. Its documents are ordered pseudo-randomly by hash and read in that order,
restarting for each epoch, until the budget is met exactly. No assumptions are made about the number of
sources or how skewed their sizes are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    nullif,
    nvl,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from txnscreen.llm.frames import prepare_lookup_table, temp_column_name
from txnscreen.operators.ordered import with_running_aggregates, with_row_number
from txnscreen.scratch import materialize

MAX_EPOCHS = 3
# Each source's hash keys are split into equal-width ranges, which balances the load. With this many ranges
# per shuffle partition, even a single source spreads evenly across partitions. Does not affect results.
RANGES_PER_PARTITION = 8

_SPACE = r"[\x20\x09-\x0D]"
_VISIBLE = r"[^\x20\x09-\x0D]"


def count_words(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(f"{_VISIBLE}+")), lit(0)).cast("long")


def with_size_and_mix_key(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add the `plan_mix` inputs: `size` (word count) and `mix_key` (hash of the seed, `doc_id` and `text`)."""
    return docs.withColumns(
        {"size": count_words(), "mix_key": xxhash64(lit(seed), "doc_id", "text")}
    )


def compute_source_sizes(sized_docs: DataFrame) -> DataFrame:
    """Sum `size` per `source` as `source_size`. Null is treated as its own source."""
    return sized_docs.groupBy("source").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size")
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add `weight` by assigning `weights` round-robin to the sources, in code point order with nulls last."""
    ranked = with_row_number(sources, "weight", [asc_nulls_last("source")])
    weight_index = pmod(col("weight") - 1, lit(len(weights))).cast("int")
    return ranked.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_index)
    )


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Allocate `share` of the total word count by `weight`, returning `source`, `source_size` and `target`.

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight. If
    every source is capped, the mix is smaller than requested. A null or non-positive weight gets a target of 0.
    """
    weight = when(col("weight") > 0, col("weight").cast("double"))
    source_caps = materialize(
        sources.select(
            "source",
            "source_size",
            weight.alias("weight"),
            (col("source_size") * float(max_epochs)).alias("cap"),
        )
    )
    total_size = source_caps.agg(coalesce(F.sum("source_size"), lit(0))).first()[0]

    # Water-filling: sources reach their caps in order of cap / weight. For each source, compute the words per
    # unit of weight assuming it is the first uncapped one. The maximum of these is the actual fill level.
    weighted_sources = source_caps.dropna(subset="weight").withColumns(
        {"caps_from_here": col("cap"), "weights_from_here": col("weight")}
    )
    running_totals = with_running_aggregates(
        weighted_sources,
        {"caps_from_here": F.sum, "weights_from_here": F.sum},
        [(col("cap") / col("weight")).desc(), "source"],
    )
    total_cap = weighted_sources.agg(coalesce(F.sum("cap"), lit(0.0))).first()[0]
    remaining = share * total_size - (total_cap - col("caps_from_here"))
    fill_level = running_totals.agg(
        coalesce(F.max(remaining / col("weights_from_here")), lit(0.0))
    ).first()[0]

    target = least("cap", coalesce("weight", lit(0.0)) * fill_level)
    return source_caps.select("source", "source_size", target.alias("target"))


def plan_mix(
    sized_docs: DataFrame, targets: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Add `source_size`, `target` and `taken`, the number of words sampled from each row across all epochs.

    Per source, `taken` sums to the rounded target. Every row is included once per full epoch, and the final
    epoch truncates at most one row. Rows with the same key sort next to each other, so duplicates count as
    separate documents. A null size counts as 0, and a source without a target contributes nothing.

    For each source, only the key range containing the budget cutoff is sorted.

    Args:
        sized_docs: Rows with `source`, `size` and `mix_key`; see `with_size_and_mix_key`.
        targets: One row per source; see `compute_source_targets`.
        keys: A materialized copy of those three columns, which saves one of three scans of `sized_docs`.
    """
    range_count = RANGES_PER_PARTITION * int(
        sized_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_id = shiftright(coalesce("mix_key", lit(0)), 64 - range_count.bit_length())
    size = coalesce(col("size").cast("long"), lit(0))
    bucket_col = temp_column_name("slot")
    plan_col = temp_column_name("plan")
    # Struct equality is null-safe on fields, so a null source needs no special handling.
    bucket_key = struct(col("source").alias("source"), range_id.alias("range"))

    ranges = (
        (sized_docs if keys is None else keys)
        .groupBy(bucket_key.alias(bucket_col))
        .agg(F.sum(size).alias("size"))
    )
    source_window = Window.partitionBy(f"{bucket_col}.source").orderBy(
        f"{bucket_col}.range"
    )
    range_plans = (
        ranges.withColumn("before", F.sum("size").over(source_window) - col("size"))
        .join(
            prepare_lookup_table(targets),
            col(f"{bucket_col}.source").eqNullSafe(col("source")),
            "left",
        )
        .select(
            bucket_col,
            struct("before", "size", "source_size", "target").alias(plan_col),
        )
    )

    joined = sized_docs.withColumn(bucket_col, bucket_key).join(
        prepare_lookup_table(range_plans), bucket_col
    )
    source_size, target, range_offset = (
        col(plan_col)[name] for name in ("source_size", "target", "before")
    )
    budget = F.round(target).cast("long")
    epoch_size = nullif(source_size, lit(0))
    range_budget = budget % epoch_size - range_offset

    def with_allocation(df: DataFrame, remaining: Column) -> DataFrame:
        last_epoch_words = least(size, greatest(lit(0), remaining))
        sampled_words = coalesce(
            call_function("div", budget, epoch_size) * size + last_epoch_words, lit(0)
        )
        return df.withColumns(
            {"source_size": source_size, "target": target, "taken": sampled_words}
        )

    # The final epoch includes or excludes whole ranges, except for the range containing the cutoff.
    has_cutoff = nvl(
        (range_budget > 0) & (range_budget < col(plan_col)["size"]), lit(False)
    )
    running_window = (
        Window.partitionBy(bucket_col)
        .orderBy("mix_key", size)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cutoff_rows = with_allocation(
        joined.filter(has_cutoff),
        range_budget - (F.sum(size).over(running_window) - size),
    )
    return (
        with_allocation(joined.filter(~has_cutoff), range_budget)
        .union(cutoff_rows)
        .drop(bucket_col, plan_col)
    )


def apply_mix_plan(mix_plan: DataFrame) -> DataFrame:
    """Explode each row into one row per `epoch` (0-based) that samples it, with `size` as the words sampled.

    If the budget ends mid-document, `text` is truncated after the last sampled word. Rows with no words
    are dropped.
    """
    size = col("size")
    remaining = col("taken") - col("epoch") * col("size")
    words = split("text", f"(?<={_VISIBLE})(?={_SPACE})")
    text = when(
        remaining < size, array_join(F.slice(words, 1, remaining.cast("int")), "")
    ).otherwise(col("text"))
    return (
        mix_plan.filter("taken > 0")
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("(taken - 1) div nullif(size, 0)")))
        )
        .withColumns({"text": text, "size": least(size, remaining)})
    )
