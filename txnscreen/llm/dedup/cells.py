"""Build the upper levels of the cover trees in Spark, splitting until every leaf fits in a task.

Nodes at these levels are called cells, and a cell's id is its parent's id plus one byte. Child centres form
an epsilon-net, at the next level's radius, over the cell's centre, its farthest point and a sample, which
bounds the fan-out. Covering radii are measured after every point is assigned to its nearest centre, so
sampling affects pruning efficiency but never the result.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from txnscreen.llm.dedup.cover_tree import (
    RESOLUTION,
    BOUND_TOLERANCE,
    assign_cover_centres,
    cosine_to_distance,
    normalize_rows,
)
from txnscreen.llm.frames import prepare_lookup_table
from txnscreen.operators.partitioning import explode_buckets, hash_bucket
from txnscreen.scratch import materialize

MAX_SAMPLED_CENTRES = 30
_POINTS_PER_TASK = 10_000


@dataclass(frozen=True)
class CellForest:
    """A forest with one cover tree per root cell.

    Attributes:
        points: The points, with `cell` set to the leaf that contains each one.
        levels: One DataFrame of cells per depth: `cell`, `centre` (a node id), `direction` (the centre's unit
            vector), `radius`, `copies` (the row count of the subtree) and `is_leaf`.
    """

    points: DataFrame
    levels: list[DataFrame]

    @property
    def cells(self) -> DataFrame:
        return reduce(DataFrame.union, self.levels)


def build_forest(points: DataFrame, leaf_size: int) -> CellForest:
    """Split materialized `points` (`cell`, `node`, `embedding`, `copies`) into cells of at most `leaf_size`."""
    # Unit vectors are at most 2 apart, so any point is a valid root centre.
    points = points.select("cell", "node", "embedding", "copies", lit(2.0).alias("gap"))
    leaf_points, levels = [], []
    while True:
        cells = materialize(_compute_cell_stats(points, leaf_size))
        levels.append(
            cells.select("cell", "centre", "direction", "radius", "copies", "is_leaf")
        )
        oversized_cells = cells.filter("NOT is_leaf")
        if oversized_cells.isEmpty():
            return CellForest(
                reduce(DataFrame.union, leaf_points, points).drop("gap"), levels
            )
        cell_sizes = prepare_lookup_table(oversized_cells.select("cell", "size"))
        leaf_points.append(points.join(cell_sizes, "cell", "left_anti"))
        points = materialize(
            _split_cells(points.join(cell_sizes, "cell"), oversized_cells, leaf_size)
        )


def find_candidate_cell_pairs(forest: CellForest, threshold: float) -> DataFrame:
    """Traverse each tree against itself and return each unordered candidate cell pair (`a`, `b`) once.

    If `all_linked` is true, every point in `a` matches every point in `b`. Otherwise both cells are leaves
    whose points must be compared. Point pairs not covered by a returned cell pair do not match.
    """
    pairs = forest.levels[0].selectExpr("cell AS a", "cell AS b", "false AS all_linked")
    matched_pairs = []
    leaves = forest.levels[0].filter("is_leaf")
    for level in forest.levels[1:]:
        children = level.withColumn(
            "parent", expr("substring(cell, 1, length(cell) - 1)")
        )
        children = children.union(leaves.withColumn("parent", col("cell")))
        children = children.select("parent", struct(*level.columns))
        x, y = col("x"), col("y")
        squared_diffs = zip_with(
            x["direction"], y["direction"], lambda u, v: (u - v) * (u - v)
        )
        margin = float(cosine_to_distance(threshold)) - sqrt(_array_sum(squared_diffs))
        radius_sum = x["radius"] + y["radius"] + 2 * BOUND_TOLERANCE
        pairs = materialize(
            pairs.join(children.toDF("a", "x"), "a")
            .join(children.toDF("b", "y"), "b")
            .filter(
                ((col("a") != col("b")) | (x["cell"] <= y["cell"]))
                & (margin >= -radius_sum)
            )
            .select(
                x["cell"].alias("a"),
                y["cell"].alias("b"),
                (margin >= radius_sum).alias("all_linked"),
            )
        )
        matched_pairs.append(pairs.filter("all_linked"))
        pairs = pairs.filter("NOT all_linked")
        leaves = leaves.union(level.filter("is_leaf"))
    return reduce(DataFrame.union, matched_pairs, pairs)


def to_unit_matrix(embeddings: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert embeddings of equal dimension to a matrix of L2-normalized rows. Runs on executors."""
    return normalize_rows(
        pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _compute_cell_stats(points: DataFrame, leaf_size: int) -> DataFrame:
    by_distance = struct("gap", "node")
    cells = points.groupBy("cell").agg(
        min_by("node", by_distance).alias("centre"),
        min_by("embedding", by_distance).alias("nearest"),
        max_by("embedding", by_distance).alias("farthest"),
        F.max("gap").alias("radius"),
        F.sum("copies").alias("copies"),
        count("*").alias("size"),
    )
    return (
        cells.withColumn("scale", array_max(transform("nearest", F.abs)).cast("double"))
        .withColumn(
            "direction", transform("nearest", lambda value: value / col("scale"))
        )
        .withColumn(
            "scale",
            sqrt(_array_sum(transform("direction", lambda value: value * value))),
        )
        .withColumn(
            "direction", transform("direction", lambda value: value / col("scale"))
        )
        .withColumn("is_leaf", col("size") <= leaf_size)
    )


def _split_cells(points: DataFrame, cells: DataFrame, leaf_size: int) -> DataFrame:
    """Assign points to child cells. Large cells are salted across tasks, which all select the same centres."""
    num_slots = least(ceil(col("size") / leaf_size), lit(MAX_SAMPLED_CENTRES))
    num_tasks = ceil(col("size") / _POINTS_PER_TASK)
    salted = points.withColumns(
        {
            "slot": hash_bucket(num_slots, "cell", "node"),
            "task": hash_bucket(num_tasks, "node"),
        }
    )
    samples = (
        salted.groupBy("cell", "slot")
        .agg(min_by("embedding", xxhash64("node", "cell")).alias("embedding"))
        .groupBy("cell")
        .agg(sort_array(collect_list("embedding")).alias("sample"))
    )
    candidate_centres = cells.join(samples, "cell").select(
        "cell",
        explode_buckets(num_tasks).alias("task"),
        concat(array("nearest", "farthest"), "sample").alias("choices"),
        "radius",
    )
    cogrouped = salted.groupBy("cell", "task").cogroup(
        materialize(candidate_centres).groupBy("cell", "task")
    )
    return cogrouped.applyInArrow(_assign_child_cells, points.drop("size").schema)


def _assign_child_cells(points: pa.Table, cell: pa.Table) -> pa.Table:
    """Assign each point to the nearest child centre and store the distance as `gap`. Runs on executors."""
    parent_id = cell["cell"][0].as_py()
    radius = cell["radius"][0].as_py()
    child_indices = points["slot"].to_numpy()
    distances = points["gap"]
    # Points with the same direction cannot be separated by distance, so they are split by hash.
    if radius > RESOLUTION and len(points):
        candidates = to_unit_matrix(cell["choices"][0].values)
        centres = candidates[
            np.unique(assign_cover_centres(candidates @ candidates.T, radius))
        ]
        cosines = to_unit_matrix(points["embedding"]) @ centres.T
        child_indices = cosines.argmax(axis=1)
        distances = cosine_to_distance(cosines.max(axis=1))
    child_ids = pa.array(
        [parent_id + bytes([child]) for child in range(MAX_SAMPLED_CENTRES + 2)],
        pa.binary(),
    )
    passthrough_columns = {
        column: points[column] for column in ("node", "embedding", "copies")
    }
    return pa.table(
        {"cell": child_ids.take(child_indices), **passthrough_columns, "gap": distances}
    )
