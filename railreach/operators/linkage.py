"""Grid-based single-linkage clustering that avoids all-pairs comparisons in dense areas."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.operators.frames import union_all
from railreach.operators.graph import connected_components
from railreach.operators.joins import enrich
from railreach.operators.scratch import checkpointed, written

# Cell size as a fraction of the distance threshold, chosen so that any two points in a cell are
# within the threshold and linked points are at most two cells apart.
_CELL_SIZE_RATIO = 0.7
_CELLS_PER_STEP = math.ceil(1 / _CELL_SIZE_RATIO)

# Each refinement splits a patch (sub-cell) into this many parts along each axis.
_SPLIT_FACTOR = 4


def cell_id(grid_x: Column, grid_y: Column, *label_cols: str) -> Column:
    """Build a string ID for a grid cell, for use as a graph node."""
    return F.concat_ws(" ", grid_x, grid_y, *label_cols)


def get_forward_neighbour_offsets(radius: int) -> Iterable[tuple[int, int]]:
    """Return the forward half of the cell offsets within `radius`, so each pair is visited once."""
    offsets = itertools.product(range(-radius, radius + 1), repeat=2)
    return (offset for offset in offsets if offset > (0, 0))


def cluster_points(points: DataFrame, label_col: str, max_distance: float) -> DataFrame:
    """Add a cluster ID, `group`, linking points with the same label within `max_distance`.

    Links are transitive, and coordinates are read from `x` and `y`. Points in the same cell are
    always linked, so only neighbouring cells are compared, and one close pair merges two cells.
    """
    cell_size = max_distance * _CELL_SIZE_RATIO
    grid_x = F.floor(F.col("x") / cell_size)
    grid_y = F.floor(F.col("y") / cell_size)
    points = checkpointed(points.withColumn("node", cell_id(grid_x, grid_y, label_col)))

    neighbour_ids = [
        cell_id(grid_x + dx, grid_y + dy, label_col)
        for dx, dy in get_forward_neighbour_offsets(_CELLS_PER_STEP)
    ]
    cells = points.groupBy("node", label_col).agg(
        F.min("x").alias("x"), F.min("y").alias("y")
    )
    pairs = cells.select(
        F.col("node").alias("src"), F.explode(F.array(*neighbour_ids)).alias("dst")
    )
    edges = _find_connected_cells(
        pairs, points.select("node", "x", "y"), cell_size, max_distance
    )

    clustered = enrich(points, connected_components(edges), "node", "left")
    return clustered.withColumn("group", F.coalesce("root", "node")).drop(
        "root", "node"
    )


def _find_connected_cells(
    pairs: DataFrame, points: DataFrame, cell_size: float, max_distance: float
) -> DataFrame:
    """Return the cell pairs (`src`, `dst`) that have a pair of points within `max_distance`.

    Patches (sub-cells) are compared by bounding box and by one representative point each. Close
    representatives confirm a link and distant boxes rule it out; only undecided patches are
    subdivided. A patch with a single position equals its bounding box, so the loop terminates.
    """
    pairs = pairs.withColumns({"src_patch": F.col("src"), "dst_patch": F.col("dst")})
    points = points.select(
        "x", "y", F.col("node").alias("parent"), F.col("node").alias("patch")
    )
    edge_batches = []
    while True:
        candidates = written(_refine_patch_pairs(pairs, points, max_distance))
        linked = candidates.filter("is_linked").select("src", "dst").distinct()
        edge_batches.append(linked)
        pairs = candidates.filter(~F.col("is_linked")).join(
            linked, ["src", "dst"], "left_anti"
        )
        if pairs.isEmpty():
            return union_all(edge_batches)

        cell_size /= _SPLIT_FACTOR
        undecided = pairs.select(
            F.explode(F.array("src_patch", "dst_patch")).alias("patch")
        )
        child_patch_id = cell_id(
            F.rint(F.col("x") / cell_size), F.rint(F.col("y") / cell_size), "patch"
        )
        points = written(
            enrich(points, undecided.distinct(), "patch", "left_semi")
            .select(
                "x", "y", F.col("patch").alias("parent"), child_patch_id.alias("patch")
            )
            .distinct()
        )


def _refine_patch_pairs(
    pairs: DataFrame, points: DataFrame, max_distance: float
) -> DataFrame:
    """Expand patch pairs into child pairs that may be in range, flagging confirmed links."""
    bbox = F.struct(
        "patch",
        F.min(F.struct("x", "y")).alias("witness"),
        *(F.min(axis).alias(f"{axis}_min") for axis in "xy"),
        *(F.max(axis).alias(f"{axis}_max") for axis in "xy"),
    )
    child_boxes = points.groupBy("parent", "patch").agg(bbox.alias("box")).drop("patch")
    a, b = F.col("a"), F.col("b")
    point_deltas = (a["witness"][axis] - b["witness"][axis] for axis in "xy")
    box_gaps = (
        F.greatest(
            a[f"{axis}_min"] - b[f"{axis}_max"], b[f"{axis}_min"] - a[f"{axis}_max"]
        )
        for axis in "xy"
    )
    return (
        pairs.join(child_boxes.toDF("dst_patch", "b"), "dst_patch")
        .join(child_boxes.toDF("src_patch", "a"), "src_patch")
        .filter(
            F.hypot(*(F.greatest(gap, F.lit(0.0)) for gap in box_gaps)) <= max_distance
        )
        .select(
            "src",
            "dst",
            a["patch"].alias("src_patch"),
            b["patch"].alias("dst_patch"),
            (F.hypot(*point_deltas) <= max_distance).alias("is_linked"),
        )
    )
