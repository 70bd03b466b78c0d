"""Spatial joins between many points and fewer anchors, implemented as equi-joins on grid cells."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railreach.functions.geo import (
    EQUATOR_RADIUS_M,
    FLATTENING,
    chord_length,
    direction,
    geodesic_m,
)
from railreach.functions.rounding import whole_half_up
from railreach.operators.frames import with_columns_no_pushdown
from railreach.operators.joins import enrich
from railreach.operators.ranking import first_per_key, top_per_group
from railreach.operators.sizing import MeasuredFrame, checkpoint_and_measure, spread

# With a cell size of half the radius, the cells covering a disc total about 1.7 times its area.
_CELLS_PER_RADIUS = 2

# The space around the unit sphere is divided into cubes of edge 2**-level: about 800, 100, 12,
# 1.5 and 0.2 km on the ground. A cell id packs three coordinates of `_AXIS_BITS` bits each.
_GRID_LEVELS = (3, 6, 9, 12, 15)
_AXIS_BITS = 20
_CELLS_PER_PARENT = 64

# Floating-point tolerance that widens the bounds, so that pruning never drops a true match.
_MARGIN = 1e-9


def radius_join(points: DataFrame, anchors: DataFrame, radius: float) -> DataFrame:
    """Return all point-anchor pairs at most `radius` apart in the plane, with their `distance`.

    Both inputs need `x` and `y` columns, which are dropped from the result. Each anchor is
    replicated to the cells its disc intersects. The points are shuffled only if the replicated
    anchors are too large to broadcast.
    """
    cell_size = radius / _CELLS_PER_RADIUS
    padded_radius = radius * (1 + _MARGIN)
    anchor_cells = anchors.withColumnsRenamed({"x": "_x", "y": "_y"})
    axis_distances = []
    for axis in "xy":
        centre = F.col(f"_{axis}")
        cell = F.col(f"_cell_{axis}")
        cell_range = F.sequence(
            F.floor((centre - padded_radius) / cell_size),
            F.floor((centre + padded_radius) / cell_size),
        )
        anchor_cells = anchor_cells.withColumn(f"_cell_{axis}", F.explode(cell_range))
        axis_distances.append(
            F.greatest(
                F.abs((cell + 0.5) * cell_size - centre) - cell_size / 2, F.lit(0.0)
            )
        )
    anchor_cells = anchor_cells.filter(F.hypot(*axis_distances) <= padded_radius)

    cell_columns = {f"_cell_{axis}": F.floor(F.col(axis) / cell_size) for axis in "xy"}
    distance = F.sqrt((F.col("x") - F.col("_x")) ** 2 + (F.col("y") - F.col("_y")) ** 2)
    return (
        enrich(points.withColumns(cell_columns), anchor_cells, list(cell_columns))
        .withColumn("distance", distance)
        .filter(F.col("distance") <= radius)
        .drop("x", "y", "_x", "_y", *cell_columns)
    )


def nearest_anchor_join(
    points: DataFrame, point_key: str, anchors: DataFrame, anchor_key: str
) -> DataFrame:
    """Join each point to its nearest anchor by geodesic `distance_m`, with no distance limit.

    Both inputs need a point `geom` column; the result keeps the anchor's. Ties are broken by the
    lowest `anchor_key`. If there are no anchors, the anchor columns are null.
    """

    def prune_distant_anchors(pairs: DataFrame) -> DataFrame:
        upper_bound = F.min("_far").over(Window.partitionBy("_parent", "_cell"))
        return pairs.withColumn("_bound", upper_bound).filter(
            F.col("_near") <= F.col("_bound")
        )

    pairs = _find_candidate_pairs(
        points, anchors, "_parent", prune_distant_anchors, "left"
    )
    return first_per_key(pairs, [point_key], ["distance_m", anchor_key]).drop("_point")


def find_nearest_points(
    points: DataFrame, point_key: str, circles: DataFrame, anchor_key: str, limit: int
) -> DataFrame:
    """Return the `limit` nearest points in each circle, ordered by `distance`, then `point_key`.

    `circles` has distinct rows of `anchor_key`, `geom` and an integer `radius_m`, with any number
    of radii per anchor. The result has a 1-based `position` and a `distance` rounded to whole
    metres, and keeps the point's `geom`.
    """
    circles = checkpoint_and_measure(circles).frame
    anchors = circles.groupBy(anchor_key, "geom").agg(
        F.max("radius_m").alias("_widest_m")
    )

    def prune_distant_cells(pairs: DataFrame) -> DataFrame:
        anchor_window = Window.partitionBy(anchor_key)
        has_enough_points = F.col("_points_within") >= limit
        # Points up to a metre beyond the bound can still tie once distances are rounded.
        upper_bound = (
            F.min(F.when(has_enough_points, F.col("_far"))).over(anchor_window)
            + 2 / EQUATOR_RADIUS_M
        )
        return (
            pairs.filter(F.col("_near") * EQUATOR_RADIUS_M <= F.col("_widest_m"))
            .withColumn(
                "_points_within", F.sum("_points").over(anchor_window.orderBy("_far"))
            )
            .withColumn("_bound", upper_bound)
            .filter(F.isnull("_bound") | (F.col("_near") <= F.col("_bound")))
        )

    pairs = (
        _find_candidate_pairs(points, anchors, anchor_key, prune_distant_cells, "inner")
        .filter(F.col("distance_m") <= F.col("_widest_m"))
        .withColumns({"geom": F.col("_point"), "distance": whole_half_up("distance_m")})
    )
    # A radius includes points rounded up to it but excludes those rounded down to it. Within each
    # group it keeps a prefix of the sort order, so the top `limit` of each cover all of an anchor's radii.
    order_by = ["distance", point_key]
    is_rounded_down = F.col("distance_m") > F.col("distance")
    candidates = top_per_group(
        pairs, [anchor_key, is_rounded_down], order_by, limit
    ).drop("position")
    within_radius = circles.drop("geom").join(candidates, anchor_key)
    within_radius = within_radius.filter(F.col("distance_m") <= F.col("radius_m")).drop(
        "_widest_m", "distance_m"
    )
    return top_per_group(within_radius, [anchor_key, "radius_m"], order_by, limit)


def _find_candidate_pairs(
    points: DataFrame,
    anchors: DataFrame,
    prune_key: str,
    prune: Callable[[DataFrame], DataFrame],
    how: str,
) -> DataFrame:
    """Join points to the anchors that `prune` does not eliminate, and add their `distance_m`.

    The points are aggregated into a hierarchical grid. From coarse to fine, each cell inherits its
    parent's candidate anchors, and `prune` drops those that cannot match any point in the cell:
    `_near` and `_far` are lower and upper bounds on the anchor's distance to those points. `prune`
    groups by `prune_key`. Only the final join reads the points again, so pruning costs the same for
    dense and sparse cells.
    """
    point_vectors = checkpoint_and_measure(
        points.withColumnRenamed("geom", "_point").withColumn(
            "_to", direction("_point")
        )
    )
    levels = _GRID_LEVELS[
        : max(1, math.ceil(math.log(point_vectors.rows + 1, _CELLS_PER_PARENT)))
    ]
    cells = _summarize_cells(point_vectors, levels)
    num_partitions = max(
        cells.tasks, points.sparkSession.sparkContext.defaultParallelism
    )

    # There is no distance limit, so each anchor starts in all octants and joins to every non-empty
    # cell of the coarsest level. The whole Earth has about 1,200 of those, and a country only a few.
    candidates = anchors.withColumn("_from", direction("geom"))
    candidates = candidates.withColumn("_cell", F.expr("explode(sequence(0L, 7L))"))
    centre_distance = chord_length("_from", "_centre")
    bounds = {
        "_near": (centre_distance - F.col("_reach")) * (1 - FLATTENING) - _MARGIN,
        "_far": centre_distance + F.col("_reach"),
    }
    for level in levels:
        parents = candidates.withColumnRenamed("_cell", "_parent")
        children = cells.part(cells.frame.filter(f"_level = {level}"))
        pairs = enrich(
            parents.repartition(num_partitions, prune_key), children, "_parent"
        )
        candidates = prune(pairs.withColumns(bounds)).select(
            *anchors.columns, "_from", "_cell"
        )

    indexed_points = spread(point_vectors).withColumn(
        "_cell", F.expr(_cell_id_sql(levels[-1]))
    )
    pairs = enrich(indexed_points, candidates, "_cell", how)
    distance_m = geodesic_m("_from", "_to")
    return with_columns_no_pushdown(pairs, distance_m=distance_m).drop(
        "_cell", "_from", "_to"
    )


def _summarize_cells(
    point_vectors: MeasuredFrame, levels: Sequence[int]
) -> MeasuredFrame:
    """Compute the parent, point count and bounding sphere of each non-empty cell at each level."""
    cell_ids = [_cell_id_sql(level) for level in levels]
    octant = " + ".join(
        f"if(_to.{axis} + 1 >= 1, {2**i}L, 0)" for i, axis in enumerate("xyz")
    )
    hierarchy_sql = ", ".join(
        f"struct({level} AS _level, {parent} AS _parent, {cell} AS _cell)"
        for level, parent, cell in zip(levels, [octant, *cell_ids], cell_ids)
    )

    def build_vector(template: str) -> Column:
        return F.expr(
            f"struct({', '.join(f'{template.format(a)} AS {a}' for a in 'xyz')})"
        )

    return checkpoint_and_measure(
        point_vectors.frame.selectExpr("_to", f"inline(array({hierarchy_sql}))")
        .groupBy("_level", "_parent", "_cell")
        .agg(
            F.count("*").alias("_points"),
            build_vector("min(_to.{})").alias("low"),
            build_vector("max(_to.{})").alias("high"),
        )
        .withColumn("_centre", build_vector("(low.{0} + high.{0}) / 2"))
        .withColumn("_reach", chord_length("low", "high") / 2)
        .drop("low", "high")
    )


def _cell_id_sql(level: int) -> str:
    """Build SQL for the id of the cell that contains the vector `_to` at the given grid level."""
    return " + ".join(
        f"shiftleft(floor((_to.{axis} + 1) * {2**level}), {_AXIS_BITS * i})"
        for i, axis in enumerate("xyz")
    )
