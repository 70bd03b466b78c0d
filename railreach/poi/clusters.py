"""Cluster POIs to find tourist hotspots and duplicate listings of the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.geo import COUNTRY_PROJECTION, EquirectangularProjection
from railreach.functions.text import folded
from railreach.operators.frames import with_columns_no_pushdown
from railreach.operators.graph import connected_components
from railreach.operators.joins import enrich
from railreach.operators.linkage import (
    cell_id,
    get_forward_neighbour_offsets,
    cluster_points,
)
from railreach.operators.scratch import checkpointed

# A 1 km grid cell is dense if its POI count reaches both this minimum and total POIs / this divisor.
DENSE_MIN_COUNT = 2
DENSE_COUNT_DIVISOR = 20_000

DUPLICATE_RADIUS_KM = 0.1


def find_hotspots(
    pois: DataFrame, projection: EquirectangularProjection = COUNTRY_PROJECTION
) -> DataFrame:
    """Return one row per connected component of dense 1 km cells that share an edge or a corner."""
    position = projection.project("latitude", "longitude")
    cells = checkpointed(
        pois.groupBy(
            F.floor(position["x"]).alias("x"), F.floor(position["y"]).alias("y")
        ).agg(
            F.min("poi_id").alias("poi_id"),
            F.count("*").alias("nb_poi"),
            F.sum("latitude").alias("latitude"),
            F.sum("longitude").alias("longitude"),
        )
    )
    x = F.col("x")
    y = F.col("y")
    count = F.col("nb_poi")
    total = cells.agg(F.sum(count)).scalar()
    dense_cells = cells.filter(
        (count >= DENSE_MIN_COUNT) & (count * DENSE_COUNT_DIVISOR >= total)
    )
    dense_cells = checkpointed(dense_cells.withColumn("node", cell_id(x, y)))

    neighbour_ids = [
        cell_id(x + dx, y + dy) for dx, dy in get_forward_neighbour_offsets(1)
    ]
    edges = dense_cells.select(
        F.col("node").alias("src"),
        F.explode(F.array("node", *neighbour_ids)).alias("dst"),
    ).join(dense_cells.select(F.col("node").alias("dst")), "dst", "left_semi")
    return (
        dense_cells.join(connected_components(edges), "node")
        .groupBy("root")
        .agg(
            F.min("poi_id").alias("hotspot_id"),
            F.count("*").alias("nb_cells"),
            F.sum(count).alias("nb_poi"),
            *(
                (F.sum(name) / F.sum(count)).alias(name)
                for name in ("latitude", "longitude")
            ),
        )
        .drop("root")
    )


def find_duplicate_groups(
    pois: DataFrame,
    radius_km: float = DUPLICATE_RADIUS_KM,
    projection: EquirectangularProjection = COUNTRY_PROJECTION,
) -> DataFrame:
    """Return POIs that share a normalised name with a nearby POI, with their group id and size."""
    named_pois = (
        with_columns_no_pushdown(pois, name=folded("nom_fr"))
        .filter(F.col("name") != "")
        .withColumns(projection.project("latitude", "longitude"))
        .select("poi_id", "name", "x", "y")
    )
    members = cluster_points(named_pois, "name", radius_km)
    groups = (
        members.groupBy("group")
        .agg(F.min("poi_id").alias("group_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return enrich(members, groups, "group").select("poi_id", "group_id", "group_size")
