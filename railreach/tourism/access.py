"""Measure and rank each POI's distance to its nearest station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.geo import point
from railreach.functions.rounding import whole
from railreach.operators.joins import enrich
from railreach.operators.ranking import with_row_number, with_percentiles
from railreach.operators.spatial import nearest_anchor_join


def with_nearest_station(pois: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace each POI's coordinates with its nearest station and the `distance_m` to it."""
    points = pois.withColumn("geom", point("longitude", "latitude")).drop(
        "longitude", "latitude"
    )
    return nearest_anchor_join(points, "poi_id", stations, "stop_id").drop("geom")


def rank_pois_by_access(nearest_stations: DataFrame) -> DataFrame:
    """Rank POIs nationally by station distance in whole metres and compare to the department mean."""
    distance = F.col("distance_m")
    poi_distances = nearest_stations.dropna(subset="distance_m").select(
        "poi_id", "departement", whole(distance).alias("distance_m")
    )
    scored = with_percentiles(poi_distances, access_score="-distance_m")
    # Use a struct as a null-safe join key so that POIs without a department form their own group.
    scored = scored.withColumn("group", F.struct("departement"))
    dept_means = scored.groupBy("group").agg(
        F.avg(F.when(distance > 0, distance)).alias("mean_m")
    )
    ranked = with_row_number(scored, "access_rank", ["distance_m", "poi_id"])
    return enrich(ranked, dept_means, "group").select(
        *poi_distances.columns,
        "access_rank",
        "access_score",
        F.coalesce(distance / F.col("mean_m"), F.lit(0.0)).alias("relative_distance"),
    )
