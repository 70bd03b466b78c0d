"""Rank stations for promotion without double-counting POIs shared by nearby stations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.operators.cover import greedy_set_cover
from railreach.operators.joins import enrich
from railreach.tourism.proximity import RADII_KM


def rank_stations_by_coverage(
    pairs: DataFrame, stations: DataFrame, radii: Sequence[int] = RADII_KM
) -> DataFrame:
    """Rank stations by marginal POI coverage at each radius, using greedy set cover.

    `nb_poi` is a station's POI count, `nb_new` its marginal gain and `nb_covered` the running total.
    Ranking stops when no station adds a POI. Ties are broken by the lowest `gare_key`, which is
    assigned in station code order.
    """
    nearby_stations = F.collect_list(F.struct("gare_key", "distance_km")).alias(
        "around"
    )
    keys_in_range_sql = (
        "filter(around, station -> station.distance_km <= rayon_km).gare_key"
    )
    stations_by_poi = (
        pairs.groupBy("poi_id")
        .agg(nearby_stations)
        .withColumn("rayon_km", F.explode(F.lit(list(radii))))
        .selectExpr("rayon_km", f"{keys_in_range_sql} AS sets")
    )
    ranked = greedy_set_cover(stations_by_poi, ["rayon_km"]).withColumnRenamed(
        "set", "gare_key"
    )
    return enrich(
        ranked, stations.select("gare_key", "uic", "nom_gare"), "gare_key"
    ).selectExpr(
        *("rayon_km", "int(position) AS position", "uic", "nom_gare"),
        *("size AS nb_poi", "gain AS nb_new", "covered AS nb_covered"),
    )
