"""Train, car and plane emissions between top stations, using fixed factors and estimated distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.geo import great_circle_km, point
from railreach.functions.rounding import round_half_even

TOP_STATION_COUNT = 100

# Rail km per great-circle km, minimum trip length, kg of CO2 per km, and kg absorbed per tree.
RAIL_DETOUR_FACTOR = 1.2
MIN_RAIL_DISTANCE_KM = 50
TRAIN_KG, CAR_KG, PLANE_KG = 0.006, 0.193, 0.230
CO2_KG_PER_TREE = 25


def compare_busiest(stations: DataFrame, size: int = TOP_STATION_COUNT) -> DataFrame:
    """Compare emissions for each pair of the top `size` stations by `voyageurs`, busier one first.

    The limit is applied before stations are paired, so `size` bounds the output row count.
    """
    station = F.struct(
        (-F.col("voyageurs")).alias("rank"),
        "uic",
        "gare_key",
        "nom_gare",
        point("longitude", "latitude").alias("point"),
    )
    pairs_df = (
        stations.orderBy(F.desc("voyageurs"), "uic")
        .limit(size)
        .agg(F.sort_array(F.collect_list(station)).alias("ranked"))
        .select("ranked", F.posexplode("ranked").alias("index", "dep"))
        .select(
            "dep", F.explode(F.slice("ranked", F.col("index") + 2, size)).alias("arr")
        )
        .withColumn("straight_km", great_circle_km("dep.point", "arr.point"))
    )
    rail_km = F.col("straight_km") * RAIL_DETOUR_FACTOR
    train_co2 = rail_km * TRAIN_KG
    car_co2 = rail_km * CAR_KG
    plane_co2 = rail_km * PLANE_KG
    return pairs_df.filter(rail_km >= MIN_RAIL_DISTANCE_KM).select(
        F.col("dep.gare_key").alias("gare_dep_key"),
        F.col("dep.uic").alias("uic_dep"),
        F.col("dep.nom_gare").alias("gare_depart"),
        F.col("arr.gare_key").alias("gare_arr_key"),
        F.col("arr.uic").alias("uic_arr"),
        F.col("arr.nom_gare").alias("gare_arrivee"),
        round_half_even("straight_km", 1).alias("distance_vol_km"),
        round_half_even(rail_km, 1).alias("distance_rail_km"),
        round_half_even(train_co2, 2).alias("co2_train_kg"),
        round_half_even(car_co2, 2).alias("co2_voiture_kg"),
        round_half_even(plane_co2, 2).alias("co2_avion_kg"),
        round_half_even(car_co2 - train_co2, 2).alias("co2_evite_voiture_kg"),
        round_half_even(plane_co2 - train_co2, 2).alias("co2_evite_avion_kg"),
        round_half_even((car_co2 - train_co2) / CO2_KG_PER_TREE, 2).alias(
            "equiv_arbres"
        ),
    )
