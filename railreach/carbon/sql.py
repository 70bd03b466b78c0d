"""Reference DuckDB SQL over the raw tables, used to test the carbon comparison queries."""

from railreach.carbon.factor_sql import EMISSION_FACTORS, grams
from railreach.functions.sql import geodesic_m, rounded, steps
from railreach.stations.sql import RIDERSHIP_FACT, STATION_DIMENSION
from railreach.timetable.sql import GOLD_TRIPS, RUNNING_DAYS, TRIP_PATHS

CARBON_MATRIX = f"""
{steps(stations=STATION_DIMENSION, ridership=RIDERSHIP_FACT)},
busiest AS (
    SELECT *, row_number() OVER (ORDER BY coalesce(peak, 0) DESC, uic) AS n
    FROM stations
        LEFT JOIN (SELECT uic, max(total_voyageurs) AS peak FROM ridership GROUP BY uic) USING (uic)
    QUALIFY n <= 100
),
pairs AS (
    SELECT a.gare_key AS gare_dep_key, a.uic AS uic_dep, a.nom_gare AS gare_depart,
        b.gare_key AS gare_arr_key, b.uic AS uic_arr, b.nom_gare AS gare_arrivee,
        2 * 6371 * asin(sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ^ 2
        )) AS straight, straight * 1.2 AS rail
    FROM busiest a JOIN busiest b ON a.n < b.n
)
SELECT * EXCLUDE (straight, rail),
    {rounded("straight", 1)} AS distance_vol_km, {rounded("rail", 1)} AS distance_rail_km,
    {rounded("rail * 0.006", 2)} AS co2_train_kg, {rounded("rail * 0.193", 2)} AS co2_voiture_kg,
    {rounded("rail * 0.230", 2)} AS co2_avion_kg,
    {rounded("rail * 0.187", 2)} AS co2_evite_voiture_kg,
    {rounded("rail * 0.224", 2)} AS co2_evite_avion_kg,
    {rounded("rail * 0.187 / 25", 2)} AS equiv_arbres
FROM pairs WHERE rail >= 50
"""

ROUTE_CARBON_SAVINGS = f"""
{steps(gold=GOLD_TRIPS, paths=TRIP_PATHS, days=RUNNING_DAYS, factors=EMISSION_FACTORS)},
ends AS (
    SELECT trip_id,
        {geodesic_m("geom[1].lat", "geom[1].lon", "geom[-1].lat", "geom[-1].lon")} / 1000 AS km
    FROM paths
)
SELECT route_id, train_mode, count(*) AS nb_runs, sum(full_trip_km) AS run_km,
    sum({grams("own", "full_trip_km", "km")} / 1000) AS own_kg,
    sum({grams("car", "full_trip_km", "km")} / 1000) AS car_kg, car_kg - own_kg AS saved_kg
FROM gold JOIN ends USING (trip_id) JOIN days USING (service_id)
    LEFT JOIN factors own ON own.mode = train_mode LEFT JOIN factors car ON car.mode = 'voiture'
GROUP BY route_id, train_mode
"""
