"""DuckDB reference SQL over the raw tables, used by the tests to validate the tourism queries."""

from railreach.carbon.sql import CARBON_MATRIX
from railreach.functions.sql import (
    embedded_uic,
    first_per,
    geodesic_m,
    percentile,
    plane_km,
    rounded,
    steps,
)
from railreach.poi.sql import POI_FAMILIES, SILVER_POI
from railreach.stations.sql import (
    ACCESSIBILITY_FACT,
    PUNCTUALITY_FACT,
    REGIONAL_PUNCTUALITY,
    RIDERSHIP_FACT,
    STATION_DIMENSION,
    STATION_REGIONS,
)
from railreach.timetable.sql import (
    DATED_TIMED_RIDES,
    DISTINCT_STOPS,
    STATION_PAIR_SERVICE,
)

POI_PROXIMITY = f"""
SELECT *, (distance_km <= 2)::INTEGER AS dans_2km, (distance_km <= 5)::INTEGER AS dans_5km,
    (distance_km <= 20)::INTEGER AS dans_20km, (distance_km <= 50)::INTEGER AS dans_50km
FROM (
    SELECT gare_key, uic, poi_id, {rounded(plane_km("s", "p"), 3)} AS distance_km
    FROM ({STATION_DIMENSION}) s, ({SILVER_POI}) p WHERE {plane_km("s", "p")} <= 50
)
"""

PAIRS_BY_RADIUS = f"""
SELECT * FROM ({POI_PROXIMITY}) JOIN ({POI_FAMILIES}) USING (poi_id)
    JOIN unnest([2, 5, 20, 50]) radii(rayon_km) ON distance_km <= rayon_km
"""

STATION_POI_COUNTS = f"""
SELECT gare_key, uic, rayon_km, count(DISTINCT poi_id) AS nb_poi,
    count(DISTINCT famille) AS nb_familles
FROM ({PAIRS_BY_RADIUS}) GROUP BY ALL
"""

STATION_FAMILY_COUNTS = f"""
SELECT gare_key, uic, famille, rayon_km, count(DISTINCT poi_id) AS nb_poi
FROM ({PAIRS_BY_RADIUS}) WHERE rayon_km > 2 GROUP BY ALL
"""

EXACT_DEPARTMENT_REACH = f"""
SELECT departement, rayon_km, count(DISTINCT uic) AS nb_stations, count(DISTINCT poi_id) AS nb_poi
FROM ({PAIRS_BY_RADIUS}) JOIN ({STATION_DIMENSION}) USING (uic) GROUP BY ALL
"""

_WITHIN_5_KM = f"SELECT * FROM ({STATION_POI_COUNTS}) WHERE rayon_km = 5"

TOURISM_SCORE = f"""
{steps(dimension=STATION_DIMENSION, nearby=_WITHIN_5_KM)},
counted AS (
    SELECT uic, departement, coalesce(nb_poi, 0) AS nb_poi, coalesce(nb_familles, 0) AS nb_familles
    FROM dimension LEFT JOIN nearby USING (uic)
),
compared AS (
    SELECT *, coalesce(
        avg(nullif(nb_poi, 0)) OVER (PARTITION BY departement), avg(greatest(nb_poi, 1)) OVER ()
    ) AS moy_poi_dept, nb_poi / moy_poi_dept AS nb_poi_relatif
    FROM counted
)
SELECT *, 0.3 * {percentile("nb_poi_relatif")} + 0.7 * {percentile("nb_familles")} AS score_tourisme
FROM compared
"""

STATION_SCORES = f"""
{steps(d=STATION_DIMENSION, tourism=TOURISM_SCORE, regions=STATION_REGIONS)},
access AS ({ACCESSIBILITY_FACT}),
rates AS ({REGIONAL_PUNCTUALITY}),
peaks AS (SELECT uic, max(total_voyageurs) AS peak FROM ({RIDERSHIP_FACT}) GROUP BY uic),
measures AS (
    SELECT d.gare_key, uic, d.nom_gare, d.departement, region_admin, latitude, longitude, nb_poi,
        nb_poi_relatif, moy_poi_dept, nb_familles, coalesce(peak, 0) AS voyageurs, total_pmr_cumul,
        d.places_velo, coalesce(taux_moyen, (SELECT avg(taux_moyen) FROM rates)) AS taux_regularite,
        score_tourisme AS t
    FROM d JOIN tourism USING (uic) JOIN regions USING (uic) JOIN access USING (uic)
        LEFT JOIN peaks USING (uic) LEFT JOIN rates ON region = region_admin
),
parts AS (
    SELECT *, {percentile("voyageurs")} AS f, {percentile("taux_regularite")} AS r,
        ({percentile("total_pmr_cumul")} + {percentile("places_velo")}) / 2 AS a
    FROM measures
)
SELECT * EXCLUDE (t, f, a, r), {rounded("t", 1)} AS score_tourisme,
    {rounded("f", 1)} AS score_frequentation, {rounded("a", 1)} AS score_accessibilite,
    {rounded("r", 1)} AS score_regularite,
    {rounded("0.40 * t + 0.20 * f + 0.25 * a + 0.15 * r", 1)} AS score_global
FROM parts
"""

DASHBOARD_SNAPSHOT = f"""
{steps(scores=STATION_SCORES, matrix=CARBON_MATRIX, members=POI_FAMILIES, fact=PUNCTUALITY_FACT)},
entries(panel, label, value) AS (
    SELECT 'top_diversite', nom_gare, nb_familles::DOUBLE FROM scores
    UNION ALL SELECT 'top_poi', nom_gare, nb_poi FROM scores
    UNION ALL SELECT 'top_freq', nom_gare, voyageurs FROM scores
    UNION ALL SELECT 'top_velo', nom_gare, places_velo FROM scores
    UNION ALL SELECT 'top_access', nom_gare, score_accessibilite FROM scores
    UNION ALL SELECT 'score_values', NULL, score_global FROM scores WHERE score_global IS NOT NULL
    UNION ALL SELECT 'freq_region', region_admin, sum(voyageurs) FROM scores
        WHERE region_admin IS NOT NULL GROUP BY region_admin
    UNION ALL SELECT 'acc_metrics', 'nb_pmr', count(*) FROM scores WHERE total_pmr_cumul > 0
    UNION ALL SELECT 'acc_metrics', 'nb_velo', count(*) FROM scores WHERE places_velo > 0
    UNION ALL SELECT 'acc_metrics', 'total_velo', coalesce(sum(places_velo), 0) FROM scores
    UNION ALL SELECT 'score_metrics', 'nb_above', count(*) FROM scores WHERE score_global > 70
    UNION ALL SELECT 'score_metrics', 'total', count(*) FROM scores
    UNION ALL SELECT 'poi_familles', famille, count(*) FROM members
        WHERE famille <> 'Autre' GROUP BY famille
    UNION ALL SELECT 'regularite_region', region, avg(taux_regularite) FROM fact
        WHERE type_service = 'TER' AND annee >= 2020 AND taux_regularite IS NOT NULL GROUP BY region
    UNION ALL SELECT 'top_co2', gare_depart || ' → ' || gare_arrivee, co2_evite_voiture_kg
        FROM matrix
    UNION ALL SELECT 'carbone_metrics', 'nb_trajets', count(*) FROM matrix
    UNION ALL SELECT 'carbone_metrics', 'co2_moyen', avg(co2_evite_voiture_kg) FROM matrix
    UNION ALL SELECT 'carbone_metrics', 'arbres_moyen', avg(equiv_arbres) FROM matrix
)
SELECT panel,
    row_number() OVER (PARTITION BY panel ORDER BY value DESC, label)::INTEGER AS position,
    label, value
FROM entries QUALIFY position <= 15 OR NOT starts_with(panel, 'top_')
"""

NEAREST_STATION = f"""
SELECT poi_id, stop_id, stop_name,
    {geodesic_m("latitude", "longitude", "stop_lat", "stop_lon")} AS distance_m
FROM ({SILVER_POI}) LEFT JOIN ({DISTINCT_STOPS}) ON location_type = 1
{first_per("poi_id", "distance_m, stop_id")}
"""

POI_ACCESS_PERCENTILE = f"""
SELECT *, row_number() OVER (ORDER BY distance_m, poi_id) AS access_rank,
    {percentile("-distance_m")} AS access_score,
    coalesce(distance_m / avg(nullif(distance_m, 0)) OVER (PARTITION BY departement), 0)
        AS relative_distance
FROM (
    SELECT poi_id, departement, {rounded("n.distance_m")}::BIGINT AS distance_m
    FROM ({NEAREST_STATION}) n JOIN ({SILVER_POI}) USING (poi_id) WHERE n.distance_m IS NOT NULL
)
"""

DIRECT_REACH_POIS = f"""
SELECT from_station, count(DISTINCT to_station) AS nb_destinations,
    count(DISTINCT poi_id) AS nb_poi, count(DISTINCT famille) AS nb_familles
FROM ({STATION_PAIR_SERVICE})
    LEFT JOIN ({PAIRS_BY_RADIUS}) ON uic = {embedded_uic("to_station")} AND rayon_km = 2
WHERE fastest_s <= 7200 GROUP BY from_station
"""

SATURDAY_DAY_TRIPS = f"""
{steps(dated=DATED_TIMED_RIDES, nearby=_WITHIN_5_KM)},
there AS (
    SELECT date AS service_date, from_station AS origin, to_station AS destination,
        min(arrival_s) AS arrive_s
    FROM dated WHERE isodow(date) = 6 AND departure_s >= 21600 GROUP BY ALL
),
back AS (
    SELECT date AS service_date, to_station AS origin, from_station AS destination,
        max(departure_s) AS leave_s
    FROM dated WHERE arrival_s <= 86400 GROUP BY ALL
)
SELECT there.*, leave_s, leave_s - arrive_s AS stay_s, coalesce(nb_poi, 0) AS nb_poi
FROM there JOIN back USING (service_date, origin, destination)
    LEFT JOIN nearby ON uic = {embedded_uic("destination")}
WHERE stay_s >= 14400
"""

RANK_SENSITIVITY = f"""
WITH shares AS (SELECT unnest(range(1, 20)) * 0.05 AS w),
ranked AS (
    SELECT uic, nom_gare, [a.w, b.w, c.w, d.w] AS weights,
        a.w * coalesce(score_tourisme, 0)::DECIMAL(4, 1)
            + b.w * coalesce(score_frequentation, 0)::DECIMAL(4, 1)
            + c.w * coalesce(score_accessibilite, 0)::DECIMAL(4, 1)
            + d.w * coalesce(score_regularite, 0)::DECIMAL(4, 1) AS total,
        rank() OVER (PARTITION BY a.w, b.w, c.w ORDER BY total DESC)::INTEGER AS place
    FROM ({STATION_SCORES}), shares a, shares b, shares c, shares d WHERE d.w = 1 - a.w - b.w - c.w
)
SELECT uic, nom_gare, max(place) FILTER (weights = [0.40, 0.20, 0.25, 0.15]) AS base_rank,
    min(place) AS best_rank, list(place ORDER BY place)[485] AS median_rank,
    max(place) AS worst_rank, (count(*) FILTER (total > 70))::INTEGER AS nb_above_70
FROM ranked GROUP BY ALL
"""
