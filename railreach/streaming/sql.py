"""DuckDB reference SQL over the raw tables, used to test the output of the streaming jobs."""

from railreach.functions.sql import folded, steps, utc
from railreach.poi.sql import POI_VERSIONS
from railreach.search.sql import DIRECT_TRIPS, LEG_EMISSIONS, VALID_SEARCHES
from railreach.stations.sql import ASSISTANCE_MONTHLY, STATION_DIMENSION
from railreach.tourism.sql import STATION_POI_COUNTS

_DISTINCT_REQUESTS = (
    f"SELECT DISTINCT *, {utc('requested_at')} AS moment FROM search_requests"
)

POI_CATALOGUE = f"""
SELECT poi_id, nom_fr, commune, latitude, longitude, date_maj_datatourisme, source_file,
    count(*) OVER versions AS nb_versions, max(landed_at) OVER versions AS last_landed_at
FROM ({POI_VERSIONS}) WINDOW versions AS (PARTITION BY poi_id) QUALIFY precedence = 1
"""

NEARBY_POI_COUNTS = f"""
SELECT uic, nb_poi, nb_familles FROM ({STATION_POI_COUNTS}) WHERE rayon_km = 5
"""

SEARCH_ANSWERS = f"""
{steps(searched=VALID_SEARCHES, found=DIRECT_TRIPS, emissions=LEG_EMISSIONS)},
first_legs AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n FROM found QUALIFY position = 1
),
first_grams AS (
    SELECT request_id, max(grams) FILTER (is_trip) AS co2_grams,
        max(grams) FILTER (mode = 'voiture') AS car_grams
    FROM emissions WHERE position = 1 GROUP BY request_id
)
SELECT request_id, coalesce(n, 0)::INTEGER AS nb_trips, trip_id, departure_time, arrival_time,
    co2_grams, car_grams
FROM searched LEFT JOIN first_legs USING (request_id) LEFT JOIN first_grams USING (request_id)
"""

SEARCH_DEMAND = f"""
SELECT date_trunc('hour', moment) AS hour_start, endpoint,
    {folded("CASE endpoint WHEN 'search' THEN arrival WHEN 'search_poi' THEN poi END")}
        AS destination,
    count(*) AS nb_requests, count(DISTINCT visitor_id) AS nb_visitors
FROM ({_DISTINCT_REQUESTS}) WHERE destination <> '' GROUP BY ALL
"""

SEARCH_SESSIONS = f"""
{steps(requests=_DISTINCT_REQUESTS)},
paused AS (
    SELECT *, moment > lag(moment) OVER visits + INTERVAL 30 MINUTE AS is_new FROM requests
    WHERE visitor_id IS NOT NULL WINDOW visits AS (PARTITION BY visitor_id ORDER BY moment)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY visitor_id ORDER BY moment) AS n
    FROM paused
)
SELECT visitor_id, min(moment) AS session_start, max(moment) AS session_end,
    count(*) AS nb_requests, count(*) FILTER (endpoint IN ('search', 'search_poi')) AS nb_searches
FROM numbered GROUP BY visitor_id, n
"""

ASSISTANCE_TOTALS = f"""
SELECT uic, date_trunc('month', date_mensuel)::DATE AS month_start, s.nom_gare,
    sum(total_pmr)::BIGINT AS total_pmr, count(*) AS nb_reports,
    max(received_at) AS last_received_at
FROM ({ASSISTANCE_MONTHLY}) JOIN ({STATION_DIMENSION}) s USING (uic)
WHERE date_mensuel IS NOT NULL GROUP BY ALL
"""
