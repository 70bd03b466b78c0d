"""Reference DuckDB SQL for the network queries, run against the raw tables in tests.

Distances, arrivals and centrality are tested against textbook algorithms instead.
"""

from railreach.functions.sql import steps
from railreach.timetable.sql import STATION_PAIR_SERVICE, TRIP_CALLS

NETWORK_COMPONENTS = f"""
{steps(located=TRIP_CALLS)},
links AS (
    SELECT DISTINCT a.station_id AS src, b.station_id AS dst
    FROM located a JOIN located b USING (trip_id)
),
reached AS (
    SELECT src, dst FROM links WHERE src = dst
    UNION SELECT r.src, l.dst FROM reached r JOIN links l ON r.dst = l.src WHERE r.src < l.dst
)
SELECT dst AS station_id, min(src) AS component_id,
    count(*) OVER (PARTITION BY min(src)) AS component_size
FROM reached GROUP BY dst
"""

BUSIEST_STATIONS = f"""
SELECT station_id AS origin FROM ({TRIP_CALLS}) GROUP BY station_id
ORDER BY count(*) DESC, station_id LIMIT 10
"""

FEWEST_TRAINS = f"""
{steps(origins=BUSIEST_STATIONS, links=STATION_PAIR_SERVICE)},
reached(origin, station_id, nb_trains) USING KEY (origin, station_id) AS (
    SELECT origin, origin, 0 FROM origins
    UNION ALL (
        SELECT DISTINCT r.origin, to_station, r.nb_trains + 1
        FROM reached r JOIN links ON from_station = r.station_id
            ANTI JOIN recurring.reached old ON old.origin = r.origin AND old.station_id = to_station
    )
)
SELECT * FROM reached
"""
