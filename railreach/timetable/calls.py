"""Build the ordered calls of each trip and the segments between them.

A call is a stop time keyed by trip and sequence number. Calls are deduplicated before grouping by
trip, so duplicate feed rows cannot inflate a group. Next-call lookups also subpartition each trip
to guard against skew when a malformed feed assigns the same trip ID to a large number of calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName
from railreach.functions.dates import SECONDS_PER_HOUR
from railreach.functions.geo import direction, geodesic_m
from railreach.functions.parsing import clock_seconds
from railreach.operators.frames import with_columns_no_pushdown
from railreach.operators.joins import enrich
from railreach.operators.ranking import first_per_key
from railreach.operators.sequences import with_lead_and_prior_max
from railreach.operators.sizing import MeasuredFrame
from railreach.timetable.silver import STOP_COLUMNS

MAX_SPEED_KMH = 350

CALL_COLUMNS = (
    "trip_id stop_sequence stop_id station_id stop_name stop_lat stop_lon arrival_time "
    "departure_time direction"
).split()


def deduplicate_stops(stops: DataFrame) -> DataFrame:
    """Keep each stop's first row in sort order; add `station_id` and `direction` (its position)."""
    deduplicated = first_per_key(
        stops.select(*STOP_COLUMNS, "geom"), ["stop_id"], STOP_COLUMNS[1:]
    )
    station_id = F.coalesce("parent_station", "stop_id")
    return deduplicated.withColumns(
        {"station_id": station_id, "direction": direction("geom")}
    )


def filter_stations(stops: DataFrame) -> DataFrame:
    """Return the stops that are stations rather than platforms."""
    return stops.filter(F.col("location_type") == 1)


def join_calls_to_stops(
    stop_times: DataFrame, known_stops: DataFrame | MeasuredFrame
) -> DataFrame:
    """Deduplicate stop times by trip and sequence, then inner join `deduplicate_stops` output."""
    deduplicated = first_per_key(
        stop_times,
        ["trip_id", "stop_sequence"],
        ["stop_id", "arrival_time", "departure_time"],
    )
    return enrich(deduplicated, known_stops, "stop_id").select(*CALL_COLUMNS)


def with_time_seconds(calls: DataFrame) -> DataFrame:
    """Add `arrival_s` and `departure_s`, in seconds since the start of the service day."""
    return with_columns_no_pushdown(
        calls,
        arrival_s=clock_seconds("arrival_time"),
        departure_s=clock_seconds("departure_time"),
    )


def trip_window() -> WindowSpec:
    """Return a window partitioned by trip and ordered by stop sequence."""
    return Window.partitionBy("trip_id").orderBy("stop_sequence")


def build_itineraries(calls: DataFrame, *fields: ColumnOrName) -> DataFrame:
    """Collect the given fields into one `calls` array per trip, sorted by stop sequence."""
    call_list = F.collect_list(F.struct("stop_sequence", *fields))
    return calls.groupBy("trip_id").agg(F.sort_array(call_list).alias("calls"))


def with_next_station(calls: DataFrame) -> DataFrame:
    """Return each call's key, `station_id` and next station (`to_station`, null at trip end)."""
    return _with_trip_neighbours(calls, {}, {})


def with_next_station_distance(calls: DataFrame) -> DataFrame:
    """Extend `with_next_station` with `km`, the distance to the next station."""
    return _with_distance_km(_with_trip_neighbours(calls, {"_next": "direction"}, {}))


def with_next_call(calls: DataFrame) -> DataFrame:
    """Extend `with_next_station_distance` with `run_s` and prior calls' `latest_departure_s`."""
    lead_cols = {"_next": "direction", "_next_arrival_s": "arrival_s"}
    segments = _with_distance_km(
        _with_trip_neighbours(calls, lead_cols, {"latest_departure_s": "departure_s"})
    )
    run_s = F.expr("_next_arrival_s - departure_s")
    return segments.withColumn("run_s", run_s).drop("_next_arrival_s")


def build_segments(calls: DataFrame) -> DataFrame:
    """Compute distance, running time and speed between consecutive calls."""
    run_s = F.col("run_s")
    return (
        with_next_call(calls)
        .filter(F.isnotnull("to_station"))
        .select(
            "trip_id",
            "stop_sequence",
            F.col("station_id").alias("from_station"),
            "to_station",
            "km",
            "run_s",
            F.when(run_s > 0, F.col("km") * SECONDS_PER_HOUR / run_s).alias(
                "speed_kmh"
            ),
        )
    )


def detect_anomalies(
    calls: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return one row per call and timing anomaly."""
    arrival = F.col("arrival_s")
    departure = F.col("departure_s")
    run_s = F.col("run_s")
    rules = {
        "no_time": arrival.isNull() | departure.isNull(),
        "negative_dwell": departure < arrival,
        "backward": arrival < F.col("latest_departure_s"),
        "too_fast": (run_s >= 0)
        & (F.col("km") > run_s / SECONDS_PER_HOUR * max_speed_kmh),
    }
    anomalies = F.array(*(F.when(condition, name) for name, condition in rules.items()))
    return (
        with_next_call(calls)
        .select(
            "trip_id",
            "stop_sequence",
            F.explode(anomalies).alias("anomaly"),
            "station_id",
        )
        .filter(F.isnotnull("anomaly"))
    )


def _with_trip_neighbours(
    calls: DataFrame, lead_cols: dict[str, str], prior_max_cols: dict[str, str]
) -> DataFrame:
    lead_cols = {"to_station": "station_id", **lead_cols}
    projected = calls.select(
        "trip_id", "stop_sequence", *lead_cols.values(), *prior_max_cols.values()
    )
    return with_lead_and_prior_max(
        projected, ["trip_id"], "stop_sequence", lead_cols, prior_max_cols
    )


def _with_distance_km(calls: DataFrame) -> DataFrame:
    # Block pushdown: Spark skips subexpression elimination in predicates, making this very slow.
    return with_columns_no_pushdown(
        calls, km=geodesic_m("direction", "_next") / 1000
    ).drop("_next")
