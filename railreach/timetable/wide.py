"""Split a wide, denormalised timetable extract into six tables.

The extract repeats each stop, trip, route and agency on every call. Parsing is lenient: a malformed
number falls back to a default instead of causing the row to be rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.geo import COUNTRY_BBOX, BoundingBox
from railreach.functions.parsing import compact_date, count, number
from railreach.functions.text import embedded_uic, map_values, trim_whitespace
from railreach.operators.joins import enrich
from railreach.operators.ranking import first_per_key
from railreach.operators.sizing import distinct_rows
from railreach.sources.gtfs_feeds import AGENCY_COLUMNS, GTFS_COLUMNS
from railreach.timetable.service import SERVICE_ADDED
from railreach.timetable.silver import STOP_COLUMNS

# Labels of the GTFS route types.
ROUTE_TYPE_LABELS = {
    "0": "Tramway",
    "1": "Metro",
    "2": "Ferroviaire",
    "3": "Bus",
    "4": "Ferry",
}
OTHER_ROUTE_TYPE = "Autre"
RAIL_ROUTE_TYPE = 2


def stops(extract: DataFrame, box: BoundingBox = COUNTRY_BBOX) -> DataFrame:
    """Deduplicate stops, add the parent station's UIC code, then filter to the bounding box."""
    trimmed = extract.withColumn("stop_id", trim_whitespace("stop_id"))
    return (
        _deduplicate_by_id(trimmed, STOP_COLUMNS)
        .withColumns(
            {
                "stop_name": trim_whitespace("stop_name"),
                "stop_lat": number("stop_lat", decimal_comma=True),
                "stop_lon": number("stop_lon", decimal_comma=True),
                "location_type": count("location_type", 0),
                "uic_from_parent": embedded_uic("parent_station"),
            }
        )
        .filter(box.holds("stop_lat", "stop_lon"))
    )


def routes(extract: DataFrame) -> DataFrame:
    """Return one row per route, with its numeric route type and the matching label."""
    label = map_values("string(route_type)", ROUTE_TYPE_LABELS)
    return (
        _deduplicate_by_id(extract, GTFS_COLUMNS["routes"])
        .drop("route_desc", "route_url")
        .withColumn("route_type", count("route_type", RAIL_ROUTE_TYPE))
        .withColumn("route_type_label", F.coalesce(label, F.lit(OTHER_ROUTE_TYPE)))
    )


def trips(extract: DataFrame) -> DataFrame:
    """Return one row per trip."""
    return (
        _deduplicate_by_id(extract, GTFS_COLUMNS["trips"])
        .drop("trip_headsign", "shape_id")
        .withColumn("direction_id", count("direction_id", 0))
    )


def agencies(extract: DataFrame) -> DataFrame:
    """Return one row per agency."""
    return _deduplicate_by_id(extract, ["agency_id", *AGENCY_COLUMNS])


def calendar(extract: DataFrame) -> DataFrame:
    """Return the distinct calendar rows that have a service id and a valid date."""
    service_dates = extract.dropna(subset=["service_id", "date"]).select(
        trim_whitespace("service_id").alias("service_id"),
        compact_date("date").alias("date"),
        count("exception_type", SERVICE_ADDED).alias("exception_type"),
    )
    return distinct_rows(service_dates.dropna(subset="date"))


def stop_times(extract: DataFrame) -> DataFrame:
    """Return all stop times with a non-null trip id and stop id, including duplicates."""
    string_cols = ["trip_id", "arrival_time", "departure_time", "stop_id"]
    numeric_cols = ["stop_sequence", "pickup_type", "drop_off_type"]
    return extract.dropna(subset=["trip_id", "stop_id"]).select(
        *(trim_whitespace(name).alias(name) for name in string_cols),
        *(count(name, 0).alias(name) for name in numeric_cols),
    )


SPLITTERS = {
    "stops": stops,
    "routes": routes,
    "trips": trips,
    "agency": agencies,
    "calendar": calendar,
    "stop_times": stop_times,
}
EXTRACT_COLUMNS = sorted({name for names in GTFS_COLUMNS.values() for name in names})
EXTRACT_COLUMNS += AGENCY_COLUMNS


def build_trip_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Enrich each trip with its route type, agency name, and stop time and calendar row counts."""
    agency_names = tables["agency"].select("agency_id", "agency_name")
    route_info = enrich(tables["routes"], agency_names, "agency_id", "left").select(
        "route_id", "route_type_label", "agency_name"
    )
    call_counts = (
        tables["stop_times"].groupBy("trip_id").agg(F.count("*").alias("nb_stop_times"))
    )
    day_counts = (
        tables["calendar"]
        .groupBy("service_id")
        .agg(F.count("*").alias("nb_calendar_rows"))
    )

    overview = tables["trips"].join(call_counts, "trip_id", "left")
    overview = enrich(
        enrich(overview, route_info, "route_id", "left"),
        day_counts,
        "service_id",
        "left",
    )
    count_cols = ["nb_stop_times", "nb_calendar_rows"]
    return overview.fillna(0, count_cols).select(
        *tables["trips"].columns, "route_type_label", "agency_name", *count_cols
    )


def _deduplicate_by_id(extract: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on the first column, keeping the row whose raw strings sort first.

    Rows with a null key are dropped.
    """
    # Nearly all rows are exact duplicates, which a hash aggregate removes faster than a sort.
    return first_per_key(
        extract.select(*columns).dropna(subset=columns[0]).distinct(), columns[:1]
    )
