"""Cast and validate the five timetable files. Duplicates are kept; ids and names are unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions.geo import point
from railreach.functions.parsing import compact_date, integer, number
from railreach.operators.screening import ValidatedRows, validate_rows

CALENDAR_COLUMNS = ["service_id", "date", "exception_type"]
ROUTE_COLUMNS = (
    "route_id agency_id route_short_name route_long_name route_desc route_type".split()
)
STOP_COLUMNS = [
    "stop_id",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "location_type",
    "parent_station",
]
STOP_TIME_COLUMNS = "trip_id stop_id stop_sequence arrival_time departure_time pickup_type drop_off_type".split()
TRIP_COLUMNS = ["trip_id", "route_id", "service_id", "trip_headsign", "direction_id"]


def clean_calendar_dates(bronze: DataFrame) -> ValidatedRows:
    """Validate calendar dates: require a service id, a valid date and an integer exception type."""
    casts = {"date": compact_date("date"), "exception_type": integer("exception_type")}
    return validate_rows(bronze, CALENDAR_COLUMNS, CALENDAR_COLUMNS, casts)


def clean_routes(bronze: DataFrame) -> ValidatedRows:
    """Validate routes: `route_id` is required and `route_type` must be an integer if present."""
    return validate_rows(
        bronze, ROUTE_COLUMNS, ["route_id"], {"route_type": integer("route_type")}
    )


def clean_stops(bronze: DataFrame) -> ValidatedRows:
    """Validate that stations and platforms have an id and valid coordinates; add a `geom` point."""
    casts = {
        "stop_lat": _parse_coordinate("stop_lat", 90),
        "stop_lon": _parse_coordinate("stop_lon", 180),
        "location_type": integer("location_type"),
    }
    stops = validate_rows(
        bronze, STOP_COLUMNS, ["stop_id", "stop_lat", "stop_lon"], casts
    )
    return ValidatedRows(
        stops.outcomes.withColumn("geom", point("stop_lon", "stop_lat"))
    )


def clean_stop_times(bronze: DataFrame) -> ValidatedRows:
    """Validate stop times: require a trip id, a stop id and a stop sequence.

    Arrival and departure times remain strings because they can exceed 24:00:00.
    """
    casts = {
        name: integer(name)
        for name in ("stop_sequence", "pickup_type", "drop_off_type")
    }
    return validate_rows(
        bronze, STOP_TIME_COLUMNS, ["trip_id", "stop_id", "stop_sequence"], casts
    )


def clean_trips(bronze: DataFrame) -> ValidatedRows:
    """Validate trips: `trip_id` is required and `direction_id` must be an integer if present."""
    return validate_rows(
        bronze, TRIP_COLUMNS, ["trip_id"], {"direction_id": integer("direction_id")}
    )


CLEANERS = {
    "stops": clean_stops,
    "routes": clean_routes,
    "trips": clean_trips,
    "stop_times": clean_stop_times,
    "calendar_dates": clean_calendar_dates,
}


def _parse_coordinate(col_name: str, max_degrees: int) -> Column:
    value = number(col_name)
    return F.when(F.abs(value) <= max_degrees, value)
