"""Enrich trips with their path, length, emission mode and commercial label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName
from railreach.functions.geo import geodesic_m, point
from railreach.functions.text import extract_or_null
from railreach.operators.joins import enrich
from railreach.operators.ranking import first_per_key
from railreach.operators.sizing import MeasuredFrame, checkpoint_and_measure
from railreach.timetable.calls import trip_window, with_time_seconds
from railreach.timetable.silver import TRIP_COLUMNS

# The product is encoded in ids: trip id `T7_F:OUI:4410` has prefix F and code OUI, and platform id
# `StopPoint:OCE<brand>-<station code>` contains the brand.
PRODUCT_PATTERN = "_([A-Za-z]):([A-Za-z]+):"
PLATFORM_PREFIX = "StopPoint:"
BRAND_PATTERN = r"(?d)^StopPoint:OCE(.*)-[0-9]+\z"

# Product codes by emission mode, and the rail products whose mode is an approximation.
ROAD_PREFIX = "R"
RAIL_PREFIX = "F"
HIGH_SPEED_CODES = ["OUI", "OGO", "LYR"]
INTERCITY_CODES = ["IC", "ICN", "ICE"]
APPROXIMATED_CODES = ["ICE", "TT", "TRN", "NAV"]
COACH_MODE = "autocar"
UNKNOWN_LABEL = "inconnu"

_CALL_FIELDS = ["stop_sequence", "stop_id", "arrival_time", "departure_time"]


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate by `trip_id`, keeping the row that sorts first."""
    return first_per_key(trips.select(*TRIP_COLUMNS), ["trip_id"])


def with_paths(
    trips: DataFrame, stop_times: DataFrame, known_stops: DataFrame | MeasuredFrame
) -> DataFrame:
    """Add the `geom` path through each trip's known stops, dropping trips that have none.

    Expects the output of `deduplicate_trips`. The path length and the trip's `brand` are computed
    in the same pass over the stop times.
    """
    calls = stop_times.groupBy("trip_id", "stop_sequence").agg(
        F.min(_platform_stop_id()).alias("platform"), F.min("stop_id").alias("stop_id")
    )
    points_sql = "collect_list(struct(stop_sequence, point)) FILTER (WHERE direction IS NOT NULL)"
    paths = (
        enrich(calls, known_stops, "stop_id", "left")
        .withColumn("point", point("stop_lon", "stop_lat"))
        .withColumn("next", F.expr("lead(direction) IGNORE NULLS").over(trip_window()))
        .withColumn("metres", geodesic_m("direction", "next"))
        .groupBy("trip_id")
        .agg(
            F.expr("int(count(direction)) AS nb_points"),
            F.expr(f"sort_array({points_sql}).point AS geom"),
            F.expr("coalesce(sum(metres), 0) / 1000 AS full_trip_km"),
            _brand_agg(F.col("platform")),
        )
    )
    return trips.join(paths.filter("nb_points > 0"), "trip_id")


def build_itineraries_with_brand(
    stop_times: DataFrame, known_stops: DataFrame | MeasuredFrame, *fields: ColumnOrName
) -> DataFrame:
    """Build itineraries like `build_itineraries`, extracting each trip's `brand` in the same pass.

    Stop times are deduplicated in a single shuffle before they are joined to their stops and their
    times are parsed.
    """
    time_fields = (
        "isnull(arrival_time), arrival_time, isnull(departure_time), departure_time"
    )
    call_set = F.expr(
        f"sort_array(collect_set(struct(stop_sequence, stop_id, {time_fields}))) AS listed"
    )
    platform_sql = (
        f"get(filter(listed.stop_id, id -> startswith(id, '{PLATFORM_PREFIX}')), 0)"
    )
    calls = (
        stop_times.groupBy("trip_id")
        .agg(call_set)
        .withColumn("brand", extract_or_null(F.expr(platform_sql), BRAND_PATTERN))
        .selectExpr("*", "posexplode(listed) AS (place, call)")
        .filter("NOT get(listed, place - 1).stop_sequence <=> call.stop_sequence")
        .select("trip_id", "brand", *(f"call.{name}" for name in _CALL_FIELDS))
    )
    sorted_calls = F.sort_array(F.collect_list(F.struct("stop_sequence", *fields)))
    return (
        with_time_seconds(enrich(calls, known_stops, "stop_id"))
        .groupBy("trip_id", "brand")
        .agg(sorted_calls.alias("calls"))
        .select("trip_id", "calls", "brand")
    )


def with_product(trips: DataFrame) -> DataFrame:
    """Extract `prefix` and `code` from the trip id and derive `train_mode` from them."""
    return trips.withColumns(
        {
            "prefix": extract_or_null("trip_id", PRODUCT_PATTERN, 1),
            "code": extract_or_null("trip_id", PRODUCT_PATTERN, 2),
        }
    ).withColumn("train_mode", _train_mode())


def build_product_modes(trips: DataFrame) -> DataFrame:
    """Build the mode lookup table, with one row per product. `trips` needs a `brand` column."""
    is_approx = (F.col("prefix") == RAIL_PREFIX) & F.col("code").isin(
        APPROXIMATED_CODES
    )
    return (
        with_product(trips.select("trip_id", "brand"))
        .groupBy("prefix", "code")
        .agg(F.max("brand").alias("full_name"), F.count("code").alias("nb_trips"))
        .filter(F.col("nb_trips") > 0)
        .withColumns(
            {
                "train_mode": _train_mode(),
                "mode_label": F.coalesce(
                    "full_name", F.concat_ws(":", "prefix", "code")
                ),
                "is_approx": is_approx,
            }
        )
    )


def with_mode_label(trips: DataFrame, modes: DataFrame | MeasuredFrame) -> DataFrame:
    """Add the `mode_label` of the trip's product."""
    modes = checkpoint_and_measure(modes)
    labels = modes.part(modes.frame.select("prefix", "code", "mode_label"))
    return enrich(trips, labels, ["prefix", "code"], "left").fillna(
        {"mode_label": UNKNOWN_LABEL}
    )


def enrich_trips(paths: DataFrame, modes: DataFrame) -> DataFrame:
    """Return trips with the columns used by search: product, mode, label, length and path."""
    return with_mode_label(with_product(paths), modes).select(
        *TRIP_COLUMNS,
        "prefix",
        "code",
        "train_mode",
        "mode_label",
        "full_trip_km",
        "geom",
    )


def aggregate_by_mode(trips: DataFrame, emission_factors: DataFrame) -> DataFrame:
    """Aggregate trips, routes and kilometres by mode, and left join the emission factors."""
    totals = trips.groupBy("train_mode").agg(
        F.count("*").alias("nb_trips"),
        F.count_distinct("route_id").alias("nb_routes"),
        F.sum("full_trip_km").alias("total_km"),
    )
    mode_factors = emission_factors.select(
        F.col("mode").alias("train_mode"), "gco2e_per_km"
    )
    return totals.join(mode_factors, "train_mode", "left")


def _platform_stop_id() -> Column:
    return F.when(F.col("stop_id").startswith(PLATFORM_PREFIX), F.col("stop_id"))


def _brand_agg(platform: Column) -> Column:
    """Return an aggregate expression that extracts a trip's brand from its first platform id."""
    call = F.when(platform.isNotNull(), F.struct("stop_sequence", platform.alias("id")))
    return extract_or_null(F.min(call)["id"], BRAND_PATTERN).alias("brand")


def _train_mode() -> Column:
    return (
        F.when(F.col("prefix") == ROAD_PREFIX, COACH_MODE)
        .when(F.col("code").isin(HIGH_SPEED_CODES), "tgv")
        .when(F.col("code").isin(INTERCITY_CODES), "intercites")
        .otherwise("ter")
    )
