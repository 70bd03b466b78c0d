"""Find day trips and the POIs reachable by direct train."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR
from railreach.functions.text import embedded_uic
from railreach.operators.joins import enrich
from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import MeasuredFrame, spread
from railreach.timetable.calls import build_itineraries
from railreach.timetable.rides import is_timed, rides
from railreach.tourism.proximity import count_distinct_families

WALKING_RADIUS_KM = 2
MAX_RIDE_S = 2 * SECONDS_PER_HOUR

EARLIEST_START_S = 6 * SECONDS_PER_HOUR
MIN_STAY_S = 4 * SECONDS_PER_HOUR
SATURDAY = 5


def count_reachable_pois(
    links: DataFrame, pairs: DataFrame, max_ride_s: int = MAX_RIDE_S
) -> DataFrame:
    """Count each origin's direct destinations within `max_ride_s` and their distinct nearby POIs.

    POIs that `pairs` maps to the same set of stations are reachable from the same origins. They are
    pre-aggregated into one neighbourhood, so the join to origins does not grow with the POI count.
    """
    short_links = links.filter(F.col("fastest_s") <= max_ride_s).select(
        "from_station", embedded_uic("to_station").alias("uic")
    )
    neighbourhoods = (
        pairs.groupBy("poi_id", "familles")
        .agg(F.sort_array(F.collect_list("uic")).alias("stations"))
        .groupBy("stations")
        .agg(
            F.min("poi_id").alias("neighbourhood"),
            F.count("*").alias("nb_poi"),
            F.bit_or("familles").alias("familles"),
        )
        .select(
            "neighbourhood", "nb_poi", "familles", F.explode("stations").alias("uic")
        )
    )
    poi_counts = (
        enrich(spread(neighbourhoods, "neighbourhood"), short_links, "uic")
        .drop("uic")
        .distinct()
        .groupBy("from_station")
        .agg(
            F.sum("nb_poi").alias("nb_poi"),
            count_distinct_families("familles").alias("nb_familles"),
        )
    )
    dest_counts = short_links.groupBy("from_station").agg(
        F.count("*").alias("nb_destinations")
    )
    return dest_counts.join(poi_counts, "from_station", "left").fillna(0)


def find_day_trips(
    calls: DataFrame, trips: DataFrame, services: DataFrame, weekday: int = SATURDAY
) -> DataFrame:
    """Find direct round trips with a stay of at least `MIN_STAY_S` on each `weekday` (Monday = 0)."""
    dates = F.filter("dates", lambda day: F.weekday(day) == weekday)
    service_dates = services.select("service_id", dates.alias("dates")).filter(
        F.size("dates") > 0
    )
    itineraries = build_itineraries(
        calls, "station_id", "arrival_s", "departure_s"
    ).join(
        enrich(trips.select("trip_id", "service_id"), service_dates, "service_id"),
        "trip_id",
    )
    departure = F.col("start.departure_s")
    arrival = F.col("end.arrival_s")
    legs = checkpointed(
        rides(itineraries.select("calls", "dates"))
        .filter(is_timed())
        .select(
            F.explode("dates").alias("service_date"),
            F.col("start.station_id").alias("origin"),
            F.col("end.station_id").alias("destination"),
            F.when(departure >= EARLIEST_START_S, arrival).alias("arrive_s"),
            F.when(arrival <= SECONDS_PER_DAY, departure).alias("leave_s"),
        )
        .groupBy("service_date", "origin", "destination")
        .agg(F.min("arrive_s").alias("arrive_s"), F.max("leave_s").alias("leave_s"))
    )
    return_legs = legs.drop("arrive_s").toDF(
        "service_date", "destination", "origin", "leave_s"
    )
    return (
        legs.drop("leave_s")
        .join(return_legs, ["service_date", "origin", "destination"])
        .withColumn("stay_s", F.col("leave_s") - F.col("arrive_s"))
        .filter(F.col("stay_s") >= MIN_STAY_S)
    )


def with_destination_poi_count(
    day_trips: DataFrame, counts: DataFrame | MeasuredFrame
) -> DataFrame:
    """Add `nb_poi` from `counts` by joining on the destination's UIC code, defaulting to 0."""
    joined = enrich(
        day_trips.withColumn("uic", embedded_uic("destination")), counts, "uic", "left"
    )
    return joined.select(
        *day_trips.columns, F.coalesce("nb_poi", F.lit(0)).alias("nb_poi")
    )
