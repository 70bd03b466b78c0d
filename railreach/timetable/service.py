"""Join the timetable to its calendar to compute daily station service and weekly route changes.

A trip runs on dozens of dates, so both jobs aggregate by service first and explode the dates last.
This avoids duplicating every call or trip for each date it runs on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railreach.functions.dates import SECONDS_PER_DAY, SECONDS_PER_WEEK, week_start
from railreach.operators.joins import enrich
from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import checkpoint_and_measure
from railreach.timetable.calls import trip_window
from railreach.timetable.trips import COACH_MODE

SERVICE_ADDED = 1

# A service's dates are packed into one bitmask per block of this many days.
_BLOCK_DAYS = 32


def collect_service_dates(calendar: DataFrame) -> DataFrame:
    """Return one row per service that runs at least once, with its sorted, distinct `dates`."""
    return (
        calendar.filter(F.col("exception_type") == SERVICE_ADDED)
        .groupBy("service_id")
        .agg(F.sort_array(F.collect_set("date")).alias("dates"))
    )


def build_day_bitmasks(services: DataFrame) -> DataFrame:
    """Encode each service's dates as `days` bitmasks, offset from the `block` start date.

    The upper half of the bits is unused so that a mask can be shifted by several days. `is_first`
    flags a service's earliest block.
    """
    return (
        services.select("service_id", F.posexplode("dates").alias("number", "date"))
        .withColumn("bit", F.pmod(F.unix_date("date"), F.lit(_BLOCK_DAYS)))
        .groupBy("service_id", F.date_sub("date", "bit").alias("block"))
        .agg(
            F.expr("bit_or(shiftleft(1L, bit)) AS days"),
            F.expr("min(number) = 0 AS is_first"),
        )
    )


def get_departures(calls: DataFrame, trips: DataFrame) -> DataFrame:
    """Return non-final calls that have a departure time, with service, mode and `destination`."""
    full_window = trip_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_cols = {"last_call": "stop_sequence", "destination": "station_id"}
    return (
        calls.withColumns(
            {name: F.last(src).over(full_window) for name, src in last_cols.items()}
        )
        .filter("stop_sequence < last_call AND departure_s IS NOT NULL")
        .join(trips, "trip_id")
        .select(
            "trip_id",
            "service_id",
            "train_mode",
            "station_id",
            "departure_s",
            "destination",
        )
    )


def count_weekly_departures(departures: DataFrame, services: DataFrame) -> DataFrame:
    """Count departures across all dates by station and `week_s` (seconds since Monday 00:00).

    Expects the output of `get_departures`. Times past 24:00:00 roll over to the next day, and
    Sunday wraps to Monday. The result has at most one row per station and second of the week.
    """
    weekday_runs = (
        services.select("service_id", F.explode("dates").alias("date"))
        .groupBy(
            "service_id", (F.weekday("date") * SECONDS_PER_DAY).alias("midnight_s")
        )
        .agg(F.count("*").alias("runs"))
    )
    week_s = F.expr(f"(midnight_s + departure_s) % {SECONDS_PER_WEEK} AS week_s")
    return (
        enrich(departures, weekday_runs, "service_id")
        .groupBy("station_id", week_s)
        .agg(F.sum("runs").alias("nb_departures"))
    )


def summarize_daily_service(
    calls: DataFrame, trips: DataFrame, services: DataFrame
) -> DataFrame:
    """Compute departure counts, first and last times and longest gap by station and service date."""
    services = checkpoint_and_measure(services)
    is_coach = (F.col("train_mode") == COACH_MODE).alias("is_coach")
    departures = checkpointed(
        get_departures(calls, trips).select(
            "station_id", "service_id", "departure_s", is_coach
        )
    )
    service_counts = departures.groupBy("station_id", "service_id").agg(
        F.count("*").alias("nb_departures"), F.count_if("is_coach").alias("nb_coach")
    )
    daily_counts = (
        enrich(service_counts, services, "service_id")
        .withColumn("service_date", F.explode("dates"))
        .groupBy("station_id", "service_date")
        .agg(
            F.sum("nb_departures").alias("nb_departures"),
            F.sum("nb_coach").alias("nb_coach"),
        )
    )
    times = F.col("times")
    gaps = F.zip_with(
        times, F.slice(times, 2, F.size(times)), lambda start, end: end - start
    )
    time_stats = _collect_departure_times(departures, services.frame).select(
        "station_id",
        "service_date",
        F.array_min(times).alias("first_s"),
        F.array_max(times).alias("last_s"),
        F.array_max(gaps).alias("longest_gap_s"),
    )
    return daily_counts.join(time_stats, ["station_id", "service_date"])


def _collect_departure_times(departures: DataFrame, services: DataFrame) -> DataFrame:
    """Collect the sorted, distinct departure `times` for each station and date.

    Array size is bounded: even the busiest station has at most one element per second.
    """
    active_times = F.filter(
        "seconds", lambda entry: F.bit_get(entry["days"], "bit") == 1
    )
    return (
        enrich(departures, build_day_bitmasks(services), "service_id")
        .groupBy("station_id", "block", "departure_s")
        .agg(F.bit_or("days").alias("days"))
        .groupBy("station_id", "block")
        .agg(
            F.sort_array(F.collect_list(F.struct("departure_s", "days"))).alias(
                "seconds"
            )
        )
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1))))
        .select(
            "station_id",
            F.date_add("block", "bit").alias("service_date"),
            active_times["departure_s"].alias("times"),
        )
    )


def count_weekly_changes(trips: DataFrame, services: DataFrame) -> DataFrame:
    """Count active trips and week-over-week additions and removals by route and week."""
    service_weeks = services.select(
        "service_id", F.array_distinct(F.transform("dates", week_start)).alias("weeks")
    )
    trip_counts = (
        trips.dropna(subset="route_id").groupBy("route_id", "service_id").count()
    )
    next_weeks = F.transform("weeks", lambda week: F.date_add(week, 7))
    is_active = F.array_contains("weeks", F.col("week_start"))
    was_active = F.array_contains("weeks", F.date_sub("week_start", 7))
    flags = {
        "nb_trips": is_active,
        "nb_added": is_active & ~was_active,
        "nb_removed": was_active & ~is_active,
    }
    changes = checkpointed(
        enrich(trip_counts, service_weeks, "service_id")
        .withColumn("week_start", F.explode(F.array_union("weeks", next_weeks)))
        .groupBy("route_id", "week_start")
        .agg(
            *(
                F.sum(flag.cast("int") * F.col("count")).alias(name)
                for name, flag in flags.items()
            )
        )
    )
    last_active_week = (
        changes.filter(F.col("nb_trips") > 0).agg(F.max("week_start")).scalar()
    )
    return changes.filter(F.col("week_start") <= last_active_week)
