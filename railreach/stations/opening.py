"""Weekly station opening hours and the departures that fall outside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_WEEK,
)
from railreach.functions.parsing import clock_seconds
from railreach.functions.text import embedded_uic, folded, trim_whitespace
from railreach.operators.frames import with_columns_no_pushdown
from railreach.operators.intervals import on_cycle, with_cover
from railreach.operators.joins import enrich
from railreach.operators.sizing import checkpoint_and_measure

# Weekday names as they appear in the source, starting with Monday.
WEEKDAYS = ["LUNDI", "MARDI", "MERCREDI", "JEUDI", "VENDREDI", "SAMEDI", "DIMANCHE"]

_TIME_PATTERN = "(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]|24:00)"


def parse_weekly_openings(opening_hours: DataFrame) -> DataFrame:
    """Return `uic`, 1-based `weekday`, and `start` and `end` in seconds since Monday 00:00.

    Records without a UIC code, a valid weekday or normal hours in `HH:MM-HH:MM` format are dropped.
    A closing time at or before the opening time rolls over to the next day, so an interval may
    extend past the end of the week.
    """
    weekday = F.array_position(F.lit(WEEKDAYS), folded("jour")).cast("int")
    time_cols = {
        name: clock_seconds(f"concat({substring_fn}(hours, 5), ':00')")
        for name, substring_fn in (("opens", "left"), ("closes", "right"))
    }
    day_offset = f"(weekday - 1) * {SECONDS_PER_DAY}"
    return (
        with_columns_no_pushdown(
            opening_hours, weekday=weekday, hours=trim_whitespace("horaire_normal")
        )
        .filter(
            rf"uic IS NOT NULL AND weekday > 0 AND hours RLIKE r'^{_TIME_PATTERN}-{_TIME_PATTERN}\z'"
        )
        .withColumns(time_cols)
        .selectExpr(
            *("uic", "weekday", f"{day_offset} + opens AS start"),
            f"{day_offset} + closes + if(closes > opens, 0, {SECONDS_PER_DAY}) AS end",
        )
    )


def compute_opening_coverage(
    weekly_departures: DataFrame, openings: DataFrame
) -> DataFrame:
    """Count departures per UIC code and weekday by station status: open, closed or unknown.

    A departure counts as open if it falls in any interval from `parse_weekly_openings`, including
    one that started the previous day. Otherwise it counts as closed if the station has opening
    hours for that weekday, and as unknown if it does not.
    """
    openings = checkpoint_and_measure(openings)
    departures = weekly_departures.withColumn("uic", embedded_uic("station_id")).dropna(
        subset="uic"
    )
    flagged_df = with_cover(
        departures,
        "week_s",
        on_cycle(openings.frame, SECONDS_PER_WEEK),
        ["uic"],
        6 * SECONDS_PER_HOUR,
    )
    daily_counts = flagged_df.groupBy(
        "uic", F.expr(f"int(week_s div {SECONDS_PER_DAY} + 1) AS weekday")
    ).agg(
        F.expr("sum(nb_departures) AS nb_departures"),
        F.expr("sum(if(is_covered, nb_departures, 0)) AS nb_open"),
    )
    days_with_hours = openings.frame.selectExpr(
        "uic", "weekday", "true AS has_hours"
    ).distinct()
    return enrich(
        daily_counts, openings.part(days_with_hours), ["uic", "weekday"], "left"
    ).selectExpr(
        *daily_counts.columns,
        "if(has_hours, nb_departures - nb_open, 0) AS nb_closed",
        "if(has_hours, 0, nb_departures - nb_open) AS nb_unknown",
    )
