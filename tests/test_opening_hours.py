"""Tests for matching departures to opening hours, with hand-computed cases for a synthetic week."""

from datetime import date

from railreach.stations.opening import parse_weekly_openings
from railreach.stations.queries import station_opening_coverage
from railreach.stations.sql import OPENING_COVERAGE
from tests.support import rows

SUNDAYS = date(2026, 7, 5), date(2026, 7, 12)
MONDAY, SUNDAY = 1, 7

# Per station: opening hours, Sunday departures, expected (open, closed, unknown) counts by weekday.
CASES = {
    "both ends count": (
        [("Dimanche", "06:00-20:00")],
        ["05:59:59", "06:00:00", "20:00:00", "20:00:01"],
        {SUNDAY: (2, 2, 0)},
    ),
    "25:00 is Monday": (
        [("lundi", "00:30-02:00")],
        ["25:00:00", "27:00:00"],
        {MONDAY: (1, 1, 0)},
    ),
    "overnight": (
        [(" DIMANCHE", " 22:00-01:00\t")],
        ["21:00:00", "23:00:00", "25:00:00", "25:00:01"],
        {MONDAY: (1, 0, 1), SUNDAY: (1, 1, 0)},
    ),
    "overlapping": (
        [("Dimanche", "06:00-12:00")] * 3 + [("Dimanche", "10:00-14:00")],
        ["11:00:00", "11:00:00", "13:00:00", "15:00:00"],
        {SUNDAY: (3, 1, 0)},
    ),
    "until midnight": (
        [("Dimanche", "20:00-24:00")],
        ["24:00:00"],
        {MONDAY: (1, 0, 0)},
    ),
    "round the clock": (
        [("Samedi", "08:00-08:00")],
        ["08:00:00", "09:00:00"],
        {SUNDAY: (1, 0, 1)},
    ),
    "unusable": (
        [("Dimanche", "fermé"), (None, "00:00-24:00")],
        ["09:00:00"],
        {SUNDAY: (0, 0, 1)},
    ),
}


def test_invalid_opening_hours_are_dropped(spark):
    texts = [
        "24:00-00:00",
        "24:01-02:00",
        "6:00-20:00",
        "06:60-20:00",
        "06:00-12:00 14:00-18:00",
    ]
    hours = [("1", "Mardi", text) for text in [*texts, None]] + [
        ("1", "Férié", "06:00-20:00")
    ]
    df = spark.createDataFrame(hours, "uic string, jour string, horaire_normal string")
    assert rows(parse_weekly_openings(df)) == [("1", 2, 2 * 86_400, 2 * 86_400)]
