"""Tests for column expressions against hand-computed values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from railreach.functions import dates, geo, parsing, rounding, text
from tests.support import rows, session_settings

# These configs expose casts that depend on the session time zone or ANSI mode.
SESSION_CONFIGS = {
    "usual": {},
    "unusual": {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
    },
}

PARSER_CASES = {
    parsing.integer: {
        " +12\t": 12,
        "-7": -7,
        "2147483648": None,
        "1.0": None,
        "x": None,
        "-": None,
        "1\f": None,
        "": None,
    },
    parsing.number: {
        " 1.5e2\n": 150.0,
        "-.5": -0.5,
        "5.": 5.0,
        "48,85": None,
        "1 200": None,
        "NaN": None,
        "1e999": None,
        "1d": None,
    },
    parsing.count: {
        "120.0": 120,
        "-2.9": -2,
        "9007199254740993": 9007199254740993,
        "1e30": None,
        "9223372036854775808": None,
        "<5": None,
    },
    parsing.whole_number: {
        "028000": 28000,
        "28000.0": 28000,
        "2.8e4": 28000,
        "2.5": None,
    },
    parsing.clock_seconds: {
        "25:30:00": 91800,
        " 8:05:00": 29100,
        "00:00:09\r\n": 9,
        "12:75:00": None,
        "8:05": None,
        "100:00:00": None,
    },
    parsing.compact_date: {
        "20260714": date(2026, 7, 14),
        "20260631": None,
        "2026-07-14": None,
        "00000101": None,
    },
    parsing.month: {
        "2024-03": datetime(2024, 3, 1),
        "2024-03-15": datetime(2024, 3, 15),
        "2024-3": None,
        "2023-02-29": None,
        "2024": None,
    },
    parsing.instant: {
        "2026-01-02": datetime(2026, 1, 2),
        "2026-01-03T04:05": datetime(2026, 1, 3, 4, 5),
        "2026-01-03T04:05Z": datetime(2026, 1, 3, 4, 5),
        "2026-01-03T04:05:06,25": datetime(2026, 1, 3, 4, 5, 6, 250_000),
        "2026-01-03T04:05:06+02:00": datetime(2026, 1, 3, 2, 5, 6),
        "20260102": datetime(2026, 1, 2),
        "20260102T030405Z": datetime(2026, 1, 2, 3, 4, 5),
        "20260102T0304+0100": datetime(2026, 1, 2, 2, 4),
        "2026-01-02T03Z": datetime(2026, 1, 2, 3),
        "2026-01-02T03-0130": datetime(2026, 1, 2, 4, 30),
        "20260230": None,
        "2026-01-03T25:00:00Z": None,
        "inconnue": None,
    },
    text.uic_code: {
        "123": "00000123",
        " 123456789 ": "123456789",
        "871.0": "00000871",
        " ": None,
    },
    text.embedded_uic: {"StopArea:OCE871234567": "87123456", "Stop:1234567": None},
    text.folded: {
        " Côte-d'Or\t": "COTE D OR",
        "cœur  de\nville": "CŒUR DE VILLE",
        "été": "ETE",
        "-": "",
    },
}


def evaluate_expression(spark, expression, values, dtype="string"):
    df = spark.createDataFrame(enumerate(values), f"position int, value {dtype}")
    return [result for _, result in rows(df.select("position", expression("value")))]


@pytest.mark.parametrize("session", SESSION_CONFIGS)
@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parsers_accept_only_valid_formats(spark, reader, session):
    cases = PARSER_CASES[reader] | {None: None}
    with session_settings(spark, SESSION_CONFIGS[session]):
        assert dict(zip(cases, evaluate_expression(spark, reader, cases))) == cases


def test_decimal_comma_is_parsed_when_enabled(spark):
    parsed = evaluate_expression(
        spark, lambda value: parsing.number(value, decimal_comma=True), ["4,8", "1,2,"]
    )
    assert parsed == [4.8, None]


def test_doubles_are_formatted_without_exponent_or_padding(spark):
    values = [20.0, 48.85, 1e-5, -0.0, 8.7e7, None]
    formatted = evaluate_expression(spark, parsing.plain_decimal, values, "double")
    assert formatted == ["20", "48.85", "0.00001", "0", "87000000", None]


def test_date_arithmetic_ignores_session_time_zone(spark):
    def extract_date_parts(value):
        timestamp = parsing.instant(value)
        day = dates.utc_date(timestamp)
        return F.struct(
            day,
            dates.week_start(day),
            dates.period_start(timestamp, dates.SECONDS_PER_HOUR),
        )

    with session_settings(spark, SESSION_CONFIGS["unusual"]):
        actual = evaluate_expression(
            spark, extract_date_parts, ["2026-06-07T23:59:59Z"]
        )
    assert actual == [(date(2026, 6, 7), date(2026, 6, 1), datetime(2026, 6, 7, 23))]


def test_rounding_treats_near_halves_as_ties(spark):
    values = [2.675, 2.665, 2.6650001, -0.125, None]
    rounded = evaluate_expression(
        spark, lambda value: rounding.round_half_even(value, 2), values, "double"
    )
    assert rounded == [2.68, 2.66, 2.67, -0.12, None]
    halves = [2.5, 3.5 - 1e-12, 2.4999]
    assert evaluate_expression(spark, rounding.whole, halves, "double") == [2, 4, 2]
    assert evaluate_expression(spark, rounding.whole_half_up, halves, "double") == [
        3,
        4,
        2,
    ]


def test_line_lengths(spark):
    north = (2.3744, 48.8443)
    south = (4.8594, 45.7606)
    lines = [
        [north, south],
        [north, north, south, north],
        [north],
        [(0.0, 0.0), (0.0, 90.0)],
    ]
    dtype = "array<struct<lon: double, lat: double>>"
    # The last line is a quarter of a meridian.
    lengths = evaluate_expression(spark, geo.line_length_km, lines, dtype)
    assert lengths == pytest.approx([390.912, 781.824, 0, 10_001.966], rel=1e-5)
    assert evaluate_expression(spark, geo.end_to_end_km, lines[:3], dtype) == [
        lengths[0],
        0,
        0,
    ]
