"""Parsers for numbers, times and dates in raw strings.

Every parser returns null for malformed input instead of failing the job. Spark's casts are too
lenient (they accept `NaN`, `1d`, `2026-7`), so each parser validates the format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railreach.functions.dates import utc_midnight

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_INTEGER_PATTERN = rf"^{_WHITESPACE_PATTERN}[+-]?[0-9]++{_WHITESPACE_PATTERN}\z"
_NUMBER_PATTERN = rf"^{_WHITESPACE_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_WHITESPACE_PATTERN}\z"
_CLOCK_TIME_PATTERN = (
    rf"^{_WHITESPACE_PATTERN}[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]{_WHITESPACE_PATTERN}\z"
)
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_COMPACT_DATE_PATTERN = rf"^{_YEAR_PATTERN}[0-9]{{4}}\z"
_MONTH_PATTERN = rf"^{_YEAR_PATTERN}-[0-9]{{2}}(?:-[0-9]{{2}})?\z"
_UTC_OFFSET_PATTERN = "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_TIME_PATTERN = "[T ][0-9]{2}(?::?[0-9]{2}(?::?[0-9]{2}(?:[.,][0-9]+)?)?)?"
_TIMESTAMP_PATTERN = rf"^{_YEAR_PATTERN}(?:-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{4}})(?:{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)?\z"

# (pattern, replacement) pairs that fill in the optional parts of an ISO 8601 timestamp, in order:
# date separators, time separators, time, minutes, seconds and time zone.
_TIMESTAMP_NORMALIZATIONS = (
    (r"^([0-9]{4})([0-9]{2})", "$1-$2-"),
    (r"^.{13}(?=[0-9])", "$0:"),
    (r"^.{13}:..(?=[0-9])", "$0:"),
    (r"^.{10}\z", "$0T00"),
    (r"^.{13}(?!:)", "$0:00"),
    (r"^.{16}(?!:)", "$0:00"),
    (r"^.{19}[.0-9]*\z", "$0Z"),
)

# Enough decimal places to represent the smallest double.
_FULL_PRECISION_FORMAT = "%.340f"


def integer(text: str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    # Fast path: most values are a single digit and can skip the regex.
    is_valid_format = f"octet_length({text}) = 1 OR {text} RLIKE r'{_INTEGER_PATTERN}'"
    return F.expr(f"CASE WHEN {is_valid_format} THEN try_cast({text} AS int) END")


def number(text: str, *, decimal_comma: bool = False) -> Column:
    """Parse a decimal with an optional sign and exponent as a finite double."""
    text = f"replace({text}, ',', '.')" if decimal_comma else text
    value = f"try_cast({text} AS double)"
    return _when_matches(
        text, _NUMBER_PATTERN, f"if(abs({value}) < double('inf'), {value}, NULL)"
    )


def count(text: str, default: int | None = None) -> Column:
    """Parse a number as a bigint, truncating toward zero. Return `default` if null or invalid."""
    # Cast integers directly, since going through a double would lose precision above 2^53.
    value = F.expr(
        f"""CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS bigint)
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast(try_cast({text} AS double) AS bigint) END"""
    )
    return value if default is None else F.coalesce(value, F.lit(default))


def whole_number(text: str) -> Column:
    """Parse an integer-valued number in any notation, such as `028000`, `28000.0` or `2.8e4`."""
    return F.when(number(text) % 1 == 0, count(text))


def clock_seconds(text: str) -> Column:
    """Parse `H:MM:SS` or `HH:MM:SS` as seconds into the service day. Hours may exceed 24."""
    digits = f"try_cast(replace({text}, ':') AS int)"
    seconds = (
        f"{digits} div 10000 * 3600 + {digits} div 100 % 100 * 60 + {digits} % 100"
    )
    return _when_matches(text, _CLOCK_TIME_PATTERN, f"int({seconds})")


def compact_date(text: str) -> Column:
    """Parse a valid date in strict `YYYYMMDD` format."""
    iso_date = (
        f"concat_ws('-', left({text}, 4), substr({text}, 5, 2), right({text}, 2))"
    )
    return _when_matches(text, _COMPACT_DATE_PATTERN, f"try_cast({iso_date} AS date)")


def month(text: str) -> Column:
    """Parse a valid `YYYY-MM-DD`, or `YYYY-MM` (first of the month), as midnight UTC."""
    return utc_midnight(
        _when_matches(text, _MONTH_PATTERN, f"try_cast({text} AS date)")
    )


def instant(text: str) -> Column:
    """Parse a valid ISO 8601 date or datetime as a timestamp, assuming UTC if it has no offset."""
    normalized = f"replace({text}, ',', '.')"
    for pattern, replacement in _TIMESTAMP_NORMALIZATIONS:
        normalized = f"regexp_replace({normalized}, r'{pattern}', '{replacement}')"
    return _when_matches(
        text, _TIMESTAMP_PATTERN, f"try_cast({normalized} AS timestamp_ltz)"
    )


def plain_decimal(value: str) -> Column:
    """Format a double as its shortest string without an exponent: `2`, `48.85`, `0.00001`."""
    formatted = rf"regexp_replace(format_string('{_FULL_PRECISION_FORMAT}', {value} + 0d), r'\.?0++\z', '')"
    return F.expr(
        f"CASE WHEN {value} IS NOT NULL AND NOT isnan({value}) THEN {formatted} END"
    )


def _when_matches(text: str, pattern: str, value: str) -> Column:
    return F.expr(f"CASE WHEN {text} RLIKE r'{pattern}' THEN {value} END")
