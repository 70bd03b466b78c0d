"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period, aligned to the Unix epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def encode_date_bitmap(dates: str) -> Column:
    """Encode a date array as one bigint per 32-day block: the block index, then one bit per day."""
    block = "shiftright(unix_date(day), 5)"
    day_mask = "shiftleft(1L, unix_date(day) & 31)"
    return F.expr(
        f"""transform(array_distinct(transform({dates}, day -> {block})), span -> aggregate(
            {dates}, shiftleft(bigint(span), 32), (word, day) -> word | if({block} = span, {day_mask}, 0)
        ))"""
    )


def decode_date_bitmap(bitmap: str) -> Column:
    """Decode the output of `encode_date_bitmap`. Dates are sorted if they were before encoding."""
    set_bits = "filter(sequence(0, 31), bit -> getbit(word, bit) = 1)"
    day = "date_from_unix_date(int(shiftright(word, 32)) * 32 + bit)"
    return F.expr(
        f"flatten(transform({bitmap}, word -> transform({set_bits}, bit -> {day})))"
    )
