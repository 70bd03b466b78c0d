"""Rounding functions that are robust to floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName, as_column

# Values this close to a midpoint are treated as ties, so summation order cannot change the result.
HALF_TOLERANCE = 1e-9


def round_half_even(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round to `decimals` decimal places, with ties to even."""
    scale = 10.0**decimals
    scaled = as_column(value) * scale
    nearest_half = F.rint(scaled * 2) / 2
    is_near_half = F.abs(scaled - nearest_half) <= HALF_TOLERANCE * scale
    return F.rint(F.when(is_near_half, nearest_half).otherwise(scaled)) / scale


def whole(value: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties to even."""
    return round_half_even(value).try_cast("bigint")


def whole_half_up(value: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties toward positive infinity."""
    return F.floor(as_column(value) + (0.5 + HALF_TOLERANCE))
