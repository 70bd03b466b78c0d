"""Reading and validating the request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName
from railreach.functions.parsing import clock_seconds
from railreach.functions.text import is_non_empty

STATION_SEARCH = "search"
POI_SEARCH = "search_poi"
STATION_NAMES = "stations"
POI_NAMES = "pois"

# The column that holds the destination for each search endpoint.
DESTINATION_COLUMN_BY_ENDPOINT = {STATION_SEARCH: "arrival", POI_SEARCH: "poi"}

MISSING_PARAMETERS = "Missing parameters"
DEFAULT_RADIUS_M = 1000


def get_distinct_requests(log_df: DataFrame, endpoint: str, *columns: str) -> DataFrame:
    """Return an endpoint's deduplicated requests, with `request_id` and the given columns."""
    return (
        log_df.filter(F.col("endpoint") == endpoint)
        .select("request_id", *columns)
        .distinct()
    )


def searches(log_df: DataFrame, endpoint: str = STATION_SEARCH) -> DataFrame:
    """Return an endpoint's distinct searches, with defaults applied and `error` set if incomplete.

    `from_pattern` and `to_pattern` are the name patterns to match. They are null when `error` is
    set, and `start_s` is null when the time cannot be parsed. Either case yields no results.
    """
    destination_col = DESTINATION_COLUMN_BY_ENDPOINT[endpoint]
    is_complete = (
        is_non_empty("departure")
        & is_non_empty(destination_col)
        & F.isnotnull("travel_date")
    )
    start_time_expr = "concat(coalesce(travel_time, '00:00'), ':00')"
    request_cols = [
        "departure",
        destination_col,
        "travel_date",
        "travel_time",
        "radius_m",
    ]
    return get_distinct_requests(log_df, endpoint, *request_cols).withColumns(
        {
            "error": F.when(~is_complete, MISSING_PARAMETERS),
            "from_pattern": F.when(is_complete, to_search_pattern("departure")),
            "to_pattern": F.when(is_complete, to_search_pattern(destination_col)),
            "start_s": clock_seconds(start_time_expr),
            "radius_m": F.coalesce("radius_m", F.lit(DEFAULT_RADIUS_M)),
        }
    )


def get_valid_searches(log_df: DataFrame) -> DataFrame:
    """Return the station-to-station `searches` that have no error."""
    return searches(log_df).filter(F.isnull("error"))


def to_search_pattern(text: ColumnOrName) -> Column:
    """Convert user input to a pattern for `match_patterns`, or null if it is empty."""
    return F.when(is_non_empty(text), F.lower(text))
