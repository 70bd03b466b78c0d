"""Travel demand metrics derived from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.text import folded
from railreach.operators.frames import with_columns_no_pushdown
from railreach.operators.joins import enrich
from railreach.search.direct import earliest_legs
from railreach.search.index import SearchIndex
from railreach.search.lookup import QUESTION
from railreach.search.places import Places
from railreach.search.requests import STATION_SEARCH, get_distinct_requests

# Every destination with at least this share of searches is reported.
POPULAR_MIN_SHARE = 0.005

# The sketch's error, as a share of all searches, is below 3.5 / this value, which is under a tenth
# of `POPULAR_MIN_SHARE`.
_MAX_TRACKED_DESTINATIONS = 10_000


def find_unserved_station_pairs(
    index: SearchIndex, searches_df: DataFrame
) -> DataFrame:
    """Return normalized station name pairs for which at least one search finds no direct train."""
    places = Places(searches_df, index.timetable)
    direct_trips_df = earliest_legs(index, places, limit=1).select(*QUESTION, "trip_id")
    group_cols = [
        folded(col_name).alias(f"{col_name}_folded")
        for col_name in ("departure", "arrival")
    ]
    return (
        enrich(places.searches, direct_trips_df, QUESTION, "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("nb_requests"),
            F.count_if(F.isnull("trip_id")).alias("nb_unanswered"),
            F.count_if(F.isnull("from_place") | F.isnull("to_place")).alias(
                "nb_unknown_name"
            ),
        )
        .filter(F.col("nb_unanswered") > 0)
    )


def find_popular_destinations(log_df: DataFrame) -> DataFrame:
    """Return the top normalized destinations, counted with a fixed-size frequent-items sketch."""
    # Use a threshold below the guaranteed share to allow for the sketch's error.
    share_threshold = POPULAR_MIN_SHARE * 0.75
    top_k = F.call_function(
        "approx_top_k",
        F.col("destination"),
        F.lit(int(2 / share_threshold)),
        F.lit(_MAX_TRACKED_DESTINATIONS),
    )
    requests_df = get_distinct_requests(log_df, STATION_SEARCH, "arrival")
    return (
        with_columns_no_pushdown(requests_df, destination=folded("arrival"))
        .filter(F.col("destination") != "")
        .agg(top_k.alias("top"), F.count("*").alias("total_requests"))
        .select(
            F.inline("top").alias("destination", "approx_requests"), "total_requests"
        )
        .filter(F.col("approx_requests") >= F.col("total_requests") * share_threshold)
    )
