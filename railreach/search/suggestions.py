"""Autocomplete suggestions for station and POI names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.operators.joins import enrich
from railreach.operators.matching import match_patterns
from railreach.operators.ranking import top_per_group
from railreach.search.requests import to_search_pattern, get_distinct_requests

MIN_FRAGMENT_LENGTH = 2
MAX_SUGGESTIONS = 10


def suggest(
    log_df: DataFrame,
    endpoint: str,
    names_df: DataFrame,
    name_col: str,
    limit: int = MAX_SUGGESTIONS,
) -> DataFrame:
    """Return the first `limit` distinct `name_col` values matching each endpoint request's `q`."""
    patterns_df = (
        get_distinct_requests(log_df, endpoint, "q")
        .filter(F.length("q") >= MIN_FRAGMENT_LENGTH)
        .select("request_id", to_search_pattern("q").alias("pattern"))
    )
    matches_df = match_patterns(
        patterns_df, names_df.select(name_col).distinct(), name_col, first=limit
    )
    top_matches_df = top_per_group(matches_df, ["pattern"], [name_col], limit)
    return enrich(patterns_df, top_matches_df, "pattern").select(
        "request_id", "position", name_col
    )
