"""Spelling corrections for searched names that match no station or POI."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.text import folded, is_non_empty
from railreach.operators.edit_join import edit_distance_join
from railreach.operators.frames import run_concurrently, union_all
from railreach.operators.joins import enrich
from railreach.operators.matching import match_patterns
from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import checkpoint_and_measure
from railreach.search.requests import (
    POI_SEARCH,
    STATION_SEARCH,
    to_search_pattern,
    get_distinct_requests,
)

MAX_TYPOS = 2


def suggest_corrections(
    log_df: DataFrame,
    stops_df: DataFrame,
    pois_df: DataFrame,
    max_typos: int = MAX_TYPOS,
) -> DataFrame:
    """Return one row per `kind` and `typed` search term that matches no known name of that kind.

    Candidates are names within an edit distance of `max_typos` after normalizing both sides, so
    accents, case and hyphens are ignored. `suggestion` is the closest candidate, with ties broken
    by name, or null if there is none.
    """
    station_requests_df = get_distinct_requests(
        log_df, STATION_SEARCH, "departure", "arrival"
    )
    poi_requests_df = get_distinct_requests(log_df, POI_SEARCH, "departure", "poi")
    # Count a request once if its departure and arrival are identical.
    station_terms_df = station_requests_df.selectExpr(
        "explode(array_distinct(array(departure, arrival)))"
    )
    inputs_by_kind = {
        "station": (
            station_terms_df.union(poi_requests_df.select("departure")),
            stops_df.select("stop_name"),
        ),
        "poi": (poi_requests_df.select("poi"), pois_df.select("nom_poi")),
    }
    tasks = (
        partial(
            _suggest_corrections_for_kind,
            kind,
            terms_df.toDF("typed"),
            names_df.toDF("known"),
            max_typos,
        )
        for kind, (terms_df, names_df) in inputs_by_kind.items()
    )
    return union_all(run_concurrently(log_df.sparkSession, *tasks))


def _suggest_corrections_for_kind(
    kind: str, uses: DataFrame, names: DataFrame, max_typos: int
) -> DataFrame:
    names = checkpoint_and_measure(names.dropna().distinct())
    term_counts_df = checkpointed(
        uses.filter(is_non_empty("typed"))
        .groupBy("typed")
        .agg(F.count("*").alias("nb_requests"))
        .withColumns({"pattern": to_search_pattern("typed"), "text": folded("typed")})
    )
    matched_df = (
        match_patterns(term_counts_df, names, "known", first=1)
        .select("pattern")
        .distinct()
    )
    unmatched_df = checkpointed(
        enrich(term_counts_df, matched_df, "pattern", "left_anti")
    )
    normalized_names_df = checkpointed(
        names.frame.groupBy(folded("known").alias("name")).agg(
            F.count("*").alias("spellings"), F.min("known").alias("suggestion")
        )
    )
    best_matches_df = (
        enrich(
            edit_distance_join(unmatched_df, normalized_names_df, max_typos),
            normalized_names_df,
            "name",
        )
        .groupBy("text")
        .agg(
            F.sum("spellings").alias("nb_candidates"),
            F.min(F.struct("distance", "suggestion")).alias("best"),
        )
    )
    return enrich(unmatched_df, best_matches_df, "text", "left").selectExpr(
        *(f"'{kind}' AS kind", "typed", "nb_requests"),
        *(
            "coalesce(nb_candidates, 0) AS nb_candidates",
            "best.suggestion",
            "best.distance",
        ),
    )
