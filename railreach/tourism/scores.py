"""Station attractiveness: percentiles of six measures, weighted into four scores and a total."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from railreach.functions.rounding import round_half_even
from railreach.operators.ranking import with_percentiles
from railreach.operators.scratch import checkpointed
from railreach.sources.warehouse import Warehouse
from railreach.stations.facts import with_peak_ridership
from railreach.stations.regions import with_region

log = logging.getLogger(__name__)

SCORES_TABLE = "fact_score_gare"
SCORING_RADIUS_KM = 5
HIGH_SCORE_THRESHOLD = 70

# The weight of each measure's percentile in a score, and of each score in the total.
MEASURE_WEIGHTS = {
    "score_tourisme": {"nb_poi_relatif": 0.3, "nb_familles": 0.7},
    "score_frequentation": {"voyageurs": 1.0},
    "score_accessibilite": {"total_pmr_cumul": 0.5, "places_velo": 0.5},
    "score_regularite": {"taux_regularite": 1.0},
}
SCORE_WEIGHTS = {
    "score_tourisme": 0.40,
    "score_frequentation": 0.20,
    "score_accessibilite": 0.25,
    "score_regularite": 0.15,
}

_MEASURE_COLUMNS = (
    "gare_key uic nom_gare departement region_admin latitude longitude nb_poi nb_poi_relatif "
    "moy_poi_dept nb_familles voyageurs total_pmr_cumul places_velo taux_regularite"
).split()


def score_tourism(stations: DataFrame, poi_counts: DataFrame) -> DataFrame:
    """Compute each station's unrounded tourism score from nearby POI count and diversity."""
    measures = _with_poi_counts(
        stations.select("uic", "departement"), poi_counts
    ).select(
        "uic", "departement", "nb_poi", "nb_familles", "moy_poi_dept", "nb_poi_relatif"
    )
    return _with_scores(measures, {"score_tourisme": MEASURE_WEIGHTS["score_tourisme"]})


def with_service_measures(
    stations: DataFrame, ridership: DataFrame, regional_means: DataFrame
) -> DataFrame:
    """Add each station's region, peak annual ridership and regional punctuality rate.

    A missing punctuality rate is imputed with the mean of the available regional rates.
    """
    # One row per listed region at most, so it is safe to broadcast.
    rates = regional_means.selectExpr("region AS region_admin", "taux_moyen")
    mean_rate = rates.agg(F.avg("taux_moyen")).scalar()
    return (
        with_peak_ridership(with_region(stations), ridership)
        .fillna({"voyageurs": 0})
        .join(F.broadcast(rates), "region_admin", "left")
        .withColumn("taux_regularite", F.coalesce("taux_moyen", mean_rate))
    )


def score_stations(
    measures: DataFrame,
    poi_counts: DataFrame,
    weights: Mapping[str, float] = SCORE_WEIGHTS,
) -> DataFrame:
    """Return each station's measures, four scores and total. The total uses unrounded scores.

    `measures` is the station dimension with its assistance totals and service measures.
    """
    scored = _with_scores(
        _with_poi_counts(measures, poi_counts).select(_MEASURE_COLUMNS), MEASURE_WEIGHTS
    )
    total = sum(F.col(score) * weight for score, weight in weights.items())
    return scored.withColumn("score_global", total).withColumns(
        {
            score: round_half_even(score, 1)
            for score in [*MEASURE_WEIGHTS, "score_global"]
        }
    )


def load_scores(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    """Overwrite the score table and log the number of high-scoring stations."""
    observation = Observation()
    is_high = F.col("score_global") > HIGH_SCORE_THRESHOLD
    table = warehouse.replace(
        SCORES_TABLE, scores.observe(observation, F.count_if(is_high).alias("high"))
    )
    log.info(
        "%s: %d stations score above %d",
        SCORES_TABLE,
        observation.get["high"],
        HIGH_SCORE_THRESHOLD,
    )
    return table


def _with_poi_counts(stations: DataFrame, poi_counts: DataFrame) -> DataFrame:
    """Add counts within the scoring radius and the POI count relative to the department mean.

    The department mean excludes stations with no POIs. If a department has only such stations, it
    falls back to the national mean, computed with each station's count floored at 1.
    """
    nearby_counts = poi_counts.filter(F.col("rayon_km") == SCORING_RADIUS_KM)
    station_counts = checkpointed(
        stations.join(
            nearby_counts.select("uic", "nb_poi", "nb_familles"), "uic", "left"
        ).fillna({"nb_poi": 0, "nb_familles": 0})
    )
    num_pois = F.col("nb_poi")
    dept_means = (
        station_counts.filter(num_pois > 0)
        .groupBy("departement")
        .agg(F.avg(num_pois).alias("moy_poi_dept"))
    )
    national_mean = station_counts.agg(F.avg(F.greatest(num_pois, F.lit(1)))).scalar()
    return (
        station_counts.join(dept_means, "departement", "left")
        .withColumn("moy_poi_dept", F.coalesce("moy_poi_dept", national_mean))
        .withColumn("nb_poi_relatif", num_pois / F.col("moy_poi_dept"))
    )


def _with_scores(
    measures: DataFrame, measure_weights: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    percentiles = {
        f"{name}_percentile": name
        for weights in measure_weights.values()
        for name in weights
    }
    score_exprs = {
        score: sum(
            F.col(f"{name}_percentile") * weight for name, weight in weights.items()
        )
        for score, weights in measure_weights.items()
    }
    return (
        with_percentiles(measures, **percentiles)
        .withColumns(score_exprs)
        .drop(*percentiles)
    )
