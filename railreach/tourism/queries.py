"""Tourism queries over a directory of raw tables.

Queries that correspond to a warehouse table write it to a scratch warehouse and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railreach.carbon.matrix import compare_busiest
from railreach.operators.frames import run_concurrently
from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import checkpoint_and_measure
from railreach.poi.lineage import PoiLineage
from railreach.sources.raw import RawTables
from railreach.sources.warehouse import Warehouse
from railreach.timetable.lineage import Timetable
from railreach.tourism import (
    access,
    dashboard,
    outings,
    promotion,
    proximity,
    scores,
    sensitivity,
)
from railreach.tourism.lineage import Tourism


def poi_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all station-POI pairs within 50 km, flagged by radius."""
    pairs = Warehouse.scratch(spark).replace(
        "fact_poi_proximite", _build_tourism(spark, data_dir).pairs
    )
    return pairs.select(*proximity.PAIR_COLUMNS)


def station_poi_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count POIs and distinct families within 2, 5, 20 and 50 km of each station."""
    counts = proximity.count_pois_by_radius(_build_tourism(spark, data_dir).pairs)
    return Warehouse.scratch(spark).replace("agg_poi_par_gare", counts)


def station_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count POIs by family within 5, 20 and 50 km of each station."""
    counts = proximity.count_pois_by_family(_build_tourism(spark, data_dir).pairs)
    return Warehouse.scratch(spark).replace("agg_poi_famille_gare", counts)


def approx_department_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct POIs near any station in each department."""
    tourism = _build_tourism(spark, data_dir)
    station_cols = ("gare_key", "departement", "latitude", "longitude")
    stations, pois = run_concurrently(
        spark,
        lambda: tourism.stations.dimension.select(*station_cols),
        lambda: tourism.sights,
    )
    pairs = proximity.pairs_within(stations, pois, proximity.RADII_KM[-1])
    return proximity.estimate_department_reach(pairs)


def tourism_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by POI count and diversity within 5 km, compared with their department."""
    tourism = _build_tourism(spark, data_dir)
    return scores.score_tourism(tourism.stations.dimension, tourism.scored_counts)


def station_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score station attractiveness from tourism, ridership, accessibility and punctuality."""
    return scores.load_scores(
        Warehouse.scratch(spark), _build_tourism(spark, data_dir).scores
    )


def score_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's best, median and worst rank over all 969 weightings of its 4 scores."""
    return sensitivity.compute_rank_sensitivity(_build_tourism(spark, data_dir).scores)


def station_coverage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations for promotion by marginal POI coverage at each radius."""
    tourism = _build_tourism(spark, data_dir)
    return promotion.rank_stations_by_coverage(tourism.pairs, tourism.stations.keyed)


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all dashboard panels: rankings, regional totals, accessibility, carbon and score KPIs."""
    tourism = _build_tourism(spark, data_dir)
    scored = checkpointed(tourism.scores)
    panels = dashboard.build_snapshot(
        scored, compare_busiest(scored), tourism.sights, tourism.stations.punctuality
    )
    return Warehouse.scratch(spark).replace(dashboard.SNAPSHOT_TABLE, panels)


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station to each POI, with no distance limit."""
    return _find_nearest_stations(spark, data_dir).select(
        "poi_id", "stop_id", "stop_name", "distance_m"
    )


def poi_access_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank POIs nationally by distance to the nearest station and compare to the department mean."""
    return access.rank_pois_by_access(
        _find_nearest_stations(spark, data_dir, "departement")
    )


def saturday_day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct Saturday day trips with at least four hours on site, and count the POIs there."""
    raw = RawTables(spark, data_dir)
    timetable = Timetable(raw)
    day_trips, poi_counts = run_concurrently(
        spark,
        lambda: outings.find_day_trips(
            timetable.calls, timetable.trips, timetable.services
        ),
        lambda: checkpoint_and_measure(
            Tourism(raw).scored_counts.select("uic", "nb_poi")
        ),
    )
    return outings.with_destination_poi_count(day_trips, poi_counts)


def _build_tourism(spark: SparkSession, data_dir: str) -> Tourism:
    return Tourism(RawTables(spark, data_dir))


def _find_nearest_stations(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    raw = RawTables(spark, data_dir)
    pois = PoiLineage(raw).current.select(
        "poi_id", "latitude", "longitude", *extra_cols
    )
    return access.with_nearest_station(pois, Timetable(raw).stations)
