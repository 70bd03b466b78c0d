"""Full refresh of the star schema, from the raw tables to station scores and carbon comparisons."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from railreach.carbon.matrix import compare_busiest
from railreach.operators.frames import run_concurrently
from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import spread
from railreach.poi import categories
from railreach.poi import loads as poi_loads
from railreach.poi.lineage import PoiLineage
from railreach.poi.silver import build_region_dimension
from railreach.sources.raw import RawTables
from railreach.sources.warehouse import Warehouse
from railreach.stations import dimensions, facts, punctuality
from railreach.stations.lineage import LINE_SOURCES, StationLineage
from railreach.stations.lines import merge_lines
from railreach.stations.loads import load_sources
from railreach.timetable import wide
from railreach.tourism import dashboard, proximity, scores

GOLD_TABLES = (
    "dim_gare dim_categorie_poi dim_region dim_temps dim_ligne fact_poi_proximite "
    "fact_frequentation fact_regularite fact_accessibilite agg_poi_par_gare agg_poi_famille_gare "
    "fact_score_gare fact_trajet_carbone"
).split()


def refresh_warehouse(raw_folder: str, warehouse: Warehouse) -> DataFrame:
    """Rebuild the silver and gold tables, and return the row count of each gold table.

    Tables within a stage are built concurrently. A failed stage stops all downstream stages, and
    tables already published by this run are not rebuilt.
    """
    line_tables = _build_silver_tables(
        RawTables(warehouse.spark, raw_folder), warehouse
    )
    _build_dimensions(warehouse, line_tables)
    _build_indicators(warehouse)
    _build_scores(warehouse)
    return warehouse.row_counts(GOLD_TABLES)


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Rebuild the dashboard snapshot from the published tables."""
    read = warehouse.read
    return warehouse.build(
        dashboard.SNAPSHOT_TABLE,
        lambda: dashboard.build_snapshot(
            read(scores.SCORES_TABLE),
            read("fact_trajet_carbone"),
            proximity.sights(read(poi_loads.SILVER)),
            read("fact_regularite"),
        ),
    )


def _build_silver_tables(raw: RawTables, warehouse: Warehouse) -> list[DataFrame]:
    """Publish the silver tables, and return the rail line tables that loaded successfully."""
    sources, *_ = run_concurrently(
        warehouse.spark,
        partial(load_sources, warehouse, StationLineage(raw)),
        partial(
            warehouse.build,
            "silver_boxed_stops",
            lambda: wide.stops(raw.read("gtfs_stops")),
        ),
        lambda: poi_loads.load_catalogue(warehouse, PoiLineage(raw).bronze),
    )
    return [table for name, table in sources.items() if name in LINE_SOURCES]


def _build_dimensions(warehouse: Warehouse, line_tables: list[DataFrame]) -> None:
    read = warehouse.read
    _build_concurrently(
        warehouse,
        dim_gare=lambda: dimensions.build_station_dimension(
            dimensions.with_station_keys(read("silver_gares_voyageurs")),
            read("silver_liste_gare"),
            read("silver_boxed_stops"),
            read("silver_stationnement_velo"),
        ),
        dim_categorie_poi=lambda: categories.build_category_dimension(
            read(poi_loads.CATEGORIES)
        ),
        dim_region=lambda: build_region_dimension(read(poi_loads.SILVER)),
        dim_temps=lambda: dimensions.build_time_dimension(
            read("silver_pmr_mensuel"), _read_punctuality_reports(warehouse)
        ),
        dim_ligne=lambda: merge_lines(warehouse.spark, line_tables),
    )


def _build_indicators(warehouse: Warehouse) -> None:
    read = warehouse.read
    stations = read("dim_gare")
    sights = proximity.sights(read(poi_loads.SILVER))
    pairs = warehouse.build(
        "fact_poi_proximite",
        lambda: proximity.build_proximity_pairs(stations, spread(sights, "poi_id")),
    )
    ridership = read("silver_frequentation_gares")
    assistance = read("silver_pmr_mensuel")
    _build_concurrently(
        warehouse,
        fact_frequentation=lambda: facts.build_ridership_fact(ridership, stations),
        fact_regularite=lambda: _read_punctuality_reports(warehouse),
        fact_accessibilite=lambda: facts.build_accessibility_fact(stations, assistance),
        agg_poi_par_gare=lambda: proximity.count_pois_by_radius(pairs),
        agg_poi_famille_gare=lambda: proximity.count_pois_by_family(pairs),
    )


def _build_scores(warehouse: Warehouse) -> None:
    read = warehouse.read

    def compute_and_load_scores() -> DataFrame:
        assistance_totals = read("fact_accessibilite").select("uic", "total_pmr_cumul")
        measures = scores.with_service_measures(
            read("dim_gare").join(assistance_totals, "uic"),
            read("fact_frequentation"),
            checkpointed(punctuality.compute_regional_means(read("fact_regularite"))),
        )
        station_scores = scores.score_stations(measures, read("agg_poi_par_gare"))
        return scores.load_scores(warehouse, station_scores)

    station_scores = warehouse.resume(scores.SCORES_TABLE, compute_and_load_scores)
    warehouse.build("fact_trajet_carbone", partial(compare_busiest, station_scores))


def _read_punctuality_reports(warehouse: Warehouse) -> DataFrame:
    return punctuality.union_reports(
        warehouse.read("silver_regularite_ter"),
        warehouse.read("silver_regularite_intercites"),
    )


def _build_concurrently(
    warehouse: Warehouse, **builders: Callable[[], DataFrame]
) -> None:
    steps = (
        partial(warehouse.build, name, builder) for name, builder in builders.items()
    )
    run_concurrently(warehouse.spark, *steps)
