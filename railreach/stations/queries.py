"""Station queries over a directory of raw tables.

Queries that correspond to a warehouse table write it to a scratch warehouse and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railreach.sources.raw import RawTables
from railreach.sources.warehouse import Warehouse
from railreach.stations import (
    dimensions,
    facts,
    lines,
    loads,
    opening,
    punctuality,
    regions,
)
from railreach.stations.lineage import LINE_SOURCES, StationLineage
from railreach.stations.reconciliation import StationSources, load_reconciliation
from railreach.timetable import service, wide
from railreach.timetable.lineage import Timetable


def station_sources_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load all thirteen station, line and report files; return row and key counts."""
    tables = loads.load_sources(
        Warehouse.scratch(spark), _load_stations(spark, data_dir)
    )
    return loads.summarize_sources(tables)


def passenger_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per passenger station, with a padded UIC code and coordinates in degrees."""
    return _load_stations(spark, data_dir).silver("gares_voyageurs")


def station_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station in the infrastructure register, with commune and department."""
    return _load_stations(spark, data_dir).silver("liste_gare")


def ridership_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the yearly ridership columns to one row per station and year."""
    return _load_stations(spark, data_dir).ridership


def assistance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly reduced-mobility assistance reports with typed columns."""
    return _load_stations(spark, data_dir).assistance


def bike_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike parking capacity, one row per three-letter station code."""
    return _load_stations(spark, data_dir).silver("stationnement_velo")


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension from the passenger list, register, timetable and bike parking."""
    return Warehouse.scratch(spark).replace(
        "dim_gare", _load_stations(spark, data_dir).dimension
    )


def line_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the five line files into a dimension with one row per rail line."""
    line_dfs = map(_load_stations(spark, data_dir).silver, LINE_SOURCES)
    return Warehouse.scratch(spark).replace(
        "dim_ligne", lines.merge_lines(spark, line_dfs)
    )


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension at year and month grain, with report counts per period."""
    stations = _load_stations(spark, data_dir)
    periods = dimensions.build_time_dimension(stations.assistance, stations.punctuality)
    return Warehouse.scratch(spark).replace("dim_temps", periods)


def ridership_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly ridership fact table for stations in the station dimension."""
    fact_df = _load_stations(spark, data_dir).ridership_fact
    return Warehouse.scratch(spark).replace("fact_frequentation", fact_df)


def punctuality_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly punctuality fact table from cleaned regional and intercity reports."""
    fact_df = _load_stations(spark, data_dir).punctuality
    return Warehouse.scratch(spark).replace("fact_regularite", fact_df)


def accessibility_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's total assistance count, with flags for assistance and bike parking."""
    fact_df = _load_stations(spark, data_dir).accessibility
    return Warehouse.scratch(spark).replace("fact_accessibilite", fact_df)


def station_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each station's administrative region by department name."""
    enriched_df = regions.with_region(_load_stations(spark, data_dir).dimension)
    return enriched_df.select(
        "uic", "departement", "departement_folded", "region_admin"
    )


def regional_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean regional train punctuality per current region, across old and new labels."""
    return punctuality.compute_regional_means(
        _load_stations(spark, data_dir).punctuality
    )


def punctuality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and rolling 12-month punctuality, plus cancellations, per region or route."""
    return punctuality.compute_monthly_trend(
        _load_stations(spark, data_dir).punctuality
    )


def station_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's yearly ridership growth, department rank and assistance rate."""
    stations = _load_stations(spark, data_dir)
    return facts.compute_yearly_trends(stations.ridership_fact, stations.assistance)


def station_opening_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and weekday by station status: open, closed or unknown."""
    stations = _load_stations(spark, data_dir)
    timetable = Timetable(stations.raw)
    departures = service.get_departures(timetable.calls, timetable.trips)
    openings = opening.parse_weekly_openings(stations.silver("horaires_gares"))
    weekly_departures = service.count_weekly_departures(departures, timetable.services)
    return opening.compute_opening_coverage(weekly_departures, openings)


def station_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage, position offsets and unmatched totals for each UIC code."""
    stations = _load_stations(spark, data_dir)
    sources = StationSources(
        passenger_list=stations.silver("gares_voyageurs"),
        register=stations.silver("liste_gare"),
        stops=wide.stops(stations.raw.read("gtfs_stops")),
        ridership=stations.ridership,
        assistance=stations.assistance,
    )
    fact_dfs = stations.ridership_fact, stations.accessibility
    return load_reconciliation(Warehouse.scratch(spark), sources, *fact_dfs)


def _load_stations(spark: SparkSession, data_dir: str) -> StationLineage:
    return StationLineage(RawTables(spark, data_dir))
