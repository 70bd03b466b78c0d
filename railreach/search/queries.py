"""Search queries over a directory of raw tables. Each query processes the full request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from railreach.operators.frames import run_concurrently
from railreach.operators.joins import enrich, enrich_without_checkpoint
from railreach.operators.sizing import MeasuredFrame, checkpoint_and_measure
from railreach.poi.lineage import PoiLineage
from railreach.search import demand, requests
from railreach.search.corrections import suggest_corrections
from railreach.search.suggestions import suggest
from railreach.sources.raw import RawTables
from railreach.sources.warehouse import Warehouse
from railreach.timetable.calls import filter_stations
from railreach.timetable.lineage import Timetable
from railreach.timetable.trips import with_mode_label


def suggest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten matching station names for each autocomplete request."""
    raw_tables = RawTables(spark, data_dir)
    stations_df = filter_stations(Timetable(raw_tables).silver("stops"))
    return suggest(
        _read_request_log(raw_tables), requests.STATION_NAMES, stations_df, "stop_name"
    )


def suggest_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten matching POI names for each autocomplete request."""
    raw_tables = RawTables(spark, data_dir)
    return suggest(
        _read_request_log(raw_tables),
        requests.POI_NAMES,
        PoiLineage(raw_tables).geocoded,
        "nom_poi",
    )


def search_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest station or POI name for each unmatched search term."""
    raw_tables = RawTables(spark, data_dir)
    return suggest_corrections(
        _read_request_log(raw_tables),
        Timetable(raw_tables).stops.frame,
        PoiLineage(raw_tables).geocoded,
    )


def approx_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most searched destinations, using approximate counts with bounded error."""
    return demand.find_popular_destinations(
        _read_request_log(RawTables(spark, data_dir))
    )


def _read_request_log(raw_tables: RawTables) -> DataFrame:
    return raw_tables.read_spread("search_requests", "request_id")


def _summarize_entries(array_col: str, *fields: str) -> Column:
    def select_fields(entry: Column) -> Column:
        return F.struct(*(entry[name].alias(name) for name in fields))

    return F.transform(array_col, select_fields).alias(array_col)
