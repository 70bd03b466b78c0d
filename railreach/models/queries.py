"""Model queries over a directory of raw tables. Each trains a model and returns its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railreach.models import families, profiles, punctuality, ridership, running_times
from railreach.poi.lineage import PoiLineage
from railreach.sources.raw import RawTables
from railreach.stations.facts import with_assistance_total, with_peak_ridership
from railreach.stations.lineage import StationLineage
from railreach.timetable.calls import build_segments
from railreach.timetable.lineage import Timetable
from railreach.tourism.lineage import Tourism
from railreach.tourism.proximity import count_pois_by_radius


def poi_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a family for every POI, including unlabeled ones, from its name and description."""
    return families.classify(PoiLineage(RawTables(spark, data_dir)).current)


def ridership_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ridership for every station, including those with no published figure."""
    tourism = Tourism(RawTables(spark, data_dir))
    stations = tourism.stations
    enriched_stations = with_assistance_total(stations.dimension, stations.assistance)
    enriched_stations = with_peak_ridership(
        enriched_stations.drop("gtfs_stop_id"), stations.ridership
    )
    return ridership.estimate_ridership(
        enriched_stations, count_pois_by_radius(tourism.pairs)
    )


def running_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a running time for every segment, for imputing missing or invalid values."""
    timetable = Timetable(RawTables(spark, data_dir))
    return running_times.estimate_running_times(
        build_segments(timetable.calls), timetable.trips
    )


def punctuality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-year punctuality forecast for each region against the latest year."""
    return punctuality.backtest(StationLineage(RawTables(spark, data_dir)).punctuality)


def station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into six profiles by tourism, ridership, accessibility and punctuality."""
    return profiles.assign_profiles(Tourism(RawTables(spark, data_dir)).scores)
