"""Timetable queries over a directory of raw tables.

Queries backed by a warehouse table run its load and validation in a temporary warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from railreach.operators.scratch import checkpointed
from railreach.sources.raw import RawTables
from railreach.sources.warehouse import Warehouse, drop_load_timestamps
from railreach.timetable import audits, calls, service, trips, wide
from railreach.timetable.lineage import Timetable

LENGTH_PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_trip_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip length percentiles per emission mode, using a sketch to avoid a sort."""
    quantiles = [percentile / 100 for percentile in LENGTH_PERCENTILES]
    lengths = F.percentile_approx("full_trip_km", quantiles, _QUANTILE_ACCURACY)
    return (
        _build_timetable(spark, data_dir)
        .paths.groupBy("train_mode")
        .agg(F.count("*").alias("nb_trips"), lengths.alias("approx_km"))
        .withColumn("pct", F.lit(list(LENGTH_PERCENTILES)))
        .select("train_mode", "nb_trips", F.inline(F.arrays_zip("pct", "approx_km")))
        .select("train_mode", "pct", "nb_trips", "approx_km")
    )


def boxed_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leniently cleaned stops in the country's bounding box, with their station codes."""
    return wide.stops(RawTables(spark, data_dir).read("gtfs_stops"))


def trip_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trip calls with their coordinates and times in service-day seconds."""
    return _build_timetable(spark, data_dir).calls.drop("direction")


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, running time and speed between consecutive calls of each trip."""
    return calls.build_segments(_build_timetable(spark, data_dir).calls)


def timetable_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls whose times are missing, are out of order or imply an impossible speed."""
    return calls.detect_anomalies(_build_timetable(spark, data_dir).calls)


def station_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize departures, first and last train, and max headway per station and service day."""
    timetable = _build_timetable(spark, data_dir)
    return service.summarize_daily_service(
        timetable.calls, timetable.trips, timetable.services
    )


def weekly_service_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips added and removed week over week for each route."""
    timetable = _build_timetable(spark, data_dir)
    return service.count_weekly_changes(timetable.paths, timetable.services)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and conflicting primary keys in each raw timetable table."""
    return audits.audit_keys(RawTables(spark, data_dir).feed())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys, whose rows the inner joins would silently drop."""
    return audits.audit_foreign_keys(RawTables(spark, data_dir).feed())


def timetable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows rejected during parsing by table, field and reason, with an example value."""
    return audits.audit_values(RawTables(spark, data_dir).feed())


def _build_timetable(spark: SparkSession, data_dir: str) -> Timetable:
    return Timetable(RawTables(spark, data_dir))
