"""Timetable tables, built lazily on first access."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railreach.operators.frames import run_concurrently, locked_cached_property
from railreach.operators.sizing import MeasuredFrame, checkpoint_and_measure
from railreach.sources.raw import RawTables
from railreach.sources.warehouse import Warehouse, drop_load_timestamps
from railreach.timetable import calls, loads, service, silver, trips


class Timetable:
    """Timetable derived from the raw tables, without writing to the warehouse."""

    def __init__(self, raw: RawTables) -> None:
        self.spark = raw.spark
        self.raw = raw

    def silver(self, table: str) -> DataFrame:
        """Return the valid, typed rows of a GTFS table."""
        return silver.CLEANERS[table](self.raw.read(f"gtfs_{table}")).kept

    @locked_cached_property
    def stop_times(self) -> DataFrame:
        """Typed stop times, read once. Duplicate calls are dropped before any shuffle."""
        return silver.clean_stop_times(
            self.raw.read_spread("gtfs_stop_times", "trip_id")
        ).kept

    @locked_cached_property
    def stops(self) -> MeasuredFrame:
        """One row per stop."""
        return checkpoint_and_measure(calls.deduplicate_stops(self.silver("stops")))

    @locked_cached_property
    def stations(self) -> DataFrame:
        return calls.filter_stations(self.stops.frame).select(
            "stop_id", "stop_name", "geom"
        )

    @locked_cached_property
    def services(self) -> DataFrame:
        """One row per service, with its operating dates."""
        return service.collect_service_dates(self.silver("calendar_dates"))

    @locked_cached_property
    def trips(self) -> DataFrame:
        """One row per trip with its product and mode, including trips without calls."""
        return trips.with_product(trips.deduplicate_trips(self.silver("trips")))

    @locked_cached_property
    def untimed_calls(self) -> DataFrame:
        join_inputs = run_concurrently(
            self.spark, lambda: self.stop_times, lambda: self.stops
        )
        return calls.join_calls_to_stops(*join_inputs)

    @locked_cached_property
    def calls(self) -> DataFrame:
        return calls.with_time_seconds(self.untimed_calls)

    @locked_cached_property
    def paths(self) -> DataFrame:
        """Trips that have calls, with their path geometry, length and brand."""
        return trips.with_paths(self.trips, self.stop_times, self.stops)

    def modes(self, branded_trips: DataFrame | None = None) -> DataFrame:
        """Return the product mode table. Supply all trips with their brand to avoid a rescan."""
        return trips.build_product_modes(
            self.paths if branded_trips is None else branded_trips
        )


class PublishedTimetable(Timetable):
    """Timetable read from the tables published by a refresh, to avoid reparsing the feed."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse

    def silver(self, table: str) -> DataFrame:
        return drop_load_timestamps(
            self.warehouse.read_evenly(loads.silver_name(table))
        )

    @locked_cached_property
    def stop_times(self) -> DataFrame:
        return self.silver("stop_times")

    @locked_cached_property
    def trips(self) -> DataFrame:
        gold_trips = self.warehouse.read(loads.GOLD_TRIPS)
        return gold_trips.select(*silver.TRIP_COLUMNS, "prefix", "code", "train_mode")

    def modes(self, branded_trips: DataFrame | None = None) -> DataFrame:
        return self.warehouse.read(loads.MODES)
