"""Lazily derived tables that join stations and POIs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railreach.operators.frames import run_concurrently, locked_cached_property
from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import spread
from railreach.poi.lineage import PoiLineage
from railreach.sources.raw import RawTables
from railreach.stations import facts, punctuality
from railreach.stations.lineage import StationLineage
from railreach.tourism import proximity, scores


class Tourism:
    """Derives proximity and score tables from the raw tables without publishing them."""

    def __init__(self, raw: RawTables) -> None:
        self.raw = raw
        self.stations = StationLineage(raw)

    @locked_cached_property
    def sights(self) -> DataFrame:
        return spread(proximity.sights(PoiLineage(self.raw).current), "poi_id")

    @locked_cached_property
    def pairs(self) -> DataFrame:
        return proximity.build_proximity_pairs(*self._both_sides())

    def pairs_within(self, radius_km: int) -> DataFrame:
        """Return station-POI pairs within `radius_km` without computing those for larger radii."""
        return proximity.pairs_within(*self._both_sides(), radius_km)

    @locked_cached_property
    def scored_counts(self) -> DataFrame:
        """POI counts per station within the scoring radius."""
        radius = scores.SCORING_RADIUS_KM
        return proximity.count_pois_by_radius(self.pairs_within(radius), [radius])

    @locked_cached_property
    def scores(self) -> DataFrame:
        stations = self.stations

        def build_station_measures() -> DataFrame:
            enriched_stations, regional_means = run_concurrently(
                self.raw.spark,
                lambda: facts.with_assistance_total(
                    stations.dimension, stations.assistance
                ),
                lambda: checkpointed(
                    punctuality.compute_regional_means(stations.punctuality)
                ),
            )
            return scores.with_service_measures(
                enriched_stations, stations.ridership, regional_means
            )

        inputs = run_concurrently(
            self.raw.spark, build_station_measures, lambda: self.scored_counts
        )
        return scores.score_stations(*inputs)

    def _both_sides(self) -> list[DataFrame]:
        station_cols = ("gare_key", "uic", "latitude", "longitude")
        return run_concurrently(
            self.raw.spark,
            lambda: self.stations.keyed.select(*station_cols),
            lambda: self.sights,
        )
