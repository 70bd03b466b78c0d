"""Station tables, derived lazily from the raw tables on first access."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from railreach.operators.frames import run_concurrently, locked_cached_property
from railreach.sources.raw import RawTables
from railreach.stations import cleaning, dimensions, facts, lines, punctuality
from railreach.timetable import wide


class SourceFile(NamedTuple):
    """A source file's raw table and dataset, cleaning function and key column."""

    table: str
    dataset: str | None
    clean: Callable[[DataFrame], DataFrame]
    key: str


LINE_SOURCES = {
    f"ref_lignes_{name}": SourceFile(
        "line_sources", name, partial(lines.clean_line_file, name), "code_ligne"
    )
    for name in lines.LINE_FILES
}
SOURCES = {
    "gares_voyageurs": SourceFile(
        "station_sources", "gares_voyageurs", cleaning.clean_passenger_stations, "uic"
    ),
    "liste_gare": SourceFile(
        "station_sources", "liste_gare", cleaning.clean_register, "uic"
    ),
    "frequentation_gares": SourceFile(
        "station_sources", "frequentation", cleaning.clean_ridership, "uic"
    ),
    "stationnement_velo": SourceFile(
        "station_sources",
        "stationnement_velo",
        cleaning.clean_bike_parking,
        "trigramme",
    ),
    "horaires_gares": SourceFile(
        "station_sources", "horaires", cleaning.clean_opening_hours, "uic"
    ),
    "pmr_mensuel": SourceFile(
        "assistance_reports", None, cleaning.clean_assistance, "uic"
    ),
    "regularite_ter": SourceFile(
        "punctuality_reports", "ter", cleaning.clean_regional_punctuality, "date_mois"
    ),
    "regularite_intercites": SourceFile(
        "punctuality_reports",
        "intercites",
        cleaning.clean_intercity_punctuality,
        "date_mois",
    ),
    **LINE_SOURCES,
}


class StationLineage:
    """Derives station tables and statistics from the raw tables without publishing them."""

    def __init__(self, raw: RawTables) -> None:
        self.raw = raw

    def silver(self, name: str) -> DataFrame:
        """Read and clean the named source from `SOURCES`."""
        table, dataset, clean_fn, _ = SOURCES[name]
        return clean_fn(
            self.raw.dataset(table, dataset) if dataset else self.raw.read(table)
        )

    @locked_cached_property
    def ridership(self) -> DataFrame:
        return self.silver("frequentation_gares")

    @locked_cached_property
    def assistance(self) -> DataFrame:
        return self.silver("pmr_mensuel")

    @locked_cached_property
    def keyed(self) -> DataFrame:
        """Stations with surrogate key, name and coordinates, from the passenger list alone."""
        return dimensions.with_station_keys(self.silver("gares_voyageurs"))

    @locked_cached_property
    def dimension(self) -> DataFrame:
        input_dfs = run_concurrently(
            self.raw.spark,
            lambda: self.keyed,
            lambda: self.silver("liste_gare"),
            lambda: wide.stops(self.raw.read("gtfs_stops")),
            lambda: self.silver("stationnement_velo"),
        )
        return dimensions.build_station_dimension(*input_dfs)

    @locked_cached_property
    def ridership_fact(self) -> DataFrame:
        return facts.build_ridership_fact(self.ridership, self.dimension)

    @locked_cached_property
    def accessibility(self) -> DataFrame:
        return facts.build_accessibility_fact(self.dimension, self.assistance)

    @locked_cached_property
    def punctuality(self) -> DataFrame:
        return punctuality.union_reports(
            self.silver("regularite_ter"), self.silver("regularite_intercites")
        )
