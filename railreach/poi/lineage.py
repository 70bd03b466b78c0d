"""The POI tables, derived lazily from the raw tables on first access."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railreach.operators.frames import locked_cached_property
from railreach.poi import categories, documents, silver
from railreach.sources.raw import RawTables


class PoiLineage:
    """POI DataFrames derived from the landed documents, without publishing to the warehouse."""

    def __init__(self, raw: RawTables) -> None:
        self.raw = raw

    @locked_cached_property
    def files(self) -> DataFrame:
        return self.raw.read_spread("poi_documents", "source_file")

    @locked_cached_property
    def bronze(self) -> DataFrame:
        return documents.filter_valid_documents(documents.flatten(self.files))

    @locked_cached_property
    def geocoded(self) -> DataFrame:
        return silver.geocode(self.bronze)

    @locked_cached_property
    def current(self) -> DataFrame:
        return silver.current(silver.parse_versions(self.bronze))

    @locked_cached_property
    def categories(self) -> DataFrame:
        return categories.explode_categories(self.current)
