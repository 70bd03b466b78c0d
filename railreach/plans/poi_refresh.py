"""Full refresh of the POI tables from JSON-LD files in the landing zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from railreach.operators.frames import run_concurrently
from railreach.poi import loads
from railreach.sources.poi_files import read_poi_files
from railreach.sources.warehouse import Warehouse

POI_TABLES = [
    loads.BRONZE,
    loads.UNREADABLE_FILES,
    loads.GEOCODED,
    loads.SILVER,
    loads.CATEGORIES,
]


def refresh_pois(landing: str, warehouse: Warehouse) -> DataFrame:
    """Rebuild the bronze and silver POI tables from nested folders, and return their row counts.

    If no file is readable, all tables are left unchanged.
    """
    bronze = warehouse.resume(
        loads.BRONZE,
        lambda: loads.load_bronze(warehouse, read_poi_files(warehouse.spark, landing)),
    )
    if loads.BRONZE not in warehouse.findings:
        geocode = partial(loads.load_geocoded, warehouse, bronze)
        run_concurrently(
            warehouse.spark,
            partial(warehouse.resume, loads.GEOCODED, geocode),
            partial(loads.load_catalogue, warehouse, bronze),
        )
    return warehouse.row_counts(POI_TABLES)
