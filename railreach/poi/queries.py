"""POI queries over a folder of raw tables.

Queries that correspond to a warehouse table run its load and quality checks in a scratch warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.operators.frames import union_all
from railreach.poi import categories, clusters, deliveries, silver
from railreach.poi.lineage import PoiLineage
from railreach.sources.raw import RawTables
from railreach.sources.warehouse import Warehouse, drop_load_timestamps


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories in use, each with its scoring family."""
    dimension = categories.build_category_dimension(
        _load_pois(spark, data_dir).categories
    )
    return Warehouse.scratch(spark).replace("dim_categorie_poi", dimension)


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions referenced by POIs."""
    dimension = silver.build_region_dimension(_load_pois(spark, data_dir).current)
    return Warehouse.scratch(spark).replace("dim_region", dimension)


def poi_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the documents as weekly deliveries, and return each POI with its update history."""
    table = deliveries.merge_deliveries(
        Warehouse.scratch(spark), _load_pois(spark, data_dir).files
    )
    version_columns = [
        "poi_id",
        "nom_fr",
        "latitude",
        "longitude",
        "date_maj_datatourisme",
        "source_file",
    ]
    return table.select(*version_columns, "inserted_week", "updated_week", "nb_updates")


def poi_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tourist hotspots: connected components of 1 km grid cells with high POI density."""
    return clusters.find_hotspots(_load_pois(spark, data_dir).current)


def poi_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate listings of the same place, which inflate the counts behind station scores."""
    return clusters.find_duplicate_groups(_load_pois(spark, data_dir).current)


def _load_pois(spark: SparkSession, data_dir: str) -> PoiLineage:
    return PoiLineage(RawTables(spark, data_dir))
