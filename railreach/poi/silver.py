"""Silver POI tables: all geocoded records for search, and the latest version per id for scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions.geo import COUNTRY_BBOX, BoundingBox, point
from railreach.functions.parsing import instant, number
from railreach.functions.text import trim_whitespace
from railreach.operators.frames import with_columns_no_pushdown
from railreach.operators.ranking import first_per_key, with_row_number
from railreach.poi.categories import parse_categories
from railreach.poi.documents import INVALID_JSON, NOT_OBJECT

NO_ID = "no_id"
NO_POSITION = "no_position"
OUTSIDE_BOX = "outside_box"
SUPERSEDED, KEPT = "superseded", "kept"
OUTCOMES = [INVALID_JSON, NOT_OBJECT, NO_ID, NO_POSITION, OUTSIDE_BOX, SUPERSEDED, KEPT]

POI_COLUMNS = (
    "poi_id nom_fr description_fr email telephone commune code_postal adresse departement region "
    "latitude longitude date_maj date_maj_datatourisme"
).split()

_WORLD_BOUNDS = BoundingBox(south=-90, north=90, west=-180, east=180)
_RENAMED_COLUMNS = {
    "id": "poi_id",
    "comment_fr": "description_fr",
    "contact_email": "email",
    "contact_telephone": "telephone",
    "address_postalcode": "code_postal",
}
_CLEANED_TEXT_COLUMNS = {
    "label_fr": "nom_fr",
    "address_locality": "commune",
    "address_streetaddress": "adresse",
    "department_fr": "departement",
    "region_fr": "region",
}

# Placeholder that a legacy export wrote for missing text values.
_MISSING_TEXT = "nan"


def geocode(bronze_df: DataFrame) -> DataFrame:
    """Return POIs with valid coordinates in the search schema. Ids may be duplicated or null."""
    return (
        _with_coordinates(bronze_df)
        .filter(_WORLD_BOUNDS.holds("latitude", "longitude"))
        .select(
            "source_file",
            F.col("id").alias("id_poi"),
            F.col("label_fr").alias("nom_poi"),
            F.get(parse_categories("type"), 0).alias("type_principal"),
            F.col("address_locality").alias("commune"),
            F.col("address_postalcode").alias("code_postal"),
            F.col("department_fr").alias("departement"),
            F.col("region_fr").alias("region"),
            "latitude",
            "longitude",
            point("longitude", "latitude").alias("geom"),
        )
    )


def parse_versions(
    flattened_df: DataFrame, bbox: BoundingBox = COUNTRY_BBOX
) -> DataFrame:
    """Parse flattened or bronze rows into the POI columns, setting `fault` on invalid rows."""
    upstream_errors = [F.col("fault")] if "fault" in flattened_df.columns else []
    validation_error = (
        F.when(F.isnull("id"), NO_ID)
        .when(F.isnull("latitude") | F.isnull("longitude"), NO_POSITION)
        .when(~bbox.holds("latitude", "longitude"), OUTSIDE_BOX)
    )
    cleaned_cols = {
        new: F.nullif(trim_whitespace(old), F.lit(_MISSING_TEXT))
        for old, new in _CLEANED_TEXT_COLUMNS.items()
    }
    parsed_cols = {
        "fault": F.coalesce(*upstream_errors, validation_error),
        "date_maj": instant("lastupdate"),
        "date_maj_datatourisme": instant("lastupdatedatatourisme"),
    }
    return (
        _with_coordinates(flattened_df)
        .withColumns({**cleaned_cols, **parsed_cols})
        .withColumnsRenamed(_RENAMED_COLUMNS)
    )


def filter_valid_versions(versions_df: DataFrame) -> DataFrame:
    """Return the versions that have an id and coordinates inside the bounding box."""
    return versions_df.filter(F.isnull("fault"))


def precedence(version: Column | None = None) -> Column:
    """Return the deduplication sort key: latest update first, with ties broken by `source_file`.

    Fields are read from the `version` struct if given, otherwise from top-level columns.
    """
    get_field = F.col if version is None else version.getField
    updated_at = get_field("date_maj_datatourisme")
    return F.struct(
        updated_at.isNull().alias("is_undated"),
        (-F.unix_micros(updated_at)).alias("age"),
        get_field("source_file").alias("source_file"),
    )


def current(versions_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each POI, with its unparsed `type` and `source_file`."""
    valid_df = filter_valid_versions(versions_df).select(
        *POI_COLUMNS, "type", "source_file"
    )
    return first_per_key(valid_df, ["poi_id"], [precedence()])


def get_file_outcomes(versions_df: DataFrame) -> DataFrame:
    """Return the load outcome of each `source_file`. Scans `versions_df` twice."""
    latest_files_df = (
        filter_valid_versions(versions_df)
        .groupBy("poi_id")
        .agg(F.min(precedence())["source_file"].alias("source_file"))
        .select("source_file", F.lit(KEPT).alias("won"))
    )
    return versions_df.join(latest_files_df, "source_file", "left").select(
        "source_file", F.coalesce("fault", "won", F.lit(SUPERSEDED)).alias("outcome")
    )


def count_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the file count and first file path for each outcome, including those with no files."""
    all_outcomes_df = outcomes_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(OUTCOMES)).alias("outcome")
    )
    return (
        outcomes_df.unionByName(all_outcomes_df, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            F.count("source_file").alias("nb_files"),
            F.min("source_file").alias("first_file"),
        )
    )


def build_region_dimension(pois_df: DataFrame) -> DataFrame:
    """Return the distinct POI regions, with surrogate keys assigned in name order."""
    regions_df = pois_df.select(F.col("region").alias("region_nom")).dropna().distinct()
    return with_row_number(regions_df, "region_key", ["region_nom"])


def _with_coordinates(df: DataFrame) -> DataFrame:
    coordinate_cols = {
        name: number(name, decimal_comma=True) for name in ("latitude", "longitude")
    }
    return with_columns_no_pushdown(df, **coordinate_cols)
