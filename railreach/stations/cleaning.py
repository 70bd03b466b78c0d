"""Clean the station, assistance and punctuality files and cast their columns.

Each function takes one source file as a DataFrame. Headers are matched case-insensitively, and
those that vary between releases are matched by partial name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.geo import COUNTRY_BBOX, BoundingBox
from railreach.functions.parsing import count, month, number
from railreach.functions.text import trim_whitespace, uic_code
from railreach.operators.frames import with_columns_no_pushdown
from railreach.operators.headers import MissingHeaderError, Source
from railreach.operators.ranking import first_per_key

RIDERSHIP_YEARS = range(2015, 2025)
REGIONAL = "TER"
INTERCITY = "Intercites"


def clean_passenger_stations(
    file: DataFrame, box: BoundingBox = COUNTRY_BBOX
) -> DataFrame:
    """Return one row per passenger station with a UIC code and coordinates inside `box`."""
    source = Source(file)
    header_map = {
        "uic": source.header_with("uic"),
        **_identity_mapping("nom_gare", "trigramme"),
        "segment_drg": source.header_with("segment drg"),
        "latitude": source.header_with("position"),
        "longitude": source.header_with("position"),
        "code_commune": source.header_with("code commune"),
        **_identity_mapping("id_gare"),
    }
    parsed_cols = {
        "trigramme": F.upper(trim_whitespace("trigramme")),
        "latitude": F.expr("split_part(latitude, ',', 1)"),
        "longitude": F.expr("split_part(longitude, ',', 2)"),
    }
    return _deduplicate_located_stations(
        source.as_text(header_map).withColumns(parsed_cols), box
    )


def clean_register(file: DataFrame, box: BoundingBox = COUNTRY_BBOX) -> DataFrame:
    """Clean and deduplicate the infrastructure register, which lists a station once per line."""
    source = Source(file)
    header_map = {
        "uic": source.header_with("uic"),
        **_identity_mapping("libelle", "fret", "voyageurs", "code_ligne", "commune"),
        "departement": source.header_with("departemen"),
        "latitude": "y_wgs84",
        "longitude": "x_wgs84",
    }
    return _deduplicate_located_stations(source.as_text(header_map), box)


def clean_ridership(
    file: DataFrame, years: Iterable[int] = RIDERSHIP_YEARS
) -> DataFrame:
    """Unpivot ridership to one row per record and year, keeping only positive counts.

    If several passenger count columns match a year, the first is used.
    """
    source = Source(file)
    matches_by_year = {
        str(year): source.headers_with(f"{year} voyageur") for year in years
    }
    header_by_year = {
        year: headers[0] for year, headers in matches_by_year.items() if headers
    }
    if not header_by_year:
        raise MissingHeaderError(f"No yearly traveller column in {file.columns}")
    return (
        source.as_text({"uic": source.header_with("uic"), **header_by_year})
        .withColumn("uic", uic_code("uic"))
        .unpivot("uic", None, "annee", "total")
        .select(
            "uic", F.col("annee").cast("int"), count("total").alias("total_voyageurs")
        )
        .filter("total_voyageurs > 0")
    )


def clean_assistance(file: DataFrame) -> DataFrame:
    """Parse the UIC code, month and total of every reduced-mobility assistance report."""
    source = Source(file)
    header_map = {
        "uic": source.header_with("uic"),
        "date_mensuel": source.header_with("date"),
        "total_pmr": source.header_with("total"),
    }
    parsed_cols = {
        "uic": uic_code("uic"),
        "date_mensuel": month("date_mensuel"),
        "total_pmr": count("total_pmr", 0),
    }
    return source.as_text(header_map, keep_others=True).withColumns(parsed_cols)


def clean_bike_parking(file: DataFrame) -> DataFrame:
    """Return June and December bike parking capacity, one row per three-letter station code."""
    source = Source(file)
    capacity_cols = ["places_velo_juin2024", "places_velo_dec2024"]
    capacity_headers = dict(zip(capacity_cols, source.headers_with("places", "nombre")))
    if len(capacity_headers) < len(capacity_cols):
        raise MissingHeaderError(f"No two columns of bike places in {file.columns}")
    header_map = {"trigramme": source.header_with("code gare"), **capacity_headers}
    records = source.as_text(header_map, keep_others=True).filter(
        "trigramme IS NOT NULL"
    )
    parking = records.select(
        F.upper(trim_whitespace("trigramme")).alias("trigramme"),
        *(f"`{name}`" for name in records.columns if name not in header_map),
        *(count(name, 0).alias(name) for name in capacity_cols),
    )
    return first_per_key(parking, ["trigramme"])


def clean_opening_hours(file: DataFrame) -> DataFrame:
    """Pad the UIC code of every opening-hours record."""
    source = Source(file)
    records = source.as_text({"uic": source.header_with("uic")}, keep_others=True)
    return records.withColumn("uic", uic_code("uic"))


def clean_regional_punctuality(file: DataFrame) -> DataFrame:
    """Parse the monthly regional punctuality reports and add their service type."""
    source = Source(file)
    return _clean_punctuality(
        source, REGIONAL, {"region": source.header_with("région", "region")}
    )


def clean_intercity_punctuality(file: DataFrame) -> DataFrame:
    """Parse the monthly intercity punctuality reports and add their service type."""
    return _clean_punctuality(
        Source(file), INTERCITY, _identity_mapping("gare_depart", "gare_arrivee")
    )


def _clean_punctuality(
    source: Source, service_type: str, scope_headers: dict[str, str]
) -> DataFrame:
    header_map = {
        "date_mois": source.header_with("date"),
        **scope_headers,
        "taux_regularite": source.header_with("régularité", "regularite", "taux"),
        "trains_programmes": source.header_with("trains programm"),
        "trains_circules": source.header_with("trains circul"),
    }
    parsed_cols = {
        "date_mois": month("date_mois"),
        "taux_regularite": number("taux_regularite"),
        "trains_programmes": count("trains_programmes"),
        "trains_circules": count("trains_circules"),
        "type_service": F.lit(service_type),
    }
    return source.as_text(header_map, keep_others=True).withColumns(parsed_cols)


def _identity_mapping(*headers: str) -> dict[str, str]:
    return dict(zip(headers, headers))


def _deduplicate_located_stations(stations: DataFrame, box: BoundingBox) -> DataFrame:
    coordinates = {
        name: number(name, decimal_comma=True) for name in ("latitude", "longitude")
    }
    parsed_df = with_columns_no_pushdown(
        stations, uic=uic_code("uic"), **coordinates
    ).select(*stations.columns)
    valid_df = parsed_df.filter(F.isnotnull("uic") & box.holds("latitude", "longitude"))
    return first_per_key(valid_df, ["uic"])
