"""Builders for small raw test tables. All names, IDs and addresses are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAY = date(2026, 7, 1)
MONDAY = datetime(2026, 6, 1, tzinfo=UTC)

# Kilograms per passenger-kilometre by element ID; round numbers, not the published factors.
EMISSION_FACTORS = {
    "43256": "0,003",
    "43272": "0,009",
    "43255": "0,03",
    "43809": "0,1",
    "43740": "0,04",
    "48811": "0,2",
}


def _texts(names) -> list[tuple[str, pa.DataType]]:
    return [
        (name, pa.string())
        for name in (names.split() if isinstance(names, str) else names)
    ]


_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_STATION_FILES = {
    "gares_voyageurs": (
        "nom_gare trigramme segment_drg position_geographique code_commune code_uic id_gare"
    ),
    "liste_gare": "code_uic libelle fret voyageurs code_ligne commune departemen x_wgs84 y_wgs84",
    "frequentation": [
        "code_uic",
        *(f"total_voyageurs_{year}" for year in range(2024, 2014, -1)),
    ],
    "stationnement_velo": "code_gare nom_gare nombre_places_juin_2024 nombre_places_dec_2024",
    "horaires": "code_uic nom_gare jour horaire_normal",
}


def make_poi_json(poi_id, name, lat, lon, types=(), updated=None) -> str:
    """Build a POI JSON-LD document with the fields that most tests need."""
    position = {"schema:latitude": lat, "schema:longitude": lon}
    document = {
        "@id": poi_id,
        "@type": list(types),
        "rdfs:label": {"fr": [name]},
        "isLocatedAt": [{"schema:geo": position}],
        "lastUpdateDatatourisme": updated,
    }
    return json.dumps(document)


def format_gtfs_time(seconds: int) -> str:
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"
