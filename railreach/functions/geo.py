"""Geospatial expressions for points, lines and three distance models.

A point is a `struct<lon, lat>` in degrees and a line is an array of points. Radius counts use a
planar projection, the carbon matrix uses a sphere, and all traveller-facing distances use the
WGS84 ellipsoid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_SCHEMA = "struct<lon: double, lat: double>"

MEAN_RADIUS_KM = 6371.0
EQUATOR_RADIUS_M = 6_378_137.0
FLATTENING = 1 / 298.257223563

# Lower bound on denominators, to avoid division by zero where the numerator is also zero.
_EPSILON = 1e-30


@dataclass(frozen=True)
class BoundingBox:
    """A latitude and longitude range with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def holds(self, lat: str, lon: str) -> Column:
        """Check whether the box contains a point. Returns null or false if a coordinate is null."""
        return F.expr(
            f"{lat} >= {self.south}d AND {lat} <= {self.north}d "
            f"AND {lon} >= {self.west}d AND {lon} <= {self.east}d"
        )


@dataclass(frozen=True)
class EquirectangularProjection:
    """An equirectangular projection to planar coordinates in kilometres from an origin."""

    lat: float
    lon: float

    def project(self, lat: str, lon: str) -> dict[str, Column]:
        """Project a position to `x` (easting) and `y` (northing) columns."""
        lon_scale = math.cos(math.radians(self.lat))
        return {
            "x": F.expr(
                f"radians({lon} - {self.lon}d) * {lon_scale}d * {MEAN_RADIUS_KM}d"
            ),
            "y": F.expr(f"radians({lat} - {self.lat}d) * {MEAN_RADIUS_KM}d"),
        }


# Bounding box of mainland France and Corsica, and a projection with its origin near the centre.
COUNTRY_BBOX = BoundingBox(south=41.0, north=52.0, west=-5.5, east=10.0)
COUNTRY_PROJECTION = EquirectangularProjection(lat=46.6, lon=2.5)


def point(lon: str, lat: str) -> Column:
    """Build a point struct, longitude first."""
    return F.expr(f"struct({lon} AS lon, {lat} AS lat)")


def great_circle_km(start: str, end: str) -> Column:
    """Compute the great-circle distance in kilometres between two points (haversine formula)."""
    haversine = f"""pow(sin(radians({end}.lat - {start}.lat) / 2), 2)
        + cos(radians({start}.lat)) * cos(radians({end}.lat))
            * pow(sin(radians({end}.lon - {start}.lon) / 2), 2)"""
    return F.expr(f"{_central_angle(f'({haversine})')} * {MEAN_RADIUS_KM}d")


def direction(position: str) -> Column:
    """Convert a point to a unit vector `struct<x, y, z>` using its reduced latitude.

    This precomputes most of the trigonometry for `geodesic_m` once per point instead of per pair.
    """
    return F.expr(_unit_vector(_reduced_lat(position), f"radians({position}.lon)"))


def chord_length(start: str, end: str) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return F.expr(f"sqrt({_squared_chord(start, end)})")


def geodesic_m(start: str, end: str) -> Column:
    """Compute the geodesic distance in metres between two `direction` vectors (Andoyer-Lambert).

    The result is between `1 - FLATTENING` and 1 times `central angle * EQUATOR_RADIUS_M`.
    """
    return F.expr(_geodesic_m(start, end))


def line_length_km(line: str) -> Column:
    """Sum the geodesic distances between a line's consecutive points. A single point gives 0."""
    # Spark does not eliminate common subexpressions in lambdas, so bind the expensive ones once.
    vector = _bound("b", _reduced_lat("p"), _unit_vector("b", "radians(p.lon)"))
    distance_m = _bound(
        "s", _central_angle("h"), _ellipsoid_distance_m("run.at", "v", "h", "s")
    )
    segment_m = _bound("h", f"{_squared_chord('run.at', 'v')} / 4", distance_m)
    return F.expr(f"""aggregate(
            transform({line}, p -> {vector}),
            struct(cast(NULL AS struct<x: double, y: double, z: double>) AS at, 0d AS metres),
            (run, v) -> struct(v AS at, run.metres + if(run.at IS NULL, 0, {segment_m}) AS metres)
        ).metres / 1000""")


def end_to_end_km(line: str) -> Column:
    """Compute the geodesic distance between a line's first and last points."""
    return line_length_km(f"array(element_at({line}, 1), element_at({line}, -1))")


def point_geojson(position: str) -> Column:
    """Serialize a point as a GeoJSON string."""
    return _to_geojson("Point", f"array({position}.lon, {position}.lat)")


def line_geojson(line: str) -> Column:
    """Serialize a line as a GeoJSON string."""
    return _to_geojson("LineString", f"transform({line}, p -> array(p.lon, p.lat))")


def _to_geojson(geometry_type: str, coordinates: str) -> Column:
    return F.expr(
        f"to_json(struct('{geometry_type}' AS type, {coordinates} AS coordinates))"
    )


def _bound(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _reduced_lat(position: str) -> str:
    return f"atan({1 - FLATTENING}d * tan(radians({position}.lat)))"


def _unit_vector(lat: str, lon: str) -> str:
    return f"struct(cos({lat}) * cos({lon}) AS x, cos({lat}) * sin({lon}) AS y, sin({lat}) AS z)"


def _squared_chord(start: str, end: str) -> str:
    return (
        "("
        + " + ".join(f"pow({end}.{axis} - {start}.{axis}, 2)" for axis in "xyz")
        + ")"
    )


def _central_angle(haversine: str) -> str:
    return f"(2 * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine}))))"


def _geodesic_m(start: str, end: str) -> str:
    haversine = f"({_squared_chord(start, end)} / 4)"
    return _ellipsoid_distance_m(start, end, haversine, _central_angle(haversine))


def _ellipsoid_distance_m(start: str, end: str, haversine: str, angle: str) -> str:
    mean_term = (
        f"pow(({start}.z + {end}.z) / 2, 2) / greatest(1 - {haversine}, {_EPSILON})"
    )
    diff_term = f"pow(({end}.z - {start}.z) / 2, 2) / greatest({haversine}, {_EPSILON})"
    correction = f"({angle} - sin({angle})) * least({mean_term}, 1) + ({angle} + sin({angle})) * {diff_term}"
    return f"({angle} - ({correction}) * {FLATTENING / 2}d) * {EQUATOR_RADIUS_M}d"
