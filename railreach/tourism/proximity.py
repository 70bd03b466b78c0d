"""Join stations to nearby POIs and count the POIs by radius.

The join fans out to one pair per POI and station in range, so the pairs are never shuffled. Each is
bucketed into a ring between two radii, rings are aggregated map-side, then rolled up by radius.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions.geo import COUNTRY_PROJECTION, EquirectangularProjection
from railreach.functions.rounding import round_half_even
from railreach.operators.spatial import radius_join
from railreach.poi.categories import decode_family_bitmask, encode_family_bitmask

RADII_KM = (2, 5, 20, 50)
FAMILY_RADII_KM = (5, 20, 50)
PAIR_COLUMNS = [
    "gare_key",
    "uic",
    "poi_id",
    "distance_km",
    *(f"dans_{r}km" for r in RADII_KM),
]

_DISTANCE_DECIMALS = 3

# HLL sketches with 2^14 registers have a 0.8% standard error and are nearly exact for small sets.
_HLL_LG_CONFIG_K = 14


def sights(pois: DataFrame) -> DataFrame:
    """Select the POI columns needed for counting: id, coordinates and the `familles` bitmask."""
    return pois.select(
        "poi_id",
        "latitude",
        "longitude",
        encode_family_bitmask("type").alias("familles"),
    )


def pairs_within(
    stations: DataFrame,
    pois: DataFrame,
    radius_km: int,
    projection: EquirectangularProjection = COUNTRY_PROJECTION,
) -> DataFrame:
    """Return the station-POI pairs whose `distance_km`, rounded to the metre, is within the radius.

    Both inputs need `latitude` and `longitude`; their other columns are passed through. The largest
    radius is the cutoff of the proximity table itself, so it is applied before rounding.
    """

    def project_coordinates(df: DataFrame) -> DataFrame:
        coord_cols = ("latitude", "longitude")
        return df.withColumns(projection.project(*coord_cols)).drop(*coord_cols)

    search_km = (
        radius_km if radius_km >= RADII_KM[-1] else radius_km + 10**-_DISTANCE_DECIMALS
    )
    pairs = (
        radius_join(project_coordinates(pois), project_coordinates(stations), search_km)
        .withColumn("distance_km", round_half_even("distance", _DISTANCE_DECIMALS))
        .drop("distance")
    )
    return (
        pairs
        if search_km == radius_km
        else pairs.filter(F.col("distance_km") <= radius_km)
    )


def build_proximity_pairs(stations: DataFrame, pois: DataFrame) -> DataFrame:
    """Return all pairs within the largest radius, with a 0/1 `dans_<r>km` flag for each radius."""
    station_coords = stations.select("gare_key", "uic", "latitude", "longitude")
    flags = {f"dans_{r}km": (F.col("distance_km") <= r).cast("int") for r in RADII_KM}
    pairs = pairs_within(station_coords, pois, RADII_KM[-1]).withColumns(flags)
    return pairs.select(*PAIR_COLUMNS, "familles")


def count_pois_by_radius(
    pairs: DataFrame, radii: Sequence[int] = RADII_KM
) -> DataFrame:
    """Count POIs and distinct families by station and radius, omitting radii with no POIs."""
    rings = pairs.groupBy("gare_key", "uic", _smallest_enclosing_radius(radii)).agg(
        F.count("*").alias("nb_poi"), F.bit_or("familles").alias("familles")
    )
    return (
        _expand_by_radius(rings, radii)
        .groupBy("gare_key", "uic", "rayon_km")
        .agg(
            F.sum("nb_poi").alias("nb_poi"),
            count_distinct_families("familles").alias("nb_familles"),
        )
    )


def count_pois_by_family(
    pairs: DataFrame, radii: Sequence[int] = FAMILY_RADII_KM
) -> DataFrame:
    """Count POIs by station, family and radius. A POI is counted in each of its families."""
    rings = pairs.groupBy(
        "gare_key", "uic", "familles", _smallest_enclosing_radius(radii)
    ).count()
    return (
        _expand_by_radius(
            rings.withColumn("famille", F.explode(decode_family_bitmask("familles"))),
            radii,
        )
        .groupBy("gare_key", "uic", "famille", "rayon_km")
        .agg(F.sum("count").alias("nb_poi"))
    )


def estimate_department_reach(
    pairs: DataFrame, radii: Sequence[int] = RADII_KM
) -> DataFrame:
    """Count stations with a POI in range and estimate distinct POIs, by `departement` and radius.

    Per-station HLL sketches are unioned rather than summed so that a shared POI is counted once.
    """
    rings = pairs.groupBy(
        "gare_key", "departement", _smallest_enclosing_radius(radii)
    ).agg(F.hll_sketch_agg(F.xxhash64("poi_id"), _HLL_LG_CONFIG_K).alias("pois"))
    return (
        _expand_by_radius(rings, radii)
        .groupBy("departement", "rayon_km")
        .agg(
            F.count_distinct("gare_key").alias("nb_stations"),
            F.hll_sketch_estimate(F.hll_union_agg("pois")).alias("approx_poi"),
        )
    )


def count_distinct_families(bitmask_col: str) -> Column:
    """Return an aggregate expression that counts the distinct families in a bitmask column."""
    return F.coalesce(F.bit_count(F.bit_or(bitmask_col)), F.lit(0)).cast("bigint")


def _smallest_enclosing_radius(radii: Sequence[int]) -> Column:
    """Return the smallest radius greater than or equal to the pair's distance."""
    candidates = (
        F.when(F.col("distance_km") <= radius, radius) for radius in sorted(radii)
    )
    return F.coalesce(*candidates).alias("ring")


def _expand_by_radius(rings: DataFrame, radii: Sequence[int]) -> DataFrame:
    exploded = rings.withColumn("rayon_km", F.explode(F.lit(list(radii))))
    return exploded.filter(F.col("ring") <= F.col("rayon_km"))
