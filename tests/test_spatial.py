"""Tests for spatial joins and point clustering against brute-force pairwise comparison."""

import math
import random

from railreach.operators.linkage import cluster_points
from railreach.operators.spatial import (
    find_nearest_points,
    nearest_anchor_join,
    radius_join,
)
from tests import brute_force
from tests.support import assert_same_rows, rows

POINT_TYPE = "struct<lon: double, lat: double>"


def scattered(rng: random.Random, size: int) -> list[tuple[float, float]]:
    """Generate points in one city, across a country, and near the antimeridian and North Pole."""
    city = [(rng.gauss(2.3, 0.002), rng.gauss(48.8, 0.002)) for _ in range(size // 2)]
    country = [(rng.uniform(-5, 9), rng.uniform(42, 51)) for _ in range(size // 2)]
    edge_cases = [
        (rng.choice([-179.99, 179.99]), rng.uniform(-1, 1)),
        (rng.uniform(0, 90), 89.9),
    ]
    return city + country + edge_cases + [city[0]] * 3


def test_radius_join_finds_every_pair(spark, either_size):
    rng = random.Random(1)
    points = [(i, rng.gauss(0, 30), rng.gauss(0, 30)) for i in range(300)] + [
        (300, 25.0, 0.0)
    ]
    anchors = [(i, rng.gauss(0, 30), rng.gauss(0, 30)) for i in range(20)] + [
        (20, 0.0, 0.0)
    ]
    pairs_df = radius_join(
        spark.createDataFrame(points, "point int, x double, y double"),
        spark.createDataFrame(anchors, "anchor int, x double, y double"),
        25,
    )
    distances = [(p[0], a[0], math.dist(p[1:], a[1:])) for p in points for a in anchors]
    assert_same_rows(rows(pairs_df), [pair for pair in distances if pair[2] <= 25])


def test_nearest_anchor_has_no_distance_cap(spark, either_size):
    rng = random.Random(2)
    points = list(enumerate(scattered(rng, 200) + [(55.5, -21.1), (-61.5, 16.2)]))
    anchors = list(enumerate(scattered(rng, 40)))
    nearest_df = nearest_anchor_join(
        spark.createDataFrame(points, f"point int, geom {POINT_TYPE}"),
        "point",
        spark.createDataFrame(anchors, f"anchor int, geom {POINT_TYPE}"),
        "anchor",
    )
    expected = [
        (
            point,
            *min(
                (brute_force.geodesic_m(geom, anchor_geom), key)
                for key, anchor_geom in anchors
            ),
        )
        for point, geom in points
    ]
    assert_same_rows(rows(nearest_df.select("point", "distance_m", "anchor")), expected)


def test_nearest_anchor_join_keeps_points_when_anchors_are_empty(spark):
    points_df = spark.createDataFrame(
        [(1, (2.0, 48.0))], f"point int, geom {POINT_TYPE}"
    )
    anchors_df = spark.createDataFrame([], f"anchor int, geom {POINT_TYPE}")
    nearest_df = nearest_anchor_join(points_df, "point", anchors_df, "anchor")
    assert rows(nearest_df.select("point", "anchor", "distance_m")) == [(1, None, None)]


def test_find_nearest_points_handles_multiple_radii_per_anchor(spark, either_size):
    rng = random.Random(3)
    anchors = scattered(rng, 6) + [(2.0, 45.0)]
    # Points just inside and outside a radius, with distances that tie when rounded to metres.
    boundary_points = [(2.0, 45 + rng.uniform(99, 101) / 111_132) for _ in range(40)]
    points = list(enumerate(scattered(rng, 200) + boundary_points))
    circles = [
        (key, centre, radius)
        for key, centre in enumerate(anchors)
        for radius in (0, 100, 50_000, 30_000_000)[: 2 + key % 3]
    ]
    nearest_df = find_nearest_points(
        spark.createDataFrame(points, f"point int, geom {POINT_TYPE}"),
        "point",
        spark.createDataFrame(circles, f"anchor int, geom {POINT_TYPE}, radius_m int"),
        "anchor",
        limit=15,
    )

    expected = []
    for key, centre, radius in circles:
        distances = [
            (brute_force.geodesic_m(centre, geom), point) for point, geom in points
        ]
        within_radius = sorted(
            (math.floor(m + 0.5), point) for m, point in distances if m <= radius
        )
        expected += [
            (key, radius, n, *entry) for n, entry in enumerate(within_radius[:15], 1)
        ]
    assert (
        rows(nearest_df.select("anchor", "radius_m", "position", "distance", "point"))
        == expected
    )


def test_clusters_match_connected_components_of_close_pairs(spark, either_size):
    rng = random.Random(4)
    random_points = [
        (rng.choice("ab"), rng.uniform(-7, 7), rng.uniform(-7, 7)) for _ in range(300)
    ]
    # Dense diagonal line pairs with close bounding boxes: gaps just under and over the threshold.
    line_points = [
        (label, offset + side * gap / math.sqrt(2), offset - side * gap / math.sqrt(2))
        for label, gap in (("within", 0.9999), ("beyond", 1.0001))
        for side in (0, 1)
        for offset in (rng.random() for _ in range(60))
    ]
    points = [
        (key, *point)
        for key, point in enumerate(
            random_points + line_points + [random_points[0]] * 50
        )
    ]
    df = spark.createDataFrame(points, "key int, label string, x double, y double")

    close_pairs = [
        (a[0], b[0])
        for a in points
        for b in points
        if a[1] == b[1] and math.dist(a[2:], b[2:]) <= 1
    ]
    assignments = rows(cluster_points(df, "label", 1.0).select("key", "group"))
    assert len(assignments) == len(points)
    assert brute_force.group_by_label(assignments) == brute_force.components(
        close_pairs
    )
