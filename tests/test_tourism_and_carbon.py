"""Tests for proximity, tourism scores and emissions against hand-calculated values."""

from railreach.carbon.matrix import compare_busiest
from railreach.tourism import proximity, scores
from tests.support import rows

STATION_SCHEMA = "gare_key bigint, uic string, latitude double, longitude double"


def make_pairs_north_of_station(spark, *pois):
    """Build proximity pairs for one station from (degrees north of it, delimited types) POI tuples."""
    poi_rows = [
        (str(i), 46.6 + lat_offset, 2.5, poi_types)
        for i, (lat_offset, poi_types) in enumerate(pois)
    ]
    pois_df = spark.createDataFrame(
        poi_rows, ["poi_id", "latitude", "longitude", "type"]
    )
    station_df = spark.createDataFrame([(1, "u", 46.6, 2.5)], STATION_SCHEMA)
    return proximity.build_proximity_pairs(station_df, proximity.sights(pois_df))


def test_radius_flags_use_rounded_distance_and_max_radius_uses_unrounded(spark):
    pairs_df = make_pairs_north_of_station(
        spark, *((lat_offset, "") for lat_offset in (0.01, 0.01799, 0.04, 0.449663))
    )
    assert dict(rows(pairs_df.select("distance_km", "dans_2km"))) == {
        1.112: 1,
        2.0: 1,
        4.448: 0,
    }


def test_poi_family_defaults_to_other_only_when_no_family_matches(spark):
    pairs_df = make_pairs_north_of_station(
        spark, (0.1, "Museum; Hotel"), (0.1, "Hotel"), (0.3, None)
    )
    assert [row[2:] for row in rows(proximity.count_pois_by_radius(pairs_df))] == [
        (20, 2, 2),
        (50, 3, 2),
    ]
    max_radius_counts_df = (
        proximity.count_pois_by_family(pairs_df)
        .filter("rayon_km = 50")
        .select("famille", "nb_poi")
    )
    assert rows(max_radius_counts_df) == [("Autre", 2), ("Musees & culture", 1)]


def test_tourism_score_normalizes_poi_count_by_department_mean(spark):
    stations_df = spark.createDataFrame(
        list(zip("abcd", "AAAB")), ["uic", "departement"]
    )
    poi_counts_df = spark.createDataFrame(
        [("b", 5, 2, 1), ("c", 5, 6, 3), ("d", 20, 9, 9)],
        ["uic", "rayon_km", "nb_poi", "nb_familles"],
    )
    scored_df = scores.score_tourism(stations_df, poi_counts_df)
    assert [row[4:] for row in rows(scored_df)] == [
        (4, 0, 37.5),
        (4, 0.5, 75),
        (4, 1.5, 100),
        (2.5, 0, 37.5),
    ]


def test_carbon_matrix_puts_busier_station_first_and_drops_short_trips(spark):
    station_rows = [
        (1, "south", 45.7606, 4.8594, "S", 10),
        (2, "north", 48.8443, 2.3744, "N", 30),
        (3, "suburb", 48.9, 2.4, None, 20),
        (4, "quiet", 43.0, 1.0, "Q", 0),
    ]
    stations_df = spark.createDataFrame(
        station_rows, f"{STATION_SCHEMA}, nom_gare string, voyageurs bigint"
    )
    first, second = rows(compare_busiest(stations_df, size=3))
    assert first[:6] == (2, "north", "N", 1, "south", "S")
    assert first[6:] == (390.7, 468.8, 2.81, 90.49, 107.83, 87.67, 105.02, 3.51)
    assert (second[1], second[4]) == ("suburb", "south")
