"""Tests for parallel greedy set cover against a sequential reference implementation."""

import random
from collections import defaultdict

from railreach.operators.cover import greedy_set_cover
from railreach.tourism.queries import station_coverage_ranking
from railreach.tourism.sql import PAIRS_BY_RADIUS
from tests.support import to_records, rows, run_sql


def reference_greedy_coverage(memberships) -> list[tuple]:
    """Compute (group, position, set, size, gain, covered) rows from (group, set, element) rows."""
    groups = defaultdict(lambda: defaultdict(set))
    ranking = []
    for group, name, element in memberships:
        groups[group][name].add(element)
    for group, sets in sorted(groups.items()):
        covered = set()
        for position in range(1, len(sets) + 1):
            neg_gain, name = min(
                (-len(members - covered), name) for name, members in sets.items()
            )
            if not neg_gain:
                break
            covered |= sets[name]
            ranking.append(
                (group, position, name, len(sets[name]), -neg_gain, len(covered))
            )
    return ranking


def test_set_cover_matches_sequential_order_with_ties_and_duplicate_sets(
    spark, either_size
):
    rng = random.Random(1)
    elements = [(0, rng.sample("abcd", rng.randint(0, 2))) for _ in range(40)]
    elements += [(1, ["twin", "other twin"])] * 100 + [
        (1, ["x", "y"]),
        (1, ["y", "z"]),
        (1, ["z"]),
    ]
    df = spark.createDataFrame([*elements, (1, None)], "kind int, sets array<string>")
    ranked_df = greedy_set_cover(df, ["kind"])
    memberships = [
        (kind, name, n) for n, (kind, sets) in enumerate(elements) for name in sets
    ]
    columns = ["kind", "position", "set", "size", "gain", "covered"]
    assert rows(ranked_df.select(columns)) == reference_greedy_coverage(memberships)


def test_station_ranking_matches_sequential_reference_on_sample(spark, sample):
    pairs = to_records(
        run_sql(f"SELECT rayon_km, uic, poi_id FROM ({PAIRS_BY_RADIUS})", sample)
    )
    ranked_df = station_coverage_ranking(spark, sample)
    assert [dtype for _, dtype in ranked_df.dtypes] == ["int"] * 2 + ["string"] * 2 + [
        "bigint"
    ] * 3
    assert rows(ranked_df.drop("nom_gare")) == reference_greedy_coverage(
        pair.values() for pair in pairs
    )
