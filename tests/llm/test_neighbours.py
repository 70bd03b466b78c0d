"""Test nearest neighbour search against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from railreach.llm.kd_tree import SpacePartitioner, KdTree
from railreach.llm.neighbours import chi_square_quantile, find_nearest_neighbours
from railreach.operators.sizing import ROWS_PER_TASK_KEY
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, rows, session_settings


def vectors(spark, records):
    return with_conflicting_columns(
        table(spark, records, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    )


@pytest.mark.parametrize("count", [1, 64, 65, 1000])
def test_kd_tree_yields_all_points_nearest_first(count):
    points = np.random.default_rng(count).integers(0, 6, (count, 3)).astype(float)
    distances = ((points - 1.5) ** 2).sum(axis=1)
    unvisited = np.ones(count, bool)
    for batch, max_distance in KdTree(points).nearest_first(np.full(3, 1.5)):
        assert unvisited[batch].all()
        unvisited[batch] = False
        assert (
            distances[batch].max()
            == max_distance
            <= distances[unvisited].min(initial=math.inf)
        )
    assert not unvisited.any()


@pytest.mark.parametrize("sampled", [0, 1, 5, 400])
def test_cell_pruning_keeps_all_points_within_radius(sampled):
    rng = np.random.default_rng(sampled)
    points = rng.integers(0, 9, (400, 4)).astype(float)
    squared_radii = rng.integers(0, 9, 400)
    partitioner = SpacePartitioner(points[:sampled], depth=6)
    cell_ids = partitioner.homes(points)
    probes = [*zip(*partitioner.around(points, squared_radii))]
    probes += enumerate(cell_ids)
    near_pairs = np.nonzero(
        ((points[:, None] - points) ** 2).sum(axis=2) <= squared_radii[:, None]
    )
    assert {*zip(near_pairs[0], cell_ids[near_pairs[1]])} <= {*probes}
    assert len({*probes}) == len(probes) <= 16 * len(points)


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in [(0.95, 1), (0.95, 12), (0.99, 7)]]
    assert actual == pytest.approx([3.841, 21.026, 18.475], abs=1e-3)


@pytest.mark.parametrize("spread", [0.1, 5.0], ids=["clustered", "scattered"])
def test_recall_across_multiple_shards(spark, spread):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 48)).repeat(100, 0) + spread * rng.normal(
        size=(3000, 48)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    vectors_df = vectors(spark, enumerate(points.tolist()))
    with session_settings(spark, {ROWS_PER_TASK_KEY: "50000"}):
        actual = rows(
            find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 30 = 0"))
        )
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 3000, 30) for r in range(1, 6)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [cosines[row[0], row[2]] for row in actual]
    )
    assert (
        np.mean(
            [
                neighbour in np.argsort(-cosines[query])[:5]
                for query, _, neighbour, _ in actual
            ]
        )
        >= 0.95
    )


def test_handles_oversized_cell_and_skewed_query_key(spark):
    points = np.random.default_rng(2).normal(size=(400, 4))
    records = [*enumerate(points.tolist()), *[(0, points[0].tolist())] * 200]
    vectors_df = vectors(
        spark, records + [(vec_id, points[0].tolist()) for vec_id in range(900, 920)]
    )
    with session_settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        queries_df = vectors_df.filter("vec_id IN (0, 919)")
        actual = rows(
            find_nearest_neighbours(vectors_df, queries_df, k=3, sample_rows=4)
        )
    assert [(row[0], row[2]) for row in actual] == [
        (0, 900),
        (0, 901),
        (0, 902),
        *[(919, 0)] * 3,
    ]


def test_handles_ties_and_edge_case_vectors(spark, either_size):
    duplicates = [(vec_id, [2.0, 0.0]) for vec_id in range(300, 100, -1)]
    invalid = [[0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0], None, []]
    outliers = [
        (20, [1e200, 0.0, 0.0]),
        (21, [1e-200, 1e-200, 0.0]),
        (22, [1.0] * 5000),
    ]
    vectors_df = vectors(
        spark,
        [*duplicates, *enumerate(invalid), *outliers, (None, [1.0, 0.0]), outliers[0]],
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 30 OR vec_id = 102"), k=3
    )
    expected = [(102, 1, 101, 1.0), (102, 2, 103, 1.0), (102, 3, 104, 1.0)]
    expected += [(20, 1, 21, 0.5**0.5), (21, 1, 20, 0.5**0.5), (21, 2, 20, 0.5**0.5)]
    assert_same_rows(rows(result_df), expected)


def test_empty_tables(spark):
    single_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert [
        rows(find_nearest_neighbours(*pair))
        for pair in [(empty_df, single_df), (single_df, empty_df)]
    ] == [[], []]
