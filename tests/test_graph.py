"""Tests for single-block and multi-block graph operators against reference algorithms."""

import random

import pytest

from railreach.operators.graph import connected_components, pagerank, shortest_paths
from railreach.operators.joins import ReusableSkewJoin
from railreach.operators.sizing import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from tests import brute_force
from tests.support import assert_same_rows, rows, session_settings


def random_links(
    seed: int, num_nodes: int, num_edges: int
) -> list[tuple[str, str, float]]:
    rng = random.Random(seed)
    nodes = [f"n{i}" for i in range(num_nodes)]
    return [
        (*rng.choices(nodes, k=2), float(rng.randrange(9))) for _ in range(num_edges)
    ]


def test_connected_components_on_chain_star_and_sparse_graphs(spark, either_size):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(150)]
    star = [("hub", f"s{i}") for i in range(80)]
    sparse = [edge[:2] for edge in random_links(1, 60, 35)] + [("alone", "alone")]
    edges = chain + star + sparse + sparse
    actual = rows(
        connected_components(spark.createDataFrame(edges, "src string, dst string"))
    )
    assert brute_force.group_by_label(actual) == brute_force.components(edges)
    assert len(actual) == len(dict(actual))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_spreads_hot_key_across_partitions(spark, how):
    edges_df = spark.range(900).selectExpr(
        "if(id < 800, 0, id) AS node", "id % 50 AS dst"
    )
    probe_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (850, "c"), (7, "d"), (None, "e")]
    )
    probe_df = probe_df.toDF("node", "walker")
    shuffle_settings = {
        BROADCAST_BYTES_KEY: "0",
        ROWS_PER_TASK_KEY: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_settings):
        joined_df = ReusableSkewJoin(edges_df, ["node"], lambda: 2).join(probe_df, how)
        assert rows(joined_df) == rows(probe_df.join(edges_df, "node", how))
        partition_sizes = rows(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    assert max(count for _, count in partition_sizes) < 2 * 800 / 4


def test_shortest_paths(spark, either_size):
    hub_edges = [("n1", f"spoke{i}", float(i % 7)) for i in range(60)]
    edges = random_links(2, 30, 90) + hub_edges
    origins = ["n0", "n1", "unlinked"]
    paths_df = shortest_paths(
        spark.createDataFrame(edges, "src string, dst string, length double"),
        spark.createDataFrame(origins, "string").toDF("origin"),
    )
    expected = [
        (origin, *node_distance)
        for origin in origins
        for node_distance in brute_force.shortest_distances(edges, origin).items()
    ]
    assert_same_rows(rows(paths_df), expected)


def test_pagerank_with_dangling_nodes(spark, either_size):
    nodes = [f"n{i}" for i in range(45)]
    edges = [
        (src, dst, weight + 1)
        for src, dst, weight in random_links(3, 40, 150)
        if src < "n2"
    ]
    edges += [("n0", node, 1.0) for node in nodes]
    ranks_df = pagerank(
        spark.createDataFrame(nodes, "string").toDF("node"),
        spark.createDataFrame(edges, "src string, dst string, weight double"),
        tolerance=1e-9,
    )
    assert dict(rows(ranks_df)) == pytest.approx(
        brute_force.pagerank(nodes, edges), rel=1e-6
    )
