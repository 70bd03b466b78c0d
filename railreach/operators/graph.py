"""Connected components, shortest paths and PageRank over an edge table (`src`, `dst`).

Each algorithm iterates joins and aggregations until convergence, regardless of graph depth.
High-degree nodes do not skew tasks: their incoming values are partially aggregated before the
shuffle, and their outgoing edges are salted across tasks. Iterations are batched into jobs, and
each job's result is checkpointed before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.operators.joins import ReusableSkewJoin, enrich
from railreach.operators.sizing import MeasuredFrame, checkpoint_and_measure

_STEPS_PER_JOB = 5


def connected_components(edges: DataFrame | MeasuredFrame) -> DataFrame:
    """Return each `node` with the `root` that identifies its connected component.

    Edges are treated as undirected. Add a self-loop to include an isolated node in the result.
    Each iteration applies star contraction, until no edges remain between distinct roots.
    """
    if isinstance(edges, DataFrame):
        edges = checkpoint_and_measure(edges.select("src", "dst").distinct())
    components = roots = _find_star_roots(edges)
    while True:
        contracted = _replace_with_roots(
            _replace_with_roots(edges.frame, "src", roots), "dst", roots
        )
        edges = checkpoint_and_measure(contracted.filter("src != dst").distinct())
        if edges.rows == 0:
            return components.frame
        roots = _find_star_roots(edges)
        components = checkpoint_and_measure(
            _replace_with_roots(components.frame, "root", roots)
        )


def _find_star_roots(edges: MeasuredFrame) -> MeasuredFrame:
    """Find each `node`'s `root` by pointer jumping along minimum neighbours.

    Nodes are ordered by hash, which keeps chains short regardless of how IDs are assigned.
    """
    endpoints = edges.frame.select(
        F.explode(F.array("src", "dst")).alias("node"), "src", "dst"
    )
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(column).alias("hash"), F.col(column).alias("id"))
            for column in ("src", "dst")
        )
    )
    parents = checkpoint_and_measure(
        endpoints.groupBy("node").agg(F.min(min_endpoint)["id"].alias("root"))
    )
    while True:
        ancestors = _replace_with_roots(parents.frame, "root", parents).withColumn(
            "before", F.col("root")
        )
        ancestors = checkpoint_and_measure(
            _replace_with_roots(ancestors, "root", parents),
            moved="count_if(root != before)",
        )
        parents = ancestors.part(ancestors.frame.select("node", "root"))
        if ancestors.figures["moved"] == 0:
            return parents


def _replace_with_roots(df: DataFrame, column: str, roots: MeasuredFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots, leaving unmatched nodes unchanged."""
    joined = enrich(df, roots.part(roots.frame.toDF(column, "_root")), column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the shortest `distance` from each `origin` to every reachable `node`.

    Edges are directed and must have a non-negative `length`. Each iteration relaxes only the edges
    leaving the frontier: the (origin, node) pairs whose distance improved in the previous one.
    """
    out_edges = edges.selectExpr(
        "src node", "true moves", "dst", "double(length) length"
    )
    edge_join = ReusableSkewJoin(
        out_edges, ["node", "moves"], rows_per_key=origins.count
    )
    distances = origins.selectExpr(
        "origin", "origin AS node", "0d AS distance", "true AS is_new"
    )
    while True:
        for _ in range(_STEPS_PER_JOB):
            # Keep every (origin, node) pair, and duplicate frontier pairs to join them to edges.
            expand_flag = F.expr(
                "explode(if(is_new, array(false, true), array(false)))"
            )
            distances = (
                edge_join.join(distances.withColumn("moves", expand_flag), "left")
                .selectExpr(
                    "origin",
                    "coalesce(dst, node) AS node",
                    "distance + coalesce(length, 0) AS reached",
                    "if(moves, NULL, distance) AS known",
                )
                .groupBy("origin", "node")
                .agg(
                    F.expr("min(reached) AS distance"),
                    F.expr("NOT min(reached) <=> min(known) AS is_new"),
                )
            )
        checkpoint = checkpoint_and_measure(distances, frontier="count_if(is_new)")
        if not checkpoint.figures["frontier"]:
            return checkpoint.frame.drop("is_new")
        distances = checkpoint.frame


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank of each `node` as `rank`, normalized to sum to 1.

    With probability `damping`, a random walk follows an edge in proportion to its `weight`.
    Otherwise, or at a dangling node, it teleports to a random node. Rank is proportional to the
    expected visits when one walk starts at every node and stops at its first teleport. Each
    iteration shrinks the error in visits by a factor of `damping`, so their change bounds the
    error. Iteration stops once that bound is within `tolerance` relative to the total visits.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    transitions = enrich(edges, out_weights, "src").selectExpr(
        "src", "dst", "weight / leaving"
    )
    # Zero-weight self-loops keep every node in the result and carry its `before` value forward.
    edge_join = ReusableSkewJoin(
        nodes.selectExpr("node", "node AS dst", "0d AS share").union(transitions),
        ["node"],
    )
    visits = nodes.select("node", F.lit(1 / (1 - damping)).alias("visits"))
    num_steps = 2 * _STEPS_PER_JOB
    while True:
        visits = visits.withColumn("before", F.col("visits"))
        for _ in range(num_steps):
            visits = (
                edge_join.join(visits)
                .groupBy("dst")
                .agg(
                    F.expr(f"1 + {damping}d * sum(visits * share)"),
                    F.expr("max(if(node = dst, before, NULL))"),
                )
                .toDF("node", "visits", "before")
            )
        checkpoint = checkpoint_and_measure(
            visits, total="sum(visits)", change="sum(abs(visits - before))"
        )
        visits = checkpoint.frame
        total = checkpoint.figures["total"]
        delta = checkpoint.figures["change"]
        if not checkpoint.rows or delta * damping**num_steps <= tolerance * total * (
            1 - damping**num_steps
        ):
            return visits.select("node", (F.col("visits") / F.lit(total)).alias("rank"))
