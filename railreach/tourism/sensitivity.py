"""Sensitivity analysis of station ranks with respect to the score weights.

Evaluates every weight combination on a grid. Scores are scaled to tenths and weights to grid steps,
so totals are integers and ties are exact. With only about 20,000 possible totals, ranks can be
computed from a bounded-size histogram instead of sorting the stations for each combination.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railreach.functions.rounding import whole
from railreach.operators.joins import enrich
from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import spread
from railreach.tourism.scores import HIGH_SCORE_THRESHOLD, SCORE_WEIGHTS

WEIGHT_STEPS = 20

_SCORE_SCALE = 10


def compute_rank_sensitivity(
    scores: DataFrame,
    base_weights: Mapping[str, float] = SCORE_WEIGHTS,
    steps: int = WEIGHT_STEPS,
) -> DataFrame:
    """Compute each station's base rank and its best, median and worst rank over the weight grid.

    A weighting assigns each score in `base_weights` a positive multiple of `1 / steps`, summing
    to 1. Null scores are treated as 0, and stations with equal totals share a rank. For an even
    number of ranks, the median is the better of the middle two. `nb_above_70` counts the weightings
    for which the total exceeds 70.
    """
    score_cols = list(base_weights)
    base_weighting = _encode_weighting(base_weights, steps)
    scaled_scores = {
        name: F.coalesce(whole(F.col(name) * _SCORE_SCALE), F.lit(0))
        for name in score_cols
    }
    stations = checkpointed(
        scores.select("uic", "nom_gare", *score_cols).withColumns(scaled_scores)
    )
    # Stations with identical scores have identical ranks, so deduplicate before expanding the grid.
    profiles = spread(
        stations.groupBy(*score_cols).agg(F.count("*").alias("stations")), *score_cols
    )
    totals = _expand_weight_grid(profiles, score_cols, steps)

    rank_window = Window.partitionBy("weighting").orderBy(F.desc("total"))
    rank = F.sum("ties").over(rank_window) - F.col("ties") + 1
    ranks = (
        totals.groupBy("weighting", "total")
        .agg(F.sum("stations").alias("ties"))
        .select("weighting", "total", rank.cast("int").alias("rank"))
    )
    summary = (
        enrich(totals, ranks, ["weighting", "total"])
        .groupBy(*score_cols)
        .agg(
            F.expr(f"max(if(weighting = {base_weighting}, rank, NULL)) AS base_rank"),
            F.expr("sort_array(collect_list(rank)) AS ranks"),
            F.expr(
                f"int(count_if(total > {HIGH_SCORE_THRESHOLD * _SCORE_SCALE * steps})) AS nb_high"
            ),
        )
        .selectExpr(
            *(*score_cols, "base_rank", "ranks[0] AS best_rank"),
            "ranks[int((size(ranks) - 1) div 2)] AS median_rank",
            "element_at(ranks, -1) AS worst_rank",
            f"nb_high AS nb_above_{HIGH_SCORE_THRESHOLD}",
        )
    )
    return enrich(stations, summary, score_cols).drop(*score_cols)


def _expand_weight_grid(
    profiles: DataFrame, score_cols: list[str], steps: int
) -> DataFrame:
    """Explode each row into one row per weighting, with its `total` and integer `weighting` ID.

    Each weight takes every value that leaves at least one step for each remaining weight.
    """
    grid = profiles.selectExpr(
        "*", "0L AS weighting", "0L AS total", f"{steps} AS unspent"
    )
    for i, name in enumerate(score_cols):
        num_remaining = len(score_cols) - i - 1
        weight_expr = (
            f"explode(sequence(1, unspent - {num_remaining}))"
            if num_remaining
            else "unspent"
        )
        grid = grid.withColumn("weight", F.expr(weight_expr)).selectExpr(
            *profiles.columns,
            f"weighting * {steps + 1} + weight AS weighting",
            f"total + weight * {name} AS total",
            "unspent - weight AS unspent",
        )
    return grid.drop("unspent")


def _encode_weighting(weights: Mapping[str, float], steps: int) -> int:
    """Encode `weights` as the integer `weighting` ID used by `_expand_weight_grid`."""
    digits = [round(weight * steps) for weight in weights.values()]
    is_on_grid = all(
        map(math.isclose, digits, (weight * steps for weight in weights.values()))
    )
    if not is_on_grid or sum(digits) != steps or min(digits) < 1:
        raise ValueError(
            f"Base weights must be positive multiples of 1/{steps} that add up to 1."
        )
    return sum(
        digit * (steps + 1) ** power for power, digit in enumerate(reversed(digits))
    )
