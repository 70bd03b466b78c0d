"""Greedy maximum coverage, selecting multiple sets per iteration.

The sequential greedy algorithm picks the set that covers the most uncovered elements. Marginal
gains never increase, so a set that outranks every set it shares an uncovered element with will be
picked before any of them, at exactly its current gain. Each iteration selects all such sets at
once. Sorting them by gain reproduces the sequential order, including ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.operators.frames import union_all
from railreach.operators.joins import enrich
from railreach.operators.ranking import with_row_number, with_running_sum
from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import MeasuredFrame, checkpoint_and_measure


def greedy_set_cover(elements: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Rank sets by marginal gain within each group defined by `group_keys`.

    `elements` has one row per element, with the distinct `sets` that contain it. The result has one
    row per `set` with a positive gain: its 1-based `position`, `size`, `gain`, and the cumulative
    number of elements `covered`. Ties are broken by ascending `set`.

    Elements that belong to the same sets are first aggregated into one weighted row, so iterations
    scale with the number of distinct set overlaps rather than the number of elements.
    """
    set_keys = [*group_keys, "set"]
    by_membership = elements.filter("size(sets) > 0").groupBy(
        *group_keys, F.array_sort("sets").alias("sets")
    )
    weighted = by_membership.agg(F.count("*").alias("weight"))
    uncovered = checkpointed(
        weighted.withColumn("row", F.monotonically_increasing_id())
    )
    sizes = gains = _compute_marginal_gains(uncovered, group_keys)
    selected_batches = [sizes.frame.limit(0)]
    while gains.rows:
        assigned = checkpointed(_with_best_set(uncovered, gains, group_keys))
        assigned_weights = assigned.groupBy(*set_keys, "gain").agg(
            F.sum("weight").alias("led")
        )
        selected = checkpoint_and_measure(
            assigned_weights.filter("led = gain").drop("led")
        )
        selected_batches.append(selected.frame)
        uncovered = enrich(
            assigned,
            selected.part(selected.frame.select(set_keys)),
            set_keys,
            "left_anti",
        )
        gains = _compute_marginal_gains(uncovered, group_keys)

    with_sizes = enrich(
        union_all(selected_batches),
        sizes.part(sizes.frame.toDF(*set_keys, "size")),
        set_keys,
    )
    ranked = with_row_number(
        with_sizes, "position", [F.desc("gain"), "set"], group_keys
    )
    return with_running_sum(ranked, "covered", "gain", ["position"], group_keys)


def _compute_marginal_gains(
    elements: DataFrame, group_keys: Sequence[str]
) -> MeasuredFrame:
    memberships = elements.select(*group_keys, "weight", F.explode("sets").alias("set"))
    return checkpoint_and_measure(
        memberships.groupBy(*group_keys, "set").agg(F.sum("weight").alias("gain"))
    )


def _with_best_set(
    elements: DataFrame, gains: MeasuredFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add the `set` with the highest `gain` among those that contain each row's elements."""
    memberships = elements.select("row", *group_keys, F.explode("sets").alias("set"))
    best_sets = (
        enrich(memberships, gains, [*group_keys, "set"])
        .groupBy("row")
        .agg(F.expr("min(struct(-gain AS loss, set)) AS best"))
        .selectExpr("row", "best.set", "-best.loss AS gain")
    )
    return elements.drop("set", "gain").join(best_sets, "row")
