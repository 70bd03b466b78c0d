"""Top-N rows per group, and distributed ranking for tables too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName
from railreach.operators.joins import enrich
from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import checkpoint_and_measure

# Round to this many decimals before ranking, so floating-point summation order cannot break ties.
TIE_DECIMALS = 9


def top_per_group(
    frame: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Columns given by name sort ascending with nulls last. Spark also applies the limit before the
    shuffle, so skewed groups stay small.
    """
    window = Window.partitionBy(*keys).orderBy(*_build_sort_order(order_by))
    return frame.withColumn(position_col, F.row_number().over(window)).filter(
        F.col(position_col) <= limit
    )


def first_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order_by`.

    By default, rows are ordered by the non-key columns from left to right.
    """
    order_by = order_by or [f"`{name}`" for name in frame.columns if name not in keys]
    return top_per_group(frame, keys, order_by, 1, "_position").drop("_position")


def with_row_number(
    frame: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive 1-based row number as the first column.

    Numbering restarts for each group of the `within` columns, which must not be null.
    """
    numbered = _with_running_total(frame, order_by, within, F.lit(1))
    return numbered.select(F.col("_running").alias(output_col), *frame.columns)


def with_running_sum(
    frame: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of `value_col`, restarting per group as in `with_row_number`."""
    summed = _with_running_total(frame, order_by, within, value_col)
    return summed.select(*frame.columns, F.col("_running").alias(output_col))


def with_rank(
    frame: DataFrame, output_col: str, value: Column, within: Sequence[str]
) -> DataFrame:
    """Add a rank column: 1 plus the number of rows in the same group with a smaller `value`.

    Neither `value` nor the `within` columns may be null.
    """
    frame = checkpointed(frame.withColumn("_value", value))
    keys = [*within, "_value"]
    value_counts = frame.groupBy(*keys).agg(F.count("*").alias("_ties"))
    ranks = _with_running_total(value_counts, ["_value"], within, "_ties").selectExpr(
        *keys, f"_running - _ties + 1 AS {output_col}"
    )
    return enrich(frame, ranks, keys).drop("_value")


def with_percentiles(frame: DataFrame, **metrics: str) -> DataFrame:
    """Add a percentile rank column per metric: 100 * ascending rank / non-null count.

    Ties get their average rank, so 0, 0, 0, 5, 9 give 40, 40, 40, 80, 100. Only distinct values are
    ranked, in a single pass over all metrics.
    """
    rounded_metrics = {
        name: F.expr(f"round(double({expr}), {TIE_DECIMALS})")
        for name, expr in metrics.items()
    }
    output_columns = [*frame.columns, *metrics]
    frame = checkpointed(frame.withColumns(rounded_metrics))
    value_counts = (
        frame.unpivot([], list(metrics), "_metric", "_value")
        .dropna(subset="_value")
        .groupBy("_metric", "_value")
        .agg(F.count("*").alias("_ties"))
    )
    ranks = checkpoint_and_measure(
        _with_running_total(value_counts, ["_value"], ["_metric"], "_ties").selectExpr(
            "_metric",
            "_value",
            "(_running - (_ties - 1) / 2) * 100 / _total AS _percentile",
        )
    )
    for name in metrics:
        metric_ranks = ranks.frame.filter(f"_metric = '{name}'").selectExpr(
            f"_value {name}", "_percentile"
        )
        frame = enrich(frame, ranks.part(metric_ranks), name, "left")
        frame = frame.drop(name).withColumnRenamed("_percentile", name)
    return frame.select(*output_columns)


def _build_sort_order(order_by: Sequence[ColumnOrName]) -> list[Column]:
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def _with_running_total(
    frame: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str],
    weight: ColumnOrName,
) -> DataFrame:
    """Add the cumulative sum of `weight` as `_running` and its group total as `_total`.

    Rows are range-partitioned by sort order. Each partition computes a local cumulative sum and
    adds the totals of the preceding partitions as an offset.
    """
    order_by = _build_sort_order(order_by)
    measured = checkpoint_and_measure(frame)
    range_window = Window.partitionBy("_range", *within)
    local_sum = F.sum(weight).over(
        range_window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    if measured.tasks == 1:
        partitioned = measured.frame.coalesce(1).withColumn(
            "_range", F.spark_partition_id()
        )
        return partitioned.withColumns(
            {"_running": local_sum, "_total": F.sum(weight).over(range_window)}
        )

    # Range bounds are nondeterministic, so checkpoint to give both reads below the same partitions.
    partitioned = measured.frame.repartitionByRange(measured.tasks, *within, *order_by)
    partitioned = checkpointed(partitioned.withColumn("_range", F.spark_partition_id()))
    group_window = Window.partitionBy(*within)
    offsets = (
        partitioned.groupBy("_range", *within)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_range",
            *within,
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("_total"),
        )
    )
    with_offsets = enrich(
        partitioned.withColumn("_running", local_sum), offsets, ["_range", *within]
    )
    return with_offsets.withColumn("_running", F.col("_running") + F.col("_offset"))
