"""Lead and running-maximum window functions for heavily skewed groups.

A window over a whole group runs in a single task. To avoid this, each group is bucketed by the
upper 16 bits of its 32-bit order column, giving at most 65,536 rows per bucket and 65,536 buckets
per group. One window runs within each bucket, and a second over per-bucket summaries propagates
values across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railreach.operators.joins import get_unused_column_name

_PARTITION_BITS = 16


def with_lead_and_prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    lead_cols: Mapping[str, str],
    prior_max_cols: Mapping[str, str],
) -> DataFrame:
    """Add lead and prior-maximum columns per group. Both mappings are output name to input column.

    `lead_cols` take the next row's value and are null in the last row. `prior_max_cols` take the
    maximum over all preceding rows and are null until a non-null value precedes them. `keys` and
    the integer `order_col` must not be null, and `order_col` must be unique within each group.

    Pass only columns that are used downstream, or the input is computed twice instead of once.
    """
    bucket_col, boundary_col = (
        get_unused_column_name(name, df) for name in ("_part", "_carried")
    )
    bucket_keys = [*keys, bucket_col]
    # Filter nulls explicitly. Otherwise Spark adds null checks to only one side of the join, which
    # prevents the two sides from sharing a scan and shuffles.
    not_null_filter = " AND ".join(
        f"`{name}` IS NOT NULL" for name in [*bucket_keys, order_col]
    )
    bucketed = df.withColumn(bucket_col, F.shiftright(order_col, _PARTITION_BITS))
    partitioned = bucketed.filter(not_null_filter).repartition(*bucket_keys)
    boundaries = _compute_boundary_values(
        partitioned, keys, bucket_col, order_col, lead_cols, prior_max_cols
    ).toDF(*bucket_keys, boundary_col)

    bucket_window = Window.partitionBy(*bucket_keys).orderBy(order_col)
    boundary = F.col(boundary_col)
    is_last = F.lead(order_col).over(bucket_window).isNull()
    new_columns = {
        name: F.when(is_last, boundary[name]).otherwise(
            F.lead(column).over(bucket_window)
        )
        for name, column in lead_cols.items()
    }
    for name, column in prior_max_cols.items():
        new_columns[name] = F.greatest(
            boundary[name], _prior_max(F.col(column), bucket_window)
        )
    return partitioned.join(boundaries.hint("merge"), bucket_keys, "left").select(
        *df.columns, *(value.alias(name) for name, value in new_columns.items())
    )


def _compute_boundary_values(
    partitioned: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_col: str,
    lead_cols: Mapping[str, str],
    prior_max_cols: Mapping[str, str],
) -> DataFrame:
    """Return a struct per bucket of the next bucket's first values and earlier buckets' maxima.

    Groups with a single bucket are omitted.
    """
    # Selecting the whole first row prevents column pruning on this side. Both sides of the join
    # then reuse the same shuffle, so the input is computed only once.
    first_row = F.min_by(F.struct(*partitioned.columns), order_col)
    bucket_summary = F.struct(
        *(first_row[column].alias(name) for name, column in lead_cols.items()),
        *(F.max(column).alias(name) for name, column in prior_max_cols.items()),
    )
    values_col, multi_bucket_col = (
        get_unused_column_name(name, partitioned) for name in ("_own", "_several")
    )
    summaries = partitioned.groupBy(*keys, bucket_col).agg(
        bucket_summary.alias(values_col)
    )

    group_window = Window.partitionBy(*keys).orderBy(bucket_col)
    boundary_values = F.struct(
        *(
            F.lead(F.col(values_col)[name]).over(group_window).alias(name)
            for name in lead_cols
        ),
        *(
            _prior_max(F.col(values_col)[name], group_window).alias(name)
            for name in prior_max_cols
        ),
    )
    adjacent_bucket = F.coalesce(
        F.lag(bucket_col).over(group_window), F.lead(bucket_col).over(group_window)
    )
    boundaries = summaries.withColumns(
        {values_col: boundary_values, multi_bucket_col: adjacent_bucket.isNotNull()}
    )
    return boundaries.filter(multi_bucket_col).select(*keys, bucket_col, values_col)


def _prior_max(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
