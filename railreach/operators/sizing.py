"""DataFrame size statistics, used to choose broadcast joins and partition counts."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from railreach.operators.scratch import checkpointed, written

BROADCAST_BYTES_KEY = "spark.railreach.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.railreach.rowsPerTask"
_DEFAULTS = {BROADCAST_BYTES_KEY: 64 * 2**20, ROWS_PER_TASK_KEY: 1_000_000}

# Spark stores each row field in a slot of this size; strings and nested values take extra space.
_SLOT_BYTES = 8
_FIXED_WIDTH_TYPES = NumericType | BooleanType | DateType | TimestampType


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Read one of the size limits above from the session config, falling back to its default."""
    return int(spark.conf.get(config_key, str(_DEFAULTS[config_key])))


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame with its measured row count and in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int
    figures: dict[str, object] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """True if the DataFrame is small enough to broadcast."""
        return self.size_bytes <= get_size_limit(
            self.frame.sparkSession, BROADCAST_BYTES_KEY
        )

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame to use in a join, with a broadcast hint if it is small enough."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    @property
    def tasks(self) -> int:
        """The number of tasks needed to stay within the session's rows-per-task limit."""
        return max(
            1,
            math.ceil(
                self.rows / get_size_limit(self.frame.sparkSession, ROWS_PER_TASK_KEY)
            ),
        )

    def part(self, frame: DataFrame) -> MeasuredFrame:
        """Wrap a subset of these rows or columns, reusing this size as an upper bound."""
        return MeasuredFrame(frame, self.rows, self.size_bytes)

    def summary(self, frame: DataFrame) -> MeasuredFrame:
        """Wrap a possibly much smaller `part`, measuring it if this frame is too big to broadcast."""
        return self.part(frame) if self.is_small else checkpoint_and_measure(frame)

    def union(self, other: MeasuredFrame) -> MeasuredFrame:
        """Union both frames, summing their sizes instead of measuring again."""
        size_bytes = self.size_bytes + other.size_bytes
        return MeasuredFrame(
            self.frame.union(other.frame), self.rows + other.rows, size_bytes
        )


def checkpoint_and_measure(
    frame: DataFrame | MeasuredFrame, *, columnar: bool = False, **extra_metrics: str
) -> MeasuredFrame:
    """Checkpoint a DataFrame, computing its size and any extra SQL aggregates in the same pass.

    Large tables with many repeated values use far less disk space when `columnar` is set.
    """
    if isinstance(frame, MeasuredFrame):
        return frame
    row_bytes = _record_size_sql(
        {f"`{column.name}`": column.dataType for column in frame.schema}
    )
    aggregates = {
        "rows": "count(*)",
        "size_bytes": f"coalesce(sum({row_bytes}), 0)",
        **extra_metrics,
    }
    observation = Observation()
    metric_exprs = (F.expr(f"{value} AS {name}") for name, value in aggregates.items())
    materialized = (written if columnar else checkpointed)(
        frame.observe(observation, *metric_exprs)
    )
    metrics = dict(observation.get)
    measured = MeasuredFrame(
        materialized, metrics.pop("rows"), metrics.pop("size_bytes"), metrics
    )
    # Coalesce a small table so that few tasks read it, however many tasks produced it.
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        replace(measured, frame=materialized.coalesce(parallelism))
        if measured.is_small
        else measured
    )


def spread(frame: DataFrame | MeasuredFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before a step that is expensive per row.

    Spark sizes partitions by bytes, so it would otherwise run such a step in a single task.
    """
    measured = checkpoint_and_measure(frame)
    parallelism = measured.frame.sparkSession.sparkContext.defaultParallelism
    return (
        measured.frame.repartition(parallelism, *keys)
        if measured.tasks < parallelism
        else measured.frame
    )


def distinct_rows(frame: DataFrame) -> DataFrame:
    """Deduplicate narrow, mostly unique rows while limiting the number of rows per task.

    Such rows compress so well that Spark's byte-based sizing would give one task tens of millions.
    """
    measured = checkpoint_and_measure(frame, columnar=True)
    num_partitions = max(
        measured.tasks, frame.sparkSession.sparkContext.defaultParallelism
    )
    return measured.frame.repartition(num_partitions, *frame.columns).distinct()


def _record_size_sql(fields: dict[str, DataType], depth: int = 0) -> str:
    """Build SQL that estimates the byte size of a row, struct or array element with these fields."""
    terms = [f"{(len(fields) + 1) * _SLOT_BYTES}L"]
    for name, data_type in fields.items():
        if isinstance(data_type, StringType | BinaryType | MapType):
            terms.append(f"coalesce(octet_length(string({name})), 0)")
        elif isinstance(data_type, StructType):
            subfields = {
                f"{name}.`{subfield.name}`": subfield.dataType for subfield in data_type
            }
            terms.append(_record_size_sql(subfields, depth))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, _FIXED_WIDTH_TYPES
        ):
            terms.append(f"coalesce(array_size({name}), 0) * {_SLOT_BYTES}L")
        elif isinstance(data_type, ArrayType):
            item, total = f"item{depth}", f"total{depth}"
            merge_sql = f"({total}, {item}) -> {total} + "
            merge_sql += _record_size_sql({item: data_type.elementType}, depth + 1)
            terms.append(f"coalesce(aggregate({name}, 0L, {merge_sql}), 0)")
    return " + ".join(terms)
