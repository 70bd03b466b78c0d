"""Bucketed and partitioned table layouts for efficient access by key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railreach.operators.sizing import ROWS_PER_TASK_KEY, get_size_limit


@dataclass(frozen=True)
class TableLayout:
    """A table layout, bucketed or partitioned by `key` and sorted by `order` within each file.

    If `buckets` is set, the key is hashed into that many buckets. Tables with the same key and
    bucket count can then be joined and grouped on it without a shuffle, and an equality filter
    reads a single bucket. Otherwise the table is partitioned by the key, which suits a
    low-cardinality key such as a date.
    """

    key: str
    order: Sequence[str] = ()
    buckets: int | None = None

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by key if bucketed. Spark splits a skewed bucket across several tasks."""
        return df.hint("rebalance", self.buckets, self.key) if self.buckets else df

    def write(self, df: DataFrame, path: str, name: str) -> None:
        """Write the output of `gathered`. Bucketed data is registered as external table `name`."""
        if self.buckets:
            writer = df.write.bucketBy(self.buckets, self.key).sortBy(
                self.key, *self.order
            )
            writer.saveAsTable(name, format="parquet", path=path)
        else:
            sorted_df = df.sortWithinPartitions(self.key, *self.order)
            sorted_df.write.partitionBy(self.key).parquet(path)

    def read(
        self, spark: SparkSession, path: str, name: str, schema: StructType
    ) -> DataFrame:
        """Read the table, re-registering a bucketed one in case the catalog is not persistent."""
        if not self.buckets:
            return spark.read.schema(schema).parquet(path)
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({self.key}) SORTED BY ({", ".join([self.key, *self.order])})
            INTO {self.buckets} BUCKETS LOCATION {{path}}""",
            path=path,
        )
        return spark.table(name)

    def is_lopsided(self, df: DataFrame) -> bool:
        """Return True if the largest bucket is skewed enough to cause a straggler task."""
        bucket_sizes_df = df.groupBy(
            F.pmod(F.hash(self.key), F.lit(self.buckets))
        ).count()
        max_bucket_rows, total_rows = (
            bucket_sizes_df.agg(F.max("count"), F.sum("count")).fillna(0).first()
        )
        return max_bucket_rows > max(
            4 * total_rows / self.buckets,
            get_size_limit(df.sparkSession, ROWS_PER_TASK_KEY),
        )


def compute_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return enough buckets to use every core and stay within the rows-per-task limit.

    The count is rounded up to a power of two so that it stays stable as a table grows slowly.
    """
    min_buckets = max(
        spark.sparkContext.defaultParallelism,
        row_count / get_size_limit(spark, ROWS_PER_TASK_KEY),
    )
    return 2 ** math.ceil(math.log2(min_buckets))
