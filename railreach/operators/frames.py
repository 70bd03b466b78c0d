"""Helpers for composing DataFrames and running independent jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Result = TypeVar("Result")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def with_columns_no_pushdown(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown through them.

    Use this for expensive expressions that later steps filter or join on. Spark pushes a filter
    below a projection by inlining the expression at every reference to the column, so a JSON body
    would be parsed once per predicate. Wrapping the columns in a generator prevents this.
    """
    passthrough_columns = [f"`{name}`" for name in frame.columns if name not in columns]
    generator_expr = f"inline(array(struct({', '.join(columns)})))"
    return frame.withColumns(columns).selectExpr(*passthrough_columns, generator_expr)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run steps that trigger Spark jobs concurrently and return their results in order.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
