"""Equi-joins for tables in which one key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import (
    ROWS_PER_TASK_KEY,
    MeasuredFrame,
    checkpoint_and_measure,
    get_size_limit,
)


def enrich(
    frame: DataFrame,
    side: DataFrame | MeasuredFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `side` to a large, possibly skewed `frame`: inner, left, left_semi or left_anti.

    `side` is measured first. If it is small it is broadcast and `frame` does not move. Otherwise
    both are shuffled, and the keys that would overload a task are split over several.
    """
    keys = [on] if isinstance(on, str) else list(on)
    side = checkpoint_and_measure(side)
    if side.is_small:
        return frame.join(side.lookup, keys, how)
    frame = checkpointed(frame)
    return _salted_join(
        frame,
        side.frame,
        _find_hot_keys(frame, keys, side.frame),
        _row_salt_seed(),
        how,
    )


def enrich_without_checkpoint(
    frame: DataFrame,
    side: DataFrame | MeasuredFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    row_key: Sequence[str],
    source: DataFrame,
) -> DataFrame:
    """`enrich` for a `frame` that is too bulky to be stored on its way.

    Hot keys are counted in its `source`, which is cheap to read and has each key about as often.
    Their rows are dealt by `row_key`, columns that tell them apart.
    """
    side = checkpoint_and_measure(side)
    if side.is_small:
        return frame.join(side.lookup, list(on), how)
    hot = _find_hot_keys(source, list(on), side.frame)
    return _salted_join(frame, side.frame, hot, F.xxhash64(*row_key), how)


def skew_inner_join(
    skewed: MeasuredFrame, other: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """An inner join of measured rows that may share a hot key with a table that has none.

    Few such rows are broadcast, so `other` does not move. Among many, hot keys are split as in
    `enrich`. Neither side is stored again. The order of the columns differs between the two.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if skewed.is_small:
        return other.join(skewed.lookup, keys)
    return _salted_join(
        skewed.frame,
        other,
        _find_hot_keys(skewed.frame, keys),
        _row_salt_seed(),
        "inner",
    )


class ReusableSkewJoin:
    """A table that a loop joins again and again, and in which one key may hold very many rows.

    A small one is broadcast. Otherwise each crowded key's rows are dealt into parts, once, and a
    row that meets the key is copied to all of them. Unlike `enrich`, joining starts no job.
    `rows_per_key` gives the most rows that will meet one key, and is called only for a large table.
    """

    def __init__(
        self,
        side: DataFrame,
        keys: Sequence[str],
        rows_per_key: Callable[[], int] = lambda: 1,
    ) -> None:
        self._side = checkpoint_and_measure(side)
        self._keys = list(keys)
        self._parts = None
        if not self._side.is_small:
            self._deal(
                max(
                    1,
                    get_size_limit(side.sparkSession, ROWS_PER_TASK_KEY)
                    // max(1, rows_per_key()),
                )
            )

    def join(self, frame: DataFrame, how: str = "inner") -> DataFrame:
        """The rows of `frame` with their partners in the table: an inner or a left join."""
        if self._parts is None:
            return frame.join(self._side.lookup, self._keys, how)
        copies = frame.join(self._parts.lookup, self._keys, "left").fillna({"_part": 0})
        return copies.join(self._side.frame, [*self._keys, "_part"], how).drop("_part")

    def _deal(self, rows_per_part: int) -> None:
        parts = F.ceil(F.count("*") / rows_per_part).alias("_parts")
        crowded = checkpoint_and_measure(
            self._side.frame.groupBy(*self._keys).agg(parts).filter("_parts > 1")
        )
        if crowded.rows:
            part = F.expr(
                "pmod(xxhash64(monotonically_increasing_id()), coalesce(_parts, 1))"
            )
            sized = enrich(self._side.frame, crowded, self._keys, "left")
            dealt = checkpointed(sized.withColumn("_part", part))
            self._side = self._side.part(dealt.drop("_parts"))
            self._parts = checkpoint_and_measure(
                dealt.filter("_parts > 1").select(*self._keys, "_part").distinct()
            )


def _row_salt_seed() -> Column:
    """A number that spreads even copies of one row.

    The rows must be stored, so that a task that runs again gives each the same number.
    """
    return F.xxhash64(F.monotonically_increasing_id())


def _salted_join(
    frame: DataFrame, side: DataFrame, hot_keys: DataFrame, dealer: Column, how: str
) -> DataFrame:
    keys = hot_keys.columns[:-1]
    salt, salts = (
        get_unused_column_name(name, frame, side) for name in ("_salt", "_salts")
    )
    hot = checkpoint_and_measure(hot_keys.toDF(*keys, salts))
    if hot.rows == 0:
        return frame.join(side, keys, how)

    count = F.coalesce(salts, F.lit(1))
    salted = frame.join(hot.lookup, keys, "left").withColumn(
        salt, F.pmod(dealer, count)
    )
    copies = side.join(hot.lookup, keys, "left").withColumn(
        salt, F.explode(F.sequence(F.lit(0), count - 1))
    )
    return salted.drop(salts).join(copies.drop(salts), [*keys, salt], how).drop(salt)


def get_unused_column_name(name: str, *frames: DataFrame) -> str:
    """A name for a helper column that none of the frames has."""
    taken = {column.lower() for frame in frames for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def _find_hot_keys(
    frame: DataFrame, keys: list[str], side: DataFrame | None = None
) -> DataFrame:
    """The keys whose rows, joined with any `side`, exceed one task, and the tasks they need."""
    rows = frame.groupBy(*keys).agg(F.count("*").alias("_rows"))
    load = F.col("_rows") / get_size_limit(frame.sparkSession, ROWS_PER_TASK_KEY)
    if side is not None:
        rows = rows.join(
            side.groupBy(*keys).agg(F.count("*").alias("_partners")), keys, "left"
        )
        load *= F.coalesce("_partners", F.lit(1))
    salts = F.least(F.ceil(load), F.col("_rows")).alias("_salts")
    return rows.select(*keys, salts).filter(F.col("_salts") > 1)
