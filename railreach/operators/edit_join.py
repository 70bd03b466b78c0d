"""Fuzzy string matching by edit distance, implemented as an equi-join on blocking keys.

Each name is split into segments of near-equal length. A text within k edits differs in at most k
segments and contains the rest unchanged, possibly shifted. Names are therefore indexed by every
combination of all but k segments, and texts probe each combination at every possible shift. A pair
becomes a candidate only if it matches on several segments, so a common prefix does not cause a
join explosion. This is the partition scheme of Pass-Join (Li, Deng, Wang and Feng 2011), with
multiple segments per key.
"""

from __future__ import annotations

from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.operators.joins import enrich
from railreach.operators.sizing import spread

_SEGMENTS_PER_KEY = 3


def edit_distance_join(texts: DataFrame, names: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct `text` and `name` pairs within `max_edits`, with their edit `distance`.

    An edit inserts, deletes or replaces one code point. Nulls never match.
    """
    probe_keys = _build_blocking_keys(
        texts, "text", _get_segment_layouts(max_edits, shifted=True)
    ).distinct()
    index_keys = _build_blocking_keys(
        names, "name", _get_segment_layouts(max_edits, shifted=False)
    )
    return (
        enrich(index_keys, probe_keys, "key")
        .select(
            "text", "name", F.levenshtein("text", "name", max_edits).alias("distance")
        )
        .filter("distance >= 0")
        .distinct()
    )


def _get_segment_layouts(max_edits: int, shifted: bool) -> list[tuple[int, ...]]:
    """Enumerate the possible positions of a name's unchanged segments within a text.

    Each layout holds the segment count and the length difference (text minus name), followed by
    the index and shift of each segment in the key.
    """
    num_segments = max_edits + _SEGMENTS_PER_KEY
    max_shift = max_edits if shifted else 0
    layouts = set()
    for edited_segments in combinations(range(num_segments), max_edits):
        for length_deltas in product(
            range(-max_shift, max_shift + 1), repeat=max_edits
        ):
            if sum(map(abs, length_deltas)) <= max_shift:
                delta_by_segment = dict(zip(edited_segments, length_deltas))
                shifts = enumerate(
                    accumulate(
                        delta_by_segment.get(index, 0) for index in range(num_segments)
                    )
                )
                unchanged = (
                    value
                    for pair in shifts
                    if pair[0] not in delta_by_segment
                    for value in pair
                )
                layouts.add((num_segments, sum(length_deltas), *unchanged))
    return sorted(layouts)


def _build_blocking_keys(
    df: DataFrame, column: str, layouts: list[tuple[int, ...]]
) -> DataFrame:
    """Return the column's distinct values with one blocking `key` per layout."""

    def build_segment_expr(position: int) -> str:
        index = f"layout[{2 + 2 * position}]"
        shift = f"layout[{3 + 2 * position}]"
        start, end = (
            f"int(({index} + {offset}) * bigint(size) div layout[0])"
            for offset in (0, 1)
        )
        return f"substr({column}, {start} + {shift} + 1, {end} - {start})"

    index_exprs = (
        f"layout[{2 + 2 * position}]" for position in range(_SEGMENTS_PER_KEY)
    )
    hash_args = ", ".join(
        ["size", *index_exprs, *map(build_segment_expr, range(_SEGMENTS_PER_KEY))]
    )
    layouts_sql = ", ".join(f"array{layout}" for layout in layouts)
    return (
        spread(df.select(column).dropna().distinct(), column)
        .withColumn("layout", F.expr(f"explode(array({layouts_sql}))"))
        .withColumn("size", F.expr(f"length({column}) - layout[1]"))
        .filter("size >= 0")
        .selectExpr(column, f"xxhash64({hash_args}) AS key")
    )
