"""Bloom-filter joins that avoid shuffling a large table's rows when few of them have a match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.operators.joins import enrich, get_unused_column_name, skew_inner_join
from railreach.operators.sizing import (
    BROADCAST_BYTES_KEY,
    MeasuredFrame,
    checkpoint_and_measure,
    get_size_limit,
)

# Each Bloom filter slot is one broadcast row holding a 64-bit mask; each key sets four bits.
_SLOT_BYTES = 24
_BITS_PER_KEY = 4
_KEYS_PER_SLOT = 2


def bloom_enrich(
    frame: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left `enrich`, shuffling only the rows of `frame` that may have a match.

    If `lookup` is too large to broadcast, a Bloom filter of its keys is broadcast instead. The filter
    never exceeds the session's broadcast limit: beyond about ten million keys, it just passes more
    false positives to the exact join. Join keys must have the same types on both sides. A left join
    reads `frame` twice.
    """
    lookup = checkpoint_and_measure(lookup)
    if lookup.is_small:
        return enrich(frame, lookup, keys, how)

    candidates, unmatched = _split_by_bloom_filter(frame, lookup, keys)
    joined = enrich(candidates, lookup, keys, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def bloom_skew_inner_join(
    skewed: MeasuredFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `skew_inner_join`, pre-filtering `other` with a Bloom filter if `skewed` is large."""
    return skew_inner_join(
        skewed,
        other if skewed.is_small else _split_by_bloom_filter(other, skewed, keys)[0],
        keys,
    )


def _split_by_bloom_filter(
    frame: DataFrame, lookup: MeasuredFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `frame` into rows that may have a match in `lookup` and rows that definitely do not."""
    max_slots = get_size_limit(frame.sparkSession, BROADCAST_BYTES_KEY) // _SLOT_BYTES
    slot_col, mask_col = (
        get_unused_column_name(name, frame) for name in ("_slot", "_held")
    )
    slot_index = F.pmod(
        F.xxhash64(*keys), F.lit(max(1, min(lookup.rows // _KEYS_PER_SLOT, max_slots)))
    )
    bloom_filter = lookup.frame.groupBy(slot_index.alias(slot_col)).agg(
        F.bit_or(_bits(keys)).alias(mask_col)
    )
    probed = frame.withColumn(slot_col, slot_index).join(
        F.broadcast(bloom_filter), slot_col, "left"
    )
    may_match = F.equal_null(F.col(mask_col).bitwiseAND(_bits(keys)), _bits(keys))
    return probed.filter(may_match).drop(slot_col, mask_col), probed.filter(
        ~may_match
    ).drop(slot_col, mask_col)


def _bits(keys: Sequence[str]) -> Column:
    hash_sql = f"hash({', '.join(keys)})"
    bit_exprs = (
        f"shiftleft(1L, shiftright({hash_sql}, {6 * n}) & 63)"
        for n in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(bit_exprs))
