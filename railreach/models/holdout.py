"""Deterministic train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(key: str) -> Column:
    """Flag about 3/16 of keys as test data. The split depends only on the key, so it is stable across runs."""
    return F.substring(F.md5(key), 1, 1).isin("0", "1", "2")
