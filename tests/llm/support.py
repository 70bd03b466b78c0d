"""Helpers for small test corpora. All texts, names and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.operators import sieve
from railreach.operators.joins import enrich

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha ké li mo nu pa ra sö ti vo wu".split()
# Names that the operators use for their output and temporary columns.
_CONFLICTING_COLUMNS = "score found more blob secrets path digest node ids rule class_id _row _salt".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from `rows` with the given column names and types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text`, optional `source` and columns to test name collisions."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in _CONFLICTING_COLUMNS})


def track_shuffled_rows(monkeypatch) -> list[int]:
    """Record how many rows each subsequent `bloom_enrich` call passes to a shuffle join."""
    row_counts = []

    def enrich_spy(df, lookup, *args):
        if not lookup.is_small:
            row_counts.append(df.count())
        return enrich(df, lookup, *args)

    monkeypatch.setattr(sieve, "enrich", enrich_spy)
    return row_counts


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign IDs from 0, then append null, empty and non-word texts, duplicates and a null ID."""
    rows = list(enumerate(texts))
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n\t?! "),
        (-4, "\x00 É\u212a 😀"),
        (None, rows[0][1]),
    ]
    return [*rows, *edge_cases, rows[0], (0, rows[1][1])]


def random_text(rng: random.Random, num_words: int, num_syllables: int = 3) -> str:
    """Generate space-separated synthetic words from random syllables."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=num_syllables)) for _ in range(num_words)
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
