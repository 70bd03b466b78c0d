"""Parse string columns into typed columns and quarantine rows that fail validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from railreach.operators.frames import with_columns_no_pushdown

MISSING = "missing"
UNREADABLE = "unreadable"
REJECTED_COLUMN = "_rejected"


@dataclass(frozen=True)
class ValidatedRows:
    """All parsed rows. Rejected rows also carry their raw record in `REJECTED_COLUMN`."""

    outcomes: DataFrame

    @property
    def kept(self) -> DataFrame:
        """The typed rows that passed validation."""
        return self.outcomes.filter(f"{REJECTED_COLUMN} IS NULL").drop(REJECTED_COLUMN)

    @property
    def rejected(self) -> DataFrame:
        """The raw rows that failed validation, with the `reason` and the failing `field`."""
        return self.outcomes.filter(f"{REJECTED_COLUMN} IS NOT NULL").select(
            f"{REJECTED_COLUMN}.*"
        )


def validate_rows(
    raw_df: DataFrame,
    columns: Sequence[str],
    required: Sequence[str],
    parsers: Mapping[str, Column],
) -> ValidatedRows:
    """Select and validate `columns`, parsing those that have an expression in `parsers`.

    A row is rejected if a required column is null or, failing that, if a parser returns null for a
    non-null value.
    """
    parsed = with_columns_no_pushdown(
        raw_df, **{f"_typed_{name}": parser for name, parser in parsers.items()}
    )
    checks = [f"WHEN {name} IS NULL THEN '{MISSING} {name}'" for name in required] + [
        f"WHEN {name} IS NOT NULL AND _typed_{name} IS NULL THEN '{UNREADABLE} {name}'"
        for name in parsers
    ]
    validated = parsed.selectExpr("*", f"CASE {' '.join(checks)} END AS _fault")
    output_exprs = (
        f"_typed_{name} AS {name}" if name in parsers else name for name in columns
    )
    error_fields = (
        "split_part(_fault, ' ', 1) AS reason, split_part(_fault, ' ', 2) AS field"
    )
    rejected_struct = f"struct({', '.join(raw_df.columns)}, {error_fields})"
    return ValidatedRows(
        validated.selectExpr(
            *output_exprs,
            f"if(_fault IS NULL, NULL, {rejected_struct}) {REJECTED_COLUMN}",
        )
    )
