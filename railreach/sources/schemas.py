"""Schema enforcement: the columns, types and NOT NULL constraints every table reload must meet."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Source types that can be losslessly widened to each declared type.
_WIDENABLE_FROM = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaDriftError(ValueError):
    """Raised when data does not match a table's fixed schema. The table is left unchanged."""


@dataclass(frozen=True)
class FixedSchema:
    """A table schema declared as DDL, such as `stop_id string NOT NULL, stop_lat double`.

    Columns are resolved by name, in any order, and narrower numeric types are widened. Any other
    difference is schema drift: a missing or extra column, a type mismatch, or a null in a
    required column.
    """

    ddl: str

    @cached_property
    def declared(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [field.name for field in self.declared if not field.nullable]

    def fit(self, table: str, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Validate `df` and conform it to the declared columns, followed by `passthrough_cols`.

        A schema mismatch raises before any row is read. `DataFrame.to` alone would be too lenient:
        it drops extra columns, fills missing ones with nulls and truncates fractional values.
        """
        actual_types = {
            name: dtype for name, dtype in df.dtypes if name not in passthrough_cols
        }
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.declared
        }
        errors = [
            f"{name} is missing" for name in expected_types if name not in actual_types
        ]
        for name, dtype in actual_types.items():
            if name not in expected_types:
                errors.append(f"{name} is not declared")
            elif dtype not in {
                expected_types[name],
                "void",
                *_WIDENABLE_FROM.get(expected_types[name], ()),
            }:
                errors.append(f"{name} is {dtype}, not {expected_types[name]}")
        _raise_on_schema_drift(table, errors)
        passthrough_fields = [df.schema[name] for name in passthrough_cols]
        return df.to(StructType([*self.declared.toNullable(), *passthrough_fields]))

    def gap_counts(self, condition: str = "true") -> list[Column]:
        """Return a null-count aggregate for each required column, to observe during the write."""
        null_count_exprs = (
            f"count_if({condition} AND {name} IS NULL) AS no_{name}"
            for name in self.required
        )
        return list(map(F.expr, null_count_exprs))

    def require_values(self, table: str, metrics: Mapping[str, int]) -> None:
        """Raise `SchemaDriftError` if any observed `gap_counts` metric is nonzero."""
        null_counts = {name: metrics[f"no_{name}"] for name in self.required}
        _raise_on_schema_drift(
            table,
            [
                f"{name} is null in {count} rows"
                for name, count in null_counts.items()
                if count
            ],
        )


def _raise_on_schema_drift(table: str, errors: list[str]) -> None:
    if errors:
        raise SchemaDriftError(f"{table} was left as it is: {'; '.join(errors)}")
