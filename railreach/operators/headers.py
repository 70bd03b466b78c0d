"""Column resolution for source files whose headers change between releases (schema drift)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType

from railreach.functions.dates import utc_date
from railreach.functions.parsing import plain_decimal


class MissingHeaderError(LookupError):
    """Raised when a source is missing a required column."""


def conform_columns(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in order as strings, filling missing columns with null."""
    values = (F.col(name) if name in frame.columns else F.lit(None) for name in columns)
    return frame.select(
        *(value.cast("string").alias(name) for value, name in zip(values, columns))
    )


class Source:
    """A source file with lowercased headers and column lookup by substring."""

    def __init__(self, frame: DataFrame) -> None:
        self.headers = [header.lower() for header in frame.columns]
        self._types = dict(
            zip(self.headers, (field.dataType for field in frame.schema))
        )
        self._frame = (
            frame if self.headers == frame.columns else frame.toDF(*self.headers)
        )

    def headers_with(self, *patterns: str) -> list[str]:
        """Return the headers that match any of the patterns, in file order.

        A header matches a pattern if it contains all of the pattern's words, in any order.
        """
        return [
            header
            for header in self.headers
            if any(
                all(word in header for word in pattern.split()) for pattern in patterns
            )
        ]

    def header_with(self, *patterns: str) -> str:
        """Return the first match from `headers_with`, or raise `MissingHeaderError`."""
        matches = self.headers_with(*patterns)
        if not matches:
            raise MissingHeaderError(
                f"No header holds any of {patterns}: {self.headers}"
            )
        return matches[0]

    def as_text(
        self, column_mapping: Mapping[str, str], *, keep_others: bool = False
    ) -> DataFrame:
        """Select and rename columns, converting them to strings regardless of their source type.

        `column_mapping` maps output names to source headers. With `keep_others`, the remaining
        columns are appended unchanged.
        """
        mapped_names = {*column_mapping, *column_mapping.values()}
        return self._frame.select(
            *(
                self._text(header).alias(name)
                for name, header in column_mapping.items()
            ),
            *(
                f"`{header}`"
                for header in self.headers
                if keep_others and header not in mapped_names
            ),
        )

    def _text(self, header: str) -> Column:
        if header not in self._types:
            raise MissingHeaderError(f"No header is {header!r}: {self.headers}")
        column = f"`{header}`"
        data_type = self._types[header]
        if isinstance(data_type, DoubleType | FloatType):
            return plain_decimal(column)
        if isinstance(data_type, TimestampType):
            return utc_date(column).cast("string")
        if isinstance(data_type, TimestampNTZType):
            column = f"date({column})"
        return F.expr(f"string({column})")
