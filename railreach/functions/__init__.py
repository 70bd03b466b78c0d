"""Column expressions built entirely from Spark's built-in functions.

String arguments are column names or arbitrary SQL expressions. Long formulas are written in SQL
because building them from `Column` operators would cost a Python-to-JVM call per operation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or SQL expression to a `Column`. A `Column` is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value
