"""CSV and TSV exports for bulk loading into a database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railreach.sources.warehouse import Warehouse

SEPARATORS = {"csv": ",", "tsv": "\t"}
NULL_MARKER = r"\N"

# Spark's defaults trim values, escape with backslashes and truncate timestamps to milliseconds.
_LOSSLESS_CSV_OPTIONS = {
    "nullValue": NULL_MARKER,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def export_delimited(
    df: DataFrame, warehouse: Warehouse, name: str, file_format: str
) -> DataFrame:
    """Overwrite the export `name` with headerless UTF-8 files, and return the rows read back.

    `file_format` is `csv` or `tsv`. Each task writes its own file; see `Warehouse.paths` for the
    output location.
    """
    separator = SEPARATORS[file_format]
    return warehouse.commit(
        warehouse.stage(name, df, "csv", sep=separator, **_LOSSLESS_CSV_OPTIONS)
    )
