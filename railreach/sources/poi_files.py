"""Read POI documents from a landing directory, one JSON-LD file per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.sources import folders


def read_poi_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all `*.json` files in a directory into the `poi_documents` schema.

    Each file is read as one row, because Spark's JSON reader would split a top-level array into
    several documents. Zero-byte files get an empty body and the current timestamp as `landed_at`.
    """
    files_df = spark.read.load(
        str(folder),
        format="binaryFile",
        pathGlobFilter="*.json",
        recursiveFileLookup=True,
    )
    # Replace invalid UTF-8 with an empty body so that the file is reported as invalid JSON.
    body = F.coalesce(F.try_validate_utf8(F.col("content").cast("string")), F.lit(""))
    non_empty_files_df = files_df.select(
        F.col("path").alias("source_file"),
        F.col("modificationTime").alias("landed_at"),
        body.alias("body"),
    )
    empty_files_df = folders.list_input_files(files_df).join(
        files_df.select("path"), "path", "left_anti"
    )
    return non_empty_files_df.union(
        empty_files_df.select("path", F.current_timestamp(), F.lit(""))
    )
