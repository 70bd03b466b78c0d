"""Access to the twelve raw tables, each stored as `<name>.parquet` in one directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railreach.sources import folders
from railreach.sources.gtfs_feeds import AGENCY_COLUMNS, GTFS_COLUMNS

# Spark's minimum file split size, which limits read parallelism for small tables.
_MIN_SPLIT_BYTES = 4 * 2**20


def _texts(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


# Schemas for the station, line and emission tables are inferred from their files.
SCHEMAS = {
    "gtfs_stops": _texts(*GTFS_COLUMNS["stops"]),
    "gtfs_routes": _texts(*GTFS_COLUMNS["routes"], *AGENCY_COLUMNS),
    "gtfs_trips": _texts(*GTFS_COLUMNS["trips"]),
    "gtfs_stop_times": _texts(*GTFS_COLUMNS["stop_times"]),
    "gtfs_calendar_dates": _texts(*GTFS_COLUMNS["calendar_dates"]),
    "poi_documents": "source_file string, landed_at timestamp, body string",
    "search_requests": (
        "request_id bigint, visitor_id bigint, requested_at timestamp, endpoint string, q string, "
        "departure string, arrival string, poi string, travel_date date, travel_time string, "
        "radius_m int"
    ),
}


class RawTables:
    """Reader for the raw tables in a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._cores = spark.sparkContext.defaultParallelism
        self._schemas: dict[str, StructType | str] = dict(SCHEMAS)

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table without transforming it."""
        if table not in self._schemas:
            self._schemas[table] = self.spark.read.parquet(self.path(table)).schema
        return self.spark.read.schema(self._schemas[table]).parquet(self.path(table))

    def read_spread(self, table: str, partition_key: str) -> DataFrame:
        """Read a table, repartitioning it across all cores if it has too few input splits.

        Intended for tables that are expensive to clean. Only small tables are shuffled, so skew in
        `partition_key` is not a concern.
        """
        df = self.read(table)
        return (
            df.repartition(self._cores, partition_key) if self._is_tiny(table) else df
        )

    def feed(self, tables: Iterable[str] = GTFS_COLUMNS) -> dict[str, DataFrame]:
        """Return the GTFS tables, keyed by their file name in a feed."""
        return {table: self.read(f"gtfs_{table}") for table in tables}

    def dataset(self, table: str, name: str) -> DataFrame:
        """Read one source file's rows from a table that combines several, filtering on `dataset`.

        If the records are nested in a struct column named after the dataset, it is flattened.
        """
        df = self.read(table).filter(F.col("dataset") == name).drop("dataset")
        return (
            df.filter(F.isnotnull(name)).select(f"{name}.*")
            if name in df.columns
            else df
        )

    def _is_tiny(self, table: str) -> bool:
        """Return True if reading the table would leave more than half of the cores idle."""
        table_bytes = folders.size_bytes(self.spark, self.path(table))
        return table_bytes < self._cores / 2 * _MIN_SPLIT_BYTES
