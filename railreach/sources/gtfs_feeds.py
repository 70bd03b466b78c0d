"""Read GTFS feeds from a landing directory into DataFrames of string columns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.operators.frames import locked_cached_property
from railreach.operators.scratch import written
from railreach.operators.screening import REJECTED_COLUMN, ValidatedRows
from railreach.sources import archives, csv_chunks

# Pickle the unzip code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(archives)

# The feed files to load, and the standard GTFS columns selected from each.
GTFS_COLUMNS = {
    "stops": (
        "stop_id stop_name stop_desc stop_lat stop_lon zone_id stop_url location_type "
        "parent_station"
    ).split(),
    "routes": (
        "route_id agency_id route_short_name route_long_name route_desc route_type route_url "
        "route_color route_text_color"
    ).split(),
    "trips": "trip_id route_id service_id trip_headsign direction_id block_id shape_id".split(),
    "stop_times": (
        "trip_id arrival_time departure_time stop_id stop_sequence stop_headsign pickup_type "
        "drop_off_type shape_dist_traveled"
    ).split(),
    "calendar_dates": "service_id date exception_type".split(),
}
AGENCY_COLUMNS = "agency_name agency_url agency_timezone agency_lang".split()

# By default, Parquet checks the row group size only every 100 rows or more. With multi-megabyte
# rows, each writer and reader would then buffer most of a feed in memory. Writers also retain each
# row group's min/max statistics until the file is closed.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#content": "false",
}


@dataclass(frozen=True)
class MissingFileSummary:
    """The number of feeds missing a file, and the first such feed by path."""

    feeds: int
    example: str


class LandedFeeds:
    """Recursive reader for a landing directory of `*.zip` feeds and directories of `.txt` files.

    Each file is read once and materialized as chunks, which are then parsed in parallel. Zipped
    and unzipped feeds use the same parser and produce the same rows. Spark cannot load an archive
    over 2 GB, so such a feed must be landed unzipped, which also parallelizes the initial read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, chunk_bytes: int = 4 * 2**20
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.chunk_bytes = chunk_bytes

    def parse(self, table: str) -> ValidatedRows:
        """Parse one GTFS table across all feeds, resolving columns by header name.

        Only empty fields are read as null. A malformed record is rejected with its `feed`, `file`,
        `record` and `reason`.
        """
        chunks_df = self._chunks.filter(F.col("file") == f"{table}.txt")
        return csv_chunks.parse(chunks_df, GTFS_COLUMNS[table])

    def read(self, table: str) -> DataFrame:
        """Return the parsed rows. A malformed record fails the action, reporting its file."""
        error_fields = (
            F.col(REJECTED_COLUMN)[field] for field in ("file", "feed", "reason")
        )
        parse_error = F.raise_error(F.format_string("%s of %s: %s", *error_fields))
        is_valid = F.when(F.isnull(REJECTED_COLUMN), True).otherwise(parse_error)
        return self.parse(table).outcomes.filter(is_valid).drop(REJECTED_COLUMN)

    def inspect(self) -> tuple[int, dict[str, MissingFileSummary]]:
        """Return the feed count and a summary of each file that is missing from any feed."""
        feed_if_missing = {
            table: F.when(~F.array_contains("files", f"{table}.txt"), F.col("feed"))
            for table in GTFS_COLUMNS
        }
        feeds_df = self._chunks.groupBy("feed").agg(
            F.collect_set("file").alias("files")
        )
        summary = feeds_df.agg(
            F.count("*").alias("feeds"),
            *(
                F.struct(F.count(path), F.min(path)).alias(table)
                for table, path in feed_if_missing.items()
            ),
        ).first()
        missing_by_table = {
            table: MissingFileSummary(*summary[table]) for table in GTFS_COLUMNS
        }
        return summary["feeds"], {
            table: missing
            for table, missing in missing_by_table.items()
            if missing.feeds
        }

    @locked_cached_property
    def _chunks(self) -> DataFrame:
        file_names = [f"{table}.txt" for table in GTFS_COLUMNS]
        archives_df = self.spark.read.load(
            self.folder,
            format="binaryFile",
            pathGlobFilter="*.zip",
            recursiveFileLookup=True,
        ).select("path", "content")
        lines_df = self.spark.read.text(
            self.folder,
            lineSep="\n",
            pathGlobFilter=f"{{{','.join(file_names)}}}",
            recursiveFileLookup=True,
        )
        unzip = partial(archives.member_chunks, file_names, self.chunk_bytes)
        text_chunks_df = csv_chunks.of_lines(lines_df, self.chunk_bytes)
        chunks_df = archives_df.mapInArrow(unzip, archives.CHUNK_SCHEMA).unionByName(
            text_chunks_df
        )
        return written(
            csv_chunks.with_quote_states(chunks_df), **_SMALL_ROW_GROUP_OPTIONS
        )
