"""Data quality audits for a raw feed: primary keys, foreign keys and parsing failures.

A feed maps the five GTFS file names, such as `stop_times`, to DataFrames of string columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.operators.audits import key_audit, orphans
from railreach.operators.frames import union_all
from railreach.timetable.silver import CLEANERS

PRIMARY_KEYS = {
    "stops": ["stop_id"],
    "routes": ["route_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "calendar_dates": ["service_id", "date"],
}

# Check name -> (source table, foreign key column, referenced table, referenced column).
FOREIGN_KEYS = {
    "stop_time_trip": ("stop_times", "trip_id", "trips", "trip_id"),
    "stop_time_stop": ("stop_times", "stop_id", "stops", "stop_id"),
    "trip_route": ("trips", "route_id", "routes", "route_id"),
    "trip_service": ("trips", "service_id", "calendar_dates", "service_id"),
    "trip_stop_times": ("trips", "trip_id", "stop_times", "trip_id"),
    "stop_parent": ("stops", "parent_station", "stops", "stop_id"),
}


def audit_keys(feed: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize missing, duplicate and conflicting primary keys, one row per table."""
    return union_all(
        key_audit(feed[table], key_columns).select(
            F.lit(f"gtfs_{table}").alias("table_name"), "*"
        )
        for table, key_columns in PRIMARY_KEYS.items()
    )


def audit_foreign_keys(feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check and orphaned foreign key value."""
    return union_all(
        orphans(feed[table], column, feed[ref_table], ref_column).select(
            F.lit(check_name).alias("check_name"), "*"
        )
        for check_name, (table, column, ref_table, ref_column) in FOREIGN_KEYS.items()
    )


def audit_values(feed: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejects by table, field and reason, with the minimum invalid value as an example."""

    def summarize_rejects(table: str) -> DataFrame:
        rejected = CLEANERS[table](feed[table]).rejected
        invalid_values = (
            F.when(F.col("field") == name, F.col(name)) for name in feed[table].columns
        )
        return rejected.groupBy(
            F.lit(f"gtfs_{table}").alias("table_name"), "field", "reason"
        ).agg(
            F.count("*").alias("nb_rows"),
            F.min(F.coalesce(*invalid_values)).alias("example"),
        )

    return union_all(map(summarize_rejects, CLEANERS))
