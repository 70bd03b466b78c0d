"""Queries that run the streaming jobs over a directory of raw tables in several micro-batches.

Each query returns its job's output table after the stream terminates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from railreach.sources.raw import RawTables
from railreach.sources.warehouse import Warehouse
from railreach.stations.lineage import StationLineage
from railreach.streaming import assistance, pois
from railreach.timetable.lineage import Timetable


def _load_stations(raw: RawTables) -> DataFrame:
    """Load stations from silver, as these jobs do not need the dimension's extra columns."""
    return StationLineage(raw).silver("gares_voyageurs")
