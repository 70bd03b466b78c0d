"""Network queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.functions.dates import SECONDS_PER_HOUR
from railreach.network import topology
from railreach.operators.scratch import checkpointed
from railreach.sources.raw import RawTables
from railreach.timetable.lineage import Timetable

# A typical summer weekday, starting in the early morning.
SAMPLE_DAY = date(2026, 7, 1)
SAMPLE_START_S = 6 * SECONDS_PER_HOUR


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the network, such as islands and isolated lines."""
    return topology.components(_load_timetable(spark, data_dir).calls)


def fewest_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of trains from each of the ten busiest stations to every other station."""
    return topology.compute_min_trains(_load_timetable(spark, data_dir).untimed_calls)


def shortest_rail_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances from the ten busiest stations, more accurate than a fixed detour factor."""
    return topology.compute_rail_distances(_load_timetable(spark, data_dir).calls)


def station_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by their centrality in the train traffic graph."""
    return topology.centrality(_load_timetable(spark, data_dir).calls)


def _load_timetable(spark: SparkSession, data_dir: str) -> Timetable:
    return Timetable(RawTables(spark, data_dir))
