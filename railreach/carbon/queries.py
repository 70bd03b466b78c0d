"""Emission queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from railreach.carbon.matrix import compare_busiest
from railreach.sources.raw import RawTables
from railreach.sources.warehouse import Warehouse, drop_load_timestamps
from railreach.stations.facts import with_peak_ridership
from railreach.stations.lineage import StationLineage
from railreach.timetable.lineage import Timetable


def carbon_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train, car and plane emissions between the 100 busiest stations."""
    lineage = StationLineage(RawTables(spark, data_dir))
    stations_df = with_peak_ridership(lineage.keyed, lineage.ridership).fillna(
        {"voyageurs": 0}
    )
    return Warehouse.scratch(spark).replace(
        "fact_trajet_carbone", compare_busiest(stations_df)
    )
