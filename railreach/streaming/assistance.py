"""Monthly assistance totals per station, updated as reports and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from railreach.functions.dates import utc_date
from railreach.operators.sizing import checkpoint_and_measure
from railreach.sources.incremental import IncrementalTable
from railreach.sources.warehouse import Warehouse
from railreach.stations.cleaning import clean_assistance
from railreach.streaming.runtime import into_table


def get_totals_table(warehouse: Warehouse) -> IncrementalTable:
    """Return the table of assistance totals per known station and month."""
    return IncrementalTable(warehouse, "live_assistance_totals", ["uic", "month_start"])


def build_totals_writer(
    reports: DataFrame, stations: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that aggregates reports by station and report month, including late data."""
    known_stations = checkpoint_and_measure(stations.select("uic", "nom_gare"))
    updates = (
        clean_assistance(reports)
        .withColumn("month_start", F.trunc(utc_date("date_mensuel"), "month"))
        .select("uic", "month_start", "total_pmr", "received_at")
        .filter(F.isnotnull("month_start"))
        .join(known_stations.lookup, "uic")
        .groupBy("uic", "month_start", "nom_gare")
        .agg(
            F.sum("total_pmr").alias("total_pmr"),
            F.count("*").alias("nb_reports"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return into_table(updates, get_totals_table(warehouse))
