"""Load the thirteen cleaned station, line and report files into silver tables."""

from __future__ import annotations

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.operators.frames import run_concurrently, union_all
from railreach.operators.headers import MissingHeaderError
from railreach.sources.warehouse import Warehouse
from railreach.stations.lineage import LINE_SOURCES, SOURCES, StationLineage

log = logging.getLogger(__name__)


def load_sources(
    warehouse: Warehouse, stations: StationLineage
) -> dict[str, DataFrame]:
    """Replace each source's `silver_<name>` table and return the tables keyed by source name.

    Scoring does not depend on lines, so a failed line source only logs a warning. Its previous
    version is used if one exists; otherwise it is omitted from the result.
    """

    def load_source(name: str) -> DataFrame | None:
        table = f"silver_{name}"
        try:
            return warehouse.build(table, partial(stations.silver, name))
        except (MissingHeaderError, PySparkException, Py4JJavaError) as error:
            if name not in LINE_SOURCES:
                raise
            log.warning("%s was not refreshed: %s", table, error)
            return warehouse.read(table) if warehouse.version(table) else None

    results = run_concurrently(
        warehouse.spark, *(partial(load_source, name) for name in SOURCES)
    )
    return {name: df for name, df in zip(SOURCES, results) if df is not None}


def summarize_sources(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct keys (stations, lines or months) in each loaded source."""
    return union_all(
        df.agg(
            F.lit(f"silver_{name}").alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(SOURCES[name].key).alias("key_count"),
        )
        for name, df in tables.items()
    )
