"""End-to-end jobs that read a folder of raw tables and run in a scratch warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from railreach.plans.warehouse_refresh import refresh_warehouse
from railreach.sources.raw import RawTables
from railreach.sources.warehouse import CheckFailedError, Warehouse

log = logging.getLogger(__name__)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole warehouse, and return the row count of each of its gold tables."""
    return refresh_warehouse(data_dir, Warehouse.scratch(spark))
