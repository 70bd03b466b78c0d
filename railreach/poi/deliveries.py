"""Incremental upserts of weekly deliveries into the POI table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.dates import utc_date, week_start
from railreach.operators.ranking import first_per_key
from railreach.operators.scratch import written
from railreach.operators.sizing import checkpoint_and_measure
from railreach.poi import documents, silver
from railreach.sources.incremental import IncrementalTable
from railreach.sources.warehouse import Warehouse

MERGED_TABLE = "silver_poi_merged"
DELIVERIES_TABLE = "merged_poi_deliveries"

_VERSION_COLUMNS = [*silver.POI_COLUMNS, "type", "source_file"]


def merge_deliveries(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert landed files week by week, oldest first, and return the stored table.

    A delivery is the set of files landed in one Monday-to-Sunday week, in UTC. Deliveries already
    merged with the same files are skipped without parsing, so an interrupted run can resume. A week
    with late-arriving files is merged again, with the same result as if all had arrived in order.
    """
    target = IncrementalTable(warehouse, MERGED_TABLE, ["poi_id"])
    delivery_log = IncrementalTable(warehouse, DELIVERIES_TABLE)
    files = files.withColumn("week", week_start(utc_date("landed_at")))
    fingerprint = F.sum(F.xxhash64("source_file", "landed_at").cast("decimal(28)"))
    pending = files.groupBy("week").agg(
        F.count("*").alias("files"), fingerprint.alias("fingerprint")
    )
    if delivery_log.exists():
        pending = pending.join(delivery_log.read(), pending.columns, "left_anti")
    pending = checkpoint_and_measure(pending, weeks="collect_set(string(week))")
    weeks = sorted(pending.figures["weeks"])

    parsed = silver.parse_versions(
        documents.flatten(files.filter(F.col("week").isin(weeks)))
    )
    versions = silver.filter_valid_versions(parsed).select(*_VERSION_COLUMNS, "week")
    # Sorted by week, so that Parquet's statistics let each merge skip the other weeks.
    deduplicated = written(
        first_per_key(versions, ["week", "poi_id"], [silver.precedence()])
    )
    history_entry = F.struct("week", silver.precedence().alias("precedence"))
    deduplicated = deduplicated.withColumn("history", F.array(history_entry))
    for week in weeks:
        target.merge(
            _compute_changed_rows(
                target, deduplicated.filter(F.col("week") == week).drop("week")
            )
        )
        delivery_log.merge(pending.frame.filter(F.col("week") == week))
    return (target.read() if target.exists() else deduplicated).selectExpr(
        *_VERSION_COLUMNS,
        "array_min(history.week) AS inserted_week",
        "array_max(history.week) AS updated_week",
        "size(history) - 1 AS nb_updates",
    )


def _compute_changed_rows(target: IncrementalTable, delivery: DataFrame) -> DataFrame:
    """Return the rows to upsert for POIs whose `history` is changed by a delivery.

    `history` lists the weeks whose top-ranked version took precedence over those of all earlier weeks.
    """
    if not target.exists():
        return delivery
    existing = target.read_for(checkpoint_and_measure(delivery.select("poi_id")))
    history_sql = """filter(steps, (step, number) ->
        forall(slice(steps, 1, number), earlier -> step.precedence < earlier.precedence))"""
    return (
        delivery.unionByName(existing.withColumn("before", F.col("history")), True)
        .groupBy("poi_id")
        .agg(
            F.min_by(F.struct(*_VERSION_COLUMNS), silver.precedence()).alias("version"),
            F.sort_array(F.flatten(F.collect_list("history"))).alias("steps"),
            F.max("before").alias("before"),
        )
        .withColumn("history", F.expr(history_sql))
        .filter("NOT history <=> before")
        .select("version.*", "history")
    )
