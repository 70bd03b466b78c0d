"""Incremental updates to the POI catalogue and per-station POI counts as documents arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from railreach.operators.scratch import checkpointed
from railreach.operators.sizing import checkpoint_and_measure
from railreach.poi import documents, silver
from railreach.poi.categories import FAMILIES, encode_family_bitmask
from railreach.sources.incremental import DELETED, IncrementalTable
from railreach.sources.warehouse import Warehouse
from railreach.streaming.runtime import into_table
from railreach.tourism.proximity import pairs_within
from railreach.tourism.scores import SCORING_RADIUS_KM


def get_catalogue_table(warehouse: Warehouse) -> IncrementalTable:
    """Return the table holding each POI's latest version and version count."""
    return IncrementalTable(warehouse, "live_poi_catalogue", ["poi_id"])


def get_rejected_files_table(warehouse: Warehouse) -> IncrementalTable:
    """Return the table of files rejected from the catalogue, with the reason in `fault`."""
    return IncrementalTable(warehouse, "live_poi_rejects", ["source_file"])


def get_station_counts_table(warehouse: Warehouse) -> IncrementalTable:
    """Return the table of POI and family counts for stations with POIs in the scoring radius."""
    return IncrementalTable(warehouse, "live_station_poi_counts", ["uic"])


def build_catalogue_writer(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each POI's latest version. Late older versions only update the ingestion stats."""
    catalogue_table = get_catalogue_table(warehouse)
    rejects_table = get_rejected_files_table(warehouse)
    fields = [*silver.POI_COLUMNS[1:], "source_file"]
    # Group invalid documents by source file so that a single pass populates both tables.
    group_key = F.when(F.isnull("fault"), F.col("poi_id")).otherwise(
        F.col("source_file")
    )
    updates = (
        silver.parse_versions(documents.flatten(files))
        .groupBy("fault", group_key.alias("poi_id"))
        .agg(
            _latest_version_agg(*fields).alias("best"),
            F.count("*").alias("nb_versions"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .select("fault", "poi_id", "best.*", "nb_versions", "last_landed_at")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpointed(batch_df)
        rejects_table.merge(
            batch_df.dropna(subset="fault").select("source_file", "fault"), batch_id
        )
        catalogue_table.merge(
            silver.filter_valid_versions(batch_df).drop("fault"), batch_id
        )

    return into_table(updates, catalogue_table, merge_batch)


def build_station_counts_writer(
    files: DataFrame, stations: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Update station counts per batch: retract a changed POI's old version and add the new one."""
    counts_table = get_station_counts_table(warehouse)
    poi_state_table = IncrementalTable(warehouse, "live_counted_pois", ["poi_id"])
    stations = checkpointed(stations.select("uic", "latitude", "longitude"))
    updates = (
        silver.filter_valid_versions(silver.parse_versions(documents.flatten(files)))
        .withColumn("familles", encode_family_bitmask("type"))
        .groupBy("poi_id")
        .agg(_latest_version_agg("latitude", "longitude", "familles").alias("best"))
        .select("poi_id", "best.*")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = checkpoint_and_measure(batch_df)
        deltas = changes.frame.withColumn("nb_poi", F.lit(1))
        if poi_state_table.exists():
            deltas = deltas.union(
                poi_state_table.read_for(changes).withColumn("nb_poi", F.lit(-1))
            )
        pairs = pairs_within(stations, deltas, SCORING_RADIUS_KM)
        counts_table.merge(_apply_count_deltas(counts_table, pairs), batch_id)
        poi_state_table.merge(changes.frame, batch_id)

    return into_table(updates, poi_state_table, merge_batch)


def _latest_version_agg(*fields: str) -> Column:
    return F.min_by(F.struct(*fields), silver.precedence())


def _apply_count_deltas(counts_table: IncrementalTable, pairs: DataFrame) -> DataFrame:
    """Return updated counts for the stations affected by the +1/-1 deltas in `pairs`.

    Counts are tracked per family, since a station only loses a family when its last POI is removed.
    """
    bits = range(len(FAMILIES))

    def sum_by_station(df: DataFrame) -> DataFrame:
        per_family = F.array(*(F.sum(F.get("per_family", bit)) for bit in bits))
        return df.groupBy("uic").agg(
            F.sum("nb_poi").alias("nb_poi"), per_family.alias("per_family")
        )

    family_deltas = F.array(
        *(F.bit_get("familles", F.lit(bit)) * F.col("nb_poi") for bit in bits)
    )
    totals = sum_by_station(pairs.withColumn("per_family", family_deltas))
    if counts_table.exists():
        deltas = checkpoint_and_measure(totals)
        totals = sum_by_station(
            deltas.frame.union(counts_table.read_for(deltas).select(totals.columns))
        )
    family_count = F.size(F.array_remove("per_family", 0)).cast("bigint")
    return totals.withColumns(
        {"nb_familles": family_count, DELETED: F.col("nb_poi") == 0}
    )
