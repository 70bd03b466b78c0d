"""Reconcile station UIC codes across five sources and report the data that the warehouse drops.

The fact tables only include stations in the passenger list. This module accounts for the unmatched
records and checks that the matched and unmatched totals add up to the source totals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.geo import direction, geodesic_m, point
from railreach.functions.rounding import whole
from railreach.operators.audits import Balance, imbalances, outer_merge
from railreach.operators.joins import enrich
from railreach.operators.sizing import MeasuredFrame, checkpoint_and_measure
from railreach.sources.warehouse import Warehouse

RECONCILIATION_TABLE = "station_reconciliation"

#: Placeholder key for ridership and assistance records with a null UIC code.
MISSING_CODE = ""


@dataclass(frozen=True)
class StationSources:
    """The five cleaned tables that reference stations by UIC code."""

    passenger_list: DataFrame
    register: DataFrame
    stops: DataFrame
    ridership: DataFrame
    assistance: DataFrame


def reconcile(sources: StationSources) -> DataFrame:
    """Return one row per UIC code found in any source, with an `in_<source>` flag for each source.

    `register_gap_m` and `timetable_gap_m` are the distances in whole metres from the passenger list
    position to the register position and to the station's farthest stop. `lost_voyageurs` and
    `lost_pmr` are the ridership and assistance totals for codes missing from the passenger list,
    including duplicates and corrections.
    """
    reference = checkpoint_and_measure(
        _get_position_vectors(sources.passenger_list).withColumnRenamed(
            "direction", "listed_at"
        )
    )
    stops = sources.stops.selectExpr(
        "uic_from_parent AS uic", "stop_lon AS longitude", "stop_lat AS latitude"
    )
    merge_key = F.coalesce("uic", F.lit(MISSING_CODE)).alias("uic")
    merged_df = outer_merge(
        "uic",
        {
            "passenger_list": reference.frame.select("uic"),
            "register": _compute_position_offsets(
                sources.register, reference, "register_m"
            ),
            "timetable": _compute_position_offsets(
                stops.dropna(subset="uic"), reference, "timetable_m"
            ),
            "ridership": sources.ridership.select(merge_key, "total_voyageurs"),
            "assistance": sources.assistance.select(merge_key, "total_pmr"),
        },
        register_gap_m=whole(F.max("register_m")),
        timetable_gap_m=whole(F.max("timetable_m")),
        lost_voyageurs=F.sum("total_voyageurs"),
        lost_pmr=F.sum("total_pmr"),
    )
    unmatched_cols = ("lost_voyageurs", "lost_pmr")
    return merged_df.withColumns(
        {c: F.expr(f"if(in_passenger_list, 0, nvl({c}, 0))") for c in unmatched_cols}
    )


def load_reconciliation(
    warehouse: Warehouse,
    sources: StationSources,
    ridership: DataFrame,
    accessibility: DataFrame,
) -> DataFrame:
    """Publish the reconciliation table if its totals plus the fact totals match the sources."""
    staged = warehouse.stage(RECONCILIATION_TABLE, reconcile(sources))
    report = warehouse.read(staged)
    failures = imbalances(
        ridership=Balance(
            sources.ridership.select("total_voyageurs"),
            [ridership.select("total_voyageurs"), report.select("lost_voyageurs")],
        ),
        assistance=Balance(
            sources.assistance.select("total_pmr"),
            [accessibility.select("total_pmr_cumul"), report.select("lost_pmr")],
        ),
    )
    return warehouse.commit(staged, failures)


def _get_position_vectors(df: DataFrame) -> DataFrame:
    positions = df.select("uic", point("longitude", "latitude").alias("geom"))
    return positions.select("uic", direction("geom").alias("direction"))


def _compute_position_offsets(
    df: DataFrame, reference: MeasuredFrame, output_col: str
) -> DataFrame:
    """Return each row's UIC code and distance to its reference station, or null if unmatched."""
    joined_df = enrich(_get_position_vectors(df), reference, "uic", "left")
    return joined_df.select(
        "uic", geodesic_m("listed_at", "direction").alias(output_col)
    )
