"""Build the thirteen dashboard panels as one table of `panel`, `position`, `label` and `value`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName, as_column
from railreach.operators.frames import union_all
from railreach.operators.ranking import with_row_number, top_per_group
from railreach.poi.categories import OTHER_FAMILY, decode_family_bitmask
from railreach.stations.punctuality import get_regional_rates
from railreach.tourism.scores import HIGH_SCORE_THRESHOLD

SNAPSHOT_TABLE = "dashboard_snapshot"
RANKING_TOP_N = 15
PUNCTUALITY_START_YEAR = 2020

# Maps each station ranking panel to the score table column it is sorted by.
STATION_RANKINGS = {
    "top_diversite": "nb_familles",
    "top_poi": "nb_poi",
    "top_freq": "voyageurs",
    "top_velo": "places_velo",
    "top_access": "score_accessibilite",
}


def build_snapshot(
    scores: DataFrame, carbon_matrix: DataFrame, pois: DataFrame, punctuality: DataFrame
) -> DataFrame:
    """Build all panels, numbering each panel's rows from 1 by descending value, then label."""
    order_by = [F.desc_nulls_last("value"), "label"]
    journey_label = F.concat("gare_depart", F.lit(" → "), "gare_arrivee")
    candidates = _unpivot_station_measures(scores).unionByName(
        _build_panel("top_co2", carbon_matrix, journey_label, "co2_evite_voiture_kg")
    )
    panels = [
        top_per_group(candidates, ["panel"], order_by, RANKING_TOP_N).drop("position"),
        _build_panel(
            "score_values",
            scores.dropna(subset="score_global"),
            F.lit(None),
            "score_global",
        ),
        _ridership_by_region(scores),
        _punctuality_by_label(punctuality),
        _pois_by_family(pois),
        _build_kpi_panel(
            "acc_metrics",
            scores,
            nb_pmr=F.count_if(F.col("total_pmr_cumul") > 0),
            nb_velo=F.count_if(F.col("places_velo") > 0),
            total_velo=F.coalesce(F.sum("places_velo"), F.lit(0)),
        ),
        _build_kpi_panel(
            "score_metrics",
            scores,
            nb_above=F.count_if(F.col("score_global") > HIGH_SCORE_THRESHOLD),
            total=F.count("*"),
        ),
        _build_kpi_panel(
            "carbone_metrics",
            carbon_matrix,
            nb_trajets=F.count("*"),
            co2_moyen=F.avg("co2_evite_voiture_kg"),
            arbres_moyen=F.avg("equiv_arbres"),
        ),
    ]
    ranked = with_row_number(union_all(panels), "position", order_by, within=["panel"])
    return ranked.select("panel", F.col("position").cast("int"), "label", "value")


def _build_panel(
    name: str, df: DataFrame, label_col: ColumnOrName, value_col: str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("panel"),
        as_column(label_col).cast("string").alias("label"),
        F.col(value_col).cast("double").alias("value"),
    )


def _build_kpi_panel(name: str, df: DataFrame, **aggregates: Column) -> DataFrame:
    kpis = df.agg(
        *(expr.cast("double").alias(label) for label, expr in aggregates.items())
    )
    return _build_panel(
        name, kpis.unpivot([], list(aggregates), "label", "value"), "label", "value"
    )


def _unpivot_station_measures(scores: DataFrame) -> DataFrame:
    measures = (
        F.col(name).cast("double").alias(panel)
        for panel, name in STATION_RANKINGS.items()
    )
    labelled = scores.select(F.col("nom_gare").alias("label"), *measures)
    return labelled.unpivot("label", None, "panel", "value")


def _ridership_by_region(scores: DataFrame) -> DataFrame:
    totals = scores.groupBy("region_admin").agg(F.sum("voyageurs").alias("value"))
    return _build_panel(
        "freq_region", totals.dropna(subset="region_admin"), "region_admin", "value"
    )


def _punctuality_by_label(punctuality: DataFrame) -> DataFrame:
    recent_rates = get_regional_rates(punctuality).filter(
        F.col("annee") >= PUNCTUALITY_START_YEAR
    )
    means = recent_rates.groupBy("region").agg(F.avg("taux_regularite").alias("value"))
    return _build_panel("regularite_region", means, "region", "value")


def _pois_by_family(pois: DataFrame) -> DataFrame:
    counts = (
        pois.groupBy("familles")
        .count()
        .withColumn("famille", F.explode(decode_family_bitmask("familles")))
        .filter(F.col("famille") != OTHER_FAMILY)
        .groupBy("famille")
        .agg(F.sum("count").alias("value"))
    )
    return _build_panel("poi_familles", counts, "famille", "value")
