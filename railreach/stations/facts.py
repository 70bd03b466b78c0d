"""Station ridership and accessibility fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railreach.functions.dates import utc_date
from railreach.operators.ranking import with_rank


def build_ridership_fact(ridership: DataFrame, stations: DataFrame) -> DataFrame:
    """Join yearly ridership to the station dimension, dropping unmatched rows."""
    station_lookup = stations.select("uic", "gare_key", "departement")
    return ridership.select("uic", "annee", "total_voyageurs").join(
        station_lookup, "uic"
    )


def with_peak_ridership(stations: DataFrame, ridership: DataFrame) -> DataFrame:
    """Add `voyageurs`, the station's highest yearly ridership, or null if none is reported."""
    peaks = ridership.groupBy("uic").agg(F.max("total_voyageurs").alias("voyageurs"))
    return stations.join(peaks, "uic", "left")


def with_assistance_total(stations: DataFrame, assistance: DataFrame) -> DataFrame:
    """Add `total_pmr_cumul`, the station's total assistance count, or 0 if it has no reports."""
    totals = assistance.groupBy("uic").agg(F.sum("total_pmr").alias("total_pmr_cumul"))
    return stations.join(totals, "uic", "left").fillna({"total_pmr_cumul": 0})


def build_accessibility_fact(stations: DataFrame, assistance: DataFrame) -> DataFrame:
    """Return each station's all-time assistance total, with assistance and bike parking flags."""
    return (
        with_assistance_total(stations, assistance)
        .select(
            "gare_key",
            "uic",
            "nom_gare",
            "departement",
            "places_velo",
            "total_pmr_cumul",
        )
        .withColumn("a_offre_pmr", (F.col("total_pmr_cumul") > 0).cast("int"))
        .withColumn("a_velo", (F.col("places_velo") > 0).cast("int"))
    )


def compute_yearly_trends(ridership: DataFrame, assistance: DataFrame) -> DataFrame:
    """Compute year-over-year growth, department rank and assistance rate per station and year."""
    yearly_ridership = ridership.groupBy("uic", "annee", "departement").agg(
        F.max("total_voyageurs").alias("voyageurs")
    )
    yearly_assistance = assistance.groupBy(
        "uic", F.year(utc_date("date_mensuel")).alias("annee")
    ).agg(F.sum("total_pmr").alias("total_pmr"))
    passengers = F.col("voyageurs")
    prev_year_window = Window.partitionBy("uic").orderBy("annee").rangeBetween(-1, -1)
    return (
        with_rank(
            yearly_ridership,
            "department_rank",
            -passengers,
            within=["departement", "annee"],
        )
        .join(yearly_assistance, ["uic", "annee"], "left")
        .fillna({"total_pmr": 0})
        .select(
            *yearly_ridership.columns,
            (passengers / F.max(passengers).over(prev_year_window) - 1).alias("growth"),
            F.col("department_rank").cast("int"),
            "total_pmr",
            (F.col("total_pmr") * 10_000.0 / passengers).alias("pmr_per_10k"),
        )
    )
