"""Monthly punctuality of regional and intercity trains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railreach.functions.dates import utc_date
from railreach.operators.frames import union_all
from railreach.stations.cleaning import REGIONAL
from railreach.stations.regions import map_label_to_region

# First year in which reports use the current regions.
RECENT_START_YEAR = 2018


def union_reports(regional: DataFrame, intercity: DataFrame) -> DataFrame:
    """Union the cleaned regional and intercity reports; `perimetre` holds the region or route."""
    measures = ["taux_regularite", "trains_programmes", "trains_circules"]
    common_cols = ["date_mois", "type_service", *measures]
    route = F.concat("gare_depart", F.lit(" -> "), "gare_arrivee")
    reports = [
        regional.select(*common_cols, "region", F.col("region").alias("perimetre")),
        intercity.select(*common_cols, route.alias("perimetre")),
    ]
    report_date = utc_date("date_mois")
    return union_all(reports).select(
        "date_mois",
        "type_service",
        "perimetre",
        "region",
        *measures,
        F.year(report_date).alias("annee"),
        F.month(report_date).alias("mois"),
    )


def get_regional_rates(fact_df: DataFrame) -> DataFrame:
    """Return regional reports with a non-null rate, keeping their original region labels."""
    return fact_df.filter(
        (F.col("type_service") == REGIONAL) & F.isnotnull("taux_regularite")
    )


def get_current_region_rates(fact_df: DataFrame) -> DataFrame:
    """Map the output of `get_regional_rates` to current regions, dropping unmapped labels."""
    rates = get_regional_rates(fact_df)
    return rates.withColumn("region", map_label_to_region("region")).dropna(
        subset="region"
    )


def compute_regional_means(
    fact_df: DataFrame, start_year: int = RECENT_START_YEAR
) -> DataFrame:
    """Compute each region's mean punctuality rate from `start_year` onwards.

    Regions with no rates in that period fall back to their all-time mean.
    """
    rate = F.col("taux_regularite")
    recent_rate = F.when(F.col("annee") >= start_year, rate)
    is_recent = F.count(recent_rate) > 0
    return (
        get_current_region_rates(fact_df)
        .groupBy("region")
        .agg(
            F.coalesce(F.avg(recent_rate), F.avg(rate)).alias("taux_moyen"),
            F.when(is_recent, F.count(recent_rate))
            .otherwise(F.count(rate))
            .alias("nb_rows"),
            is_recent.alias("is_recent"),
        )
    )


def compute_monthly_trend(fact_df: DataFrame) -> DataFrame:
    """Compute train-weighted punctuality (monthly and rolling 12-month) and the cancellation rate.

    Reports are aggregated by month first, so the window sees one row per series and month.
    """
    rate, scheduled, operated = map(
        F.col, ("taux_regularite", "trains_programmes", "trains_circules")
    )
    has_valid_rate = rate.isNotNull() & (operated > 0)
    has_valid_counts = operated.isNotNull() & (scheduled > 0)
    series_keys = ["type_service", "perimetre"]
    monthly_totals = (
        fact_df.dropna(subset=["perimetre", "date_mois"])
        .groupBy(*series_keys, "annee", "mois")
        .agg(
            F.sum(F.when(has_valid_rate, rate * operated)).alias("on_time"),
            F.sum(F.when(has_valid_rate, operated).cast("double")).alias("rated"),
            F.sum(F.when(has_valid_counts, operated).cast("double")).alias("run"),
            F.sum(F.when(has_valid_counts, scheduled).cast("double")).alias("planned"),
        )
    )
    month_index = F.col("annee") * 12 + F.col("mois")
    window_12m = (
        Window.partitionBy(*series_keys).orderBy(month_index).rangeBetween(-11, 0)
    )
    return monthly_totals.select(
        *series_keys,
        "annee",
        "mois",
        (F.col("on_time") / F.col("rated")).alias("taux"),
        (F.sum("on_time").over(window_12m) / F.sum("rated").over(window_12m)).alias(
            "taux_12m"
        ),
        (1 - F.col("run") / F.col("planned")).alias("cancelled_share"),
    )
