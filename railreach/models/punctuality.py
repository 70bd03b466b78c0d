"""Forecast a year of regional punctuality from a per-region level, seasonality and a trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railreach.operators.scratch import checkpointed
from railreach.stations.punctuality import get_current_region_rates

HORIZON_MONTHS = 12

# Shrinks the trend toward zero with about the weight of three years of monthly data for one region.
_TREND_RIDGE_PENALTY = 4_000


def backtest(fact: DataFrame, horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """Return each region's `forecast` and `actual` for the latest months, training on earlier months.

    Seasonality and trend are pooled across regions, so regions with little data benefit from the rest.
    """
    # Aggregate to one row per region and calendar month, regardless of the number of reports.
    monthly = checkpointed(
        get_current_region_rates(fact)
        .dropna(subset="annee")
        .groupBy("region", (F.col("annee") * 12 + F.col("mois") - 1).alias("month"))
        .agg(F.avg("taux_regularite").alias("actual"))
    )
    month = F.col("month")
    latest_month = monthly.agg(F.max("month")).first()[0] or 0
    region_window = Window.partitionBy("region")
    season_window = Window.partitionBy("season")
    history = (
        monthly.filter(month <= latest_month - horizon_months)
        .withColumn("season", month % 12)
        .withColumn("deviation", F.col("actual") - F.avg("actual").over(region_window))
        .withColumn("age", month - F.avg(month).over(region_window))
        .withColumn(
            "swing",
            F.sum("deviation").over(season_window)
            / (F.count("*").over(season_window) + 1),
        )
    )
    centered_month = F.col("age")
    deseasonalized = F.col("actual") - F.col("swing")
    slope = history.agg(
        F.sum(centered_month * deseasonalized)
        / (F.sum(centered_month * centered_month) + _TREND_RIDGE_PENALTY)
    ).scalar()
    seasonal_effects = history.groupBy("season").agg(F.max("swing").alias("swing"))

    seasonal_effect = F.coalesce("swing", F.lit(0.0))
    forecast = F.col("level") + seasonal_effect + slope * (month - F.col("middle"))
    return (
        history.groupBy("region")
        .agg(F.avg(deseasonalized).alias("level"), F.avg(month).alias("middle"))
        .withColumn(
            "month",
            F.explode(
                F.sequence(
                    F.lit(latest_month - horizon_months + 1), F.lit(latest_month)
                )
            ),
        )
        .withColumn("season", month % 12)
        .join(seasonal_effects, "season", "left")
        .join(monthly, ["region", "month"], "left")
        .select(
            "region",
            F.make_date(F.floor(month / 12), F.col("season") + 1, F.lit(1)).alias(
                "month_start"
            ),
            "actual",
            F.least(F.greatest(forecast, F.lit(0.0)), F.lit(100.0)).alias("forecast"),
        )
    )
