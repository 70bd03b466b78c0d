"""Station and time dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions.dates import utc_date
from railreach.operators.ranking import with_row_number
from railreach.stations.cleaning import RIDERSHIP_YEARS

REPORTED_YEARS = range(2013, 2027)

STATION_COLUMNS = (
    "gare_key uic nom_gare trigramme segment_drg latitude longitude commune departement "
    "gtfs_stop_id places_velo"
).split()


def with_station_keys(passenger_stations: DataFrame) -> DataFrame:
    """Add the surrogate key `gare_key`, numbered from 1 in UIC code order."""
    return with_row_number(passenger_stations, "gare_key", ["uic"])


def build_station_dimension(
    keyed_stations: DataFrame,
    register: DataFrame,
    stops_in_bbox: DataFrame,
    bike_parking: DataFrame,
) -> DataFrame:
    """Enrich keyed stations with commune, department, GTFS stop ID and bike parking capacity."""
    stop_ids = stops_in_bbox.groupBy(F.col("uic_from_parent").alias("uic")).agg(
        F.min("stop_id").alias("gtfs_stop_id")
    )
    capacity = bike_parking.select(
        "trigramme", F.col("places_velo_dec2024").alias("places_velo")
    )
    return (
        keyed_stations.join(
            register.select("uic", "commune", "departement"), "uic", "left"
        )
        .join(stop_ids, "uic", "left")
        .join(capacity, "trigramme", "left")
        .fillna({"commune": "", "departement": "", "places_velo": 0})
        .select(*STATION_COLUMNS)
    )


def build_time_dimension(
    assistance: DataFrame,
    punctuality: DataFrame,
    years: range = RIDERSHIP_YEARS,
    report_years: range = REPORTED_YEARS,
) -> DataFrame:
    """Build one row per year in `years`, then per month in `report_years`, with report counts."""
    index = F.col("id")
    is_year = index < len(years)
    month_offset = index - len(years)
    year = F.when(is_year, index + years.start).otherwise(
        month_offset / 12 + report_years.start
    )
    periods = assistance.sparkSession.range(
        0, len(years) + 12 * len(report_years), 1, 1
    ).select(
        (index + 1).alias("temps_key"),
        year.cast("int").alias("annee"),
        F.when(~is_year, month_offset % 12 + 1).cast("int").alias("mois"),
        F.when(is_year, "annee").otherwise("mois").alias("type_grain"),
    )

    reports = assistance.select(utc_date("date_mensuel"), F.lit(True)).union(
        punctuality.select(utc_date("date_mois"), F.lit(False))
    )
    report_counts = (
        reports.toDF("day", "is_assistance")
        .select(
            F.year("day").alias("year"), F.month("day").alias("month"), "is_assistance"
        )
        .rollup("year", "month")
        .agg(
            F.count_if("is_assistance").alias("nb_assistance"),
            F.count_if(~F.col("is_assistance")).alias("nb_punctuality"),
        )
    )
    join_condition = (F.col("annee") == F.col("year")) & F.equal_null("mois", "month")
    joined_df = periods.join(report_counts, join_condition, "left").drop(
        "year", "month"
    )
    return joined_df.fillna(0, ["nb_assistance", "nb_punctuality"])
