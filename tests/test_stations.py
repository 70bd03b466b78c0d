"""Tests for cleaning station files in their published formats, and hand-computed regional means."""

from datetime import UTC, datetime

import pytest

from railreach.operators.headers import MissingHeaderError
from railreach.stations import cleaning, lines, loads, punctuality, regions
from tests.support import to_records, rows


def test_passenger_stations_with_published_headers_and_numeric_codes(spark):
    headers = ["Nom_Gare", "Trigramme", "Segment(s) DRG", "Position géographique"]
    headers += ["Code commune", "Code_UIC", "Id_Gare"]
    raw_df = spark.createDataFrame(
        [
            ("B", " ab ", "A", "48.5, 2.5", 1001, 87001234.0, "x"),
            ("A", "cd", "A", "52.01, 2.5", 1001, 87001234.0, "outside the box"),
            ("C", None, None, "48.5", 1002, 1234.0, "no longitude"),
            ("D", None, None, "48.5, 2.5", 1003, float("nan"), "no code"),
        ],
        headers,
    )
    cleaned_df = cleaning.clean_passenger_stations(raw_df)
    assert rows(cleaned_df) == [("87001234", "B", "AB", "A", 48.5, 2.5, "1001", "x")]


def test_ridership_uses_first_passenger_column_per_year(spark):
    headers = [
        "Code UIC",
        "Total Voyageurs 2015",
        "Total Voyageurs + Non voyageurs 2015",
    ]
    headers += ["Total Voyageurs 2016", "Total Voyageurs 2017"]
    raw_df = spark.createDataFrame([("123", "10", "99", "0", "x")], headers)
    assert rows(cleaning.clean_ridership(raw_df)) == [("00000123", 2015, 10)]


def test_assistance_resolves_required_columns_and_passes_through_others(spark):
    raw_df = spark.createDataFrame(
        [("kept", datetime(2024, 3, 1, tzinfo=UTC), 123, 12.0)],
        ["N. de lot", "DATE", "Code UIC", "Total des aides"],
    )
    assert rows(cleaning.clean_assistance(raw_df)) == [
        ("00000123", datetime(2024, 3, 1), 12, "kept")
    ]
    with pytest.raises(MissingHeaderError):
        cleaning.clean_assistance(raw_df.drop("DATE"))


def test_punctuality_with_published_headers(spark):
    headers = [
        "Date",
        "Région",
        "Nombre de trains programmés",
        "Nombre de trains ayant circulé",
    ]
    raw_df = spark.createDataFrame(
        [("2019-01", "Alsace", 10, 9, "91,5")], [*headers, "Régularité"]
    )
    [report] = to_records(cleaning.clean_regional_punctuality(raw_df))
    assert (report["region"], report["trains_circules"]) == ("Alsace", 9)
    assert report["taux_regularite"] is None


def test_merge_lines_combines_available_files(spark):
    regions_df = spark.createDataFrame(
        [
            ("028000", "Sud"),
            ("28000.0", "Nord"),
            ("28000", "Sud"),
            ("L1", "Est"),
            ("5", None),
        ],
        ["CODE_LIGNE", "REGION"],
    )
    names_df = spark.createDataFrame([(5, "b"), (5, "a")], ["CODE_LIGNE", "LIB_LIGNE"])
    cleaned_dfs = [
        lines.clean_line_file("region", regions_df),
        lines.clean_line_file("nom", names_df),
    ]
    assert rows(lines.merge_lines(spark, cleaned_dfs)) == [
        (1, 5, "a", None, None, None, None),
        (2, 28000, "Ligne 28000", "Nord | Sud", None, None, None),
    ]


def test_region_lookup_handles_department_spelling_variants(spark):
    expected = {
        "Côte-d'Or": "Bourgogne-Franche-Comte",
        "BOUCHES": "Provence-Alpes-Cote d'Azur",
        "Loire-Atlantique": "Pays de la Loire",
        "LOIRE ATL": "Auvergne-Rhone-Alpes",
        "Zélande": None,
        " ": None,
    }
    stations_df = spark.createDataFrame(list(expected), "string").toDF("departement")
    assert (
        dict(rows(regions.with_region(stations_df).drop("departement_folded")))
        == expected
    )


def test_regional_means_prefer_recent_reports(spark):
    reports = [
        ("Alsace", 2016, 80.0),
        ("Grand Est", 2019, 90.0),
        ("Grand Est", 2020, 94.0),
    ]
    reports += [
        ("Bretagne", 2015, 96.0),
        ("Bretagne", None, 94.0),
        ("Ailleurs", 2020, 50.0),
    ]
    fact_df = spark.createDataFrame(
        reports, "region string, annee int, taux_regularite double"
    )
    means_df = punctuality.compute_regional_means(
        fact_df.selectExpr("*", "'TER' AS type_service")
    )
    assert rows(means_df) == [("Bretagne", 95, 2, False), ("Grand Est", 92, 2, True)]
