"""Tests that the jobs' lookup tables match those defined in the SQL queries."""

import duckdb

from railreach.poi import sql as poi_sql
from railreach.poi.categories import FAMILY_BY_CATEGORY, LABEL_BY_CATEGORY
from railreach.stations import sql as stations_sql
from railreach.stations.regions import REGION_BY_DEPARTMENT, REGION_BY_LABEL


def fetch_sql_rows(query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        return connection.sql(query).fetchall()


def test_departments_match_sql_in_prefix_precedence_order():
    ordered_query = (
        f"SELECT listed, region FROM ({stations_sql.LISTED_DEPARTMENTS}) ORDER BY n"
    )
    assert fetch_sql_rows(ordered_query) == list(REGION_BY_DEPARTMENT.items())


def test_punctuality_labels_match_sql():
    assert sorted(fetch_sql_rows(stations_sql.LISTED_LABELS)) == sorted(
        REGION_BY_LABEL.items()
    )


def test_category_families_and_labels_match_sql():
    assert sorted(fetch_sql_rows(poi_sql.LISTED_FAMILIES)) == sorted(
        FAMILY_BY_CATEGORY.items()
    )
    assert sorted(fetch_sql_rows(poi_sql.LISTED_LABELS)) == sorted(
        LABEL_BY_CATEGORY.items()
    )
