"""Tests for schema enforcement, bucketed layouts and table publishing."""

import pytest

from railreach.operators.sizing import ROWS_PER_TASK_KEY
from railreach.sources.layouts import TableLayout
from railreach.sources.schemas import FixedSchema, SchemaDriftError
from tests.support import get_physical_plan, rows, session_settings

FARES_SCHEMA = FixedSchema("zone string NOT NULL, cents bigint")


def test_reload_resolves_columns_by_name_and_widens_numeric_types(spark, warehouse):
    stored_df = warehouse.reload(
        "fares", spark.sql("SELECT 150 AS cents, 'A' AS zone"), FARES_SCHEMA
    )
    assert stored_df.dtypes == [("zone", "string"), ("cents", "bigint")]
    assert rows(stored_df) == [("A", 150)]


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        ("'B' AS zone", "cents is missing"),
        ("'B' AS zone, 1 AS cents, 2 AS tax", "tax is not declared"),
        ("'B' AS zone, 1.5d AS cents", "cents is double, not bigint"),
        ("2 AS zone, 1 AS cents", "zone is int, not string"),
        ("NULL AS zone, NULL AS cents", "zone is null in 1 rows"),
    ],
)
def test_reload_rejects_schema_drift_and_preserves_existing_table(
    spark, warehouse, columns, fault
):
    warehouse.reload(
        "fares", spark.sql("SELECT 'A' AS zone, 150 AS cents"), FARES_SCHEMA
    )
    with pytest.raises(SchemaDriftError, match=f"fares was left as it is: {fault}$"):
        warehouse.reload("fares", spark.sql(f"SELECT {columns}"), FARES_SCHEMA)
    assert rows(warehouse.read("fares")) == [("A", 150)]


def test_bucketing_survives_dropped_catalog_entry_and_is_ignored_when_skewed(
    spark, warehouse
):
    def publish_and_count_by_key(table_name: str, key_expr: str):
        keyed_df = spark.range(800).selectExpr(f"{key_expr} AS key")
        warehouse.publish(
            warehouse.stage(table_name, keyed_df, layout=TableLayout("key", buckets=16))
        )
        spark.sql(f"DROP TABLE {warehouse.version(table_name).catalog_name}")
        return warehouse.read_evenly(table_name).groupBy("key").count()

    with session_settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        even_df = publish_and_count_by_key("even", "id")
        skewed_df = publish_and_count_by_key("skewed", "greatest(id, 400)")
    assert "Exchange" not in get_physical_plan(even_df)
    assert "Exchange" in get_physical_plan(skewed_df)
    assert (len(rows(even_df)), rows(skewed_df)[0]) == (800, (400, 401))
