"""Tests for atomic table replacement, resumable runs and exactly-once batch merges."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from railreach.sources.warehouse import CheckFailedError, TableNotFoundError, Warehouse
from tests.support import rows


def test_replace_overwrites_data_and_schema(spark, warehouse):
    warehouse.replace("numbers", spark.range(5))
    warehouse.replace("numbers", spark.range(2).selectExpr("string(id) AS text"))
    assert rows(warehouse.read("numbers")) == [("0",), ("1",)]
    assert warehouse.tables() == ["numbers"]
    assert rows(warehouse.row_counts(["numbers", "other"])) == [
        ("numbers", 2),
        ("other", 0),
    ]
    assert len(warehouse.unused_folders("numbers")) == 1
    with pytest.raises(TableNotFoundError):
        warehouse.read("other")


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.replace(
            "numbers", spark.range(9).filter("assert_true(id < 8) IS NULL")
        )
    assert rows(warehouse.read("numbers")) == [(0,)]


def test_failed_checks_block_publishing_and_raise_in_strict_mode(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    candidate_df = warehouse.replace("numbers", spark.range(3), ["too many"])
    assert (candidate_df.count(), warehouse.rows("numbers")) == (3, 1)
    assert warehouse.findings == {"numbers": ["too many"]}
    with pytest.raises(CheckFailedError, match="too many"):
        Warehouse(spark, warehouse.root, strict=True).replace(
            "numbers", candidate_df, ["too many"]
        )


def test_build_skips_published_table_only_for_same_run_id(spark, warehouse):
    warehouse.build("numbers", lambda: spark.range(1))
    resumed_warehouse = Warehouse(spark, warehouse.root, warehouse.run_id)
    assert resumed_warehouse.build("numbers", lambda: spark.range(2)).count() == 1
    assert (
        Warehouse(spark, warehouse.root)
        .build("numbers", lambda: spark.range(3))
        .count()
        == 3
    )
