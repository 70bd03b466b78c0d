"""Tests that jobs limit materialized data and partition sizes, using synthetic timetables."""

from datetime import date, timedelta

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from railreach.functions.dates import encode_date_bitmap, decode_date_bitmap
from railreach.operators.joins import enrich_without_checkpoint
from railreach.operators.sizing import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from railreach.timetable import wide
from tests.builders import DAY
from tests.support import get_physical_plan, rows, session_settings


def test_enriches_skewed_input_without_checkpointing(spark, either_size):
    skewed_df = spark.range(200).selectExpr(
        "id", "if(id < 150, 0, nullif(id, 199)) AS key"
    )
    lookup_df = spark.range(160).selectExpr("id AS key", "-id AS value")
    joined_df = enrich_without_checkpoint(
        skewed_df, lookup_df, ["key"], "left", row_key=["id"], source=skewed_df
    )
    assert "Range (0, 200" in get_physical_plan(joined_df)
    expected_values = [0] * 150 + [-key for key in range(150, 160)] + [None] * 40
    assert rows(joined_df.select("id", "value")) == list(enumerate(expected_values))


@pytest.fixture
def checkpointed_columns(spark, monkeypatch):
    """Record all checkpointed columns, with a zero broadcast threshold so no table counts as small."""
    columns = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df):
        columns.extend(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    with session_settings(spark, {BROADCAST_BYTES_KEY: "0"}):
        yield columns


def test_calendar_deduplication_respects_rows_per_task(spark):
    raw_calendar_df = spark.range(6000, numPartitions=1).selectExpr(
        "string(id % 3000) AS service_id", "'20260701' AS date", "'1' AS exception_type"
    )
    with session_settings(spark, {ROWS_PER_TASK_KEY: "200"}):
        partition_ids_df = wide.calendar(raw_calendar_df).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            size for _, size in rows(partition_ids_df.groupBy("task").count())
        ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) <= 200


def test_date_bitmap_round_trip(spark):
    summer_dates = [DAY + timedelta(days=offset) for offset in range(64)]
    input_rows = [
        ([],),
        ([date(1969, 12, 31), date(1970, 1, 1), date(9999, 12, 31)],),
        (summer_dates,),
    ]
    encoded_df = spark.createDataFrame(input_rows, "dates array<date>").select(
        encode_date_bitmap("dates").alias("w")
    )
    assert rows(encoded_df.select(decode_date_bitmap("w"))) == [
        (tuple(dates),) for (dates,) in input_rows
    ]
    assert encoded_df.filter("size(w) > 3").isEmpty()
