"""Tests for lead and prior-max values over chunked groups, against a sequential scan."""

import random

from pyspark.sql import functions as F

from railreach.operators.sequences import with_lead_and_prior_max
from tests.support import sort_rows, get_physical_plan, rows, session_settings

INPUT_SCHEMA = "key string, place int, value int, _part string"


def apply_with_neighbours(df):
    return with_lead_and_prior_max(
        df, ["key"], "place", {"next": "value"}, {"peak": "value"}
    )


def test_lead_and_prior_max_match_sequential_scan_across_chunk_boundaries(spark):
    rng, data, expected = random.Random(1), [], []
    groups = {
        "one": [7],
        "far": [2**20],
        "ends": [-(2**31), -1, 0, 65535, 65536, 2**31 - 1],
    }
    for span in (50, 2**17, 2**19, 2**30):
        groups[f"within {span}"] = sorted(rng.sample(range(-span, span), 40))
    for key, positions in groups.items():
        values = [rng.choice([None, rng.randrange(100)]) for _ in positions]
        for i, (position, next_value) in enumerate(zip(positions, [*values[1:], None])):
            prior_max = max(
                (value for value in values[:i] if value is not None), default=None
            )
            data.append((key, position, values[i], "kept"))
            expected.append((*data[-1], next_value, prior_max))
    rng.shuffle(data)
    assert rows(
        apply_with_neighbours(spark.createDataFrame(data, INPUT_SCHEMA))
    ) == sort_rows(expected)


def test_skewed_group_is_spread_across_partitions(spark):
    skewed_df = spark.range(0, 2**22, 2**10).selectExpr(
        "'hot' AS key", "int(id) AS place", "1 value"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        by_partition = (
            apply_with_neighbours(skewed_df)
            .withColumn("task", F.spark_partition_id())
            .groupBy("task")
        )
        sizes = dict(rows(by_partition.agg(F.count("next")))).values()
    assert sum(sizes) == 2**12 - 1 and max(sizes) < 2**12 / 3


def test_input_is_scanned_once(spark, tmp_path):
    df = spark.range(90).selectExpr(
        "id % 3 AS key", "int(id * 9999) place", "id value", "-id b"
    )
    df.write.parquet(str(tmp_path / "table"))
    result_df = apply_with_neighbours(
        spark.read.parquet(str(tmp_path / "table")).filter("key IS NOT NULL")
    )
    assert len(result_df.collect()) == 90
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(apply_with_neighbours(spark.createDataFrame([], INPUT_SCHEMA))) == []
