"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import gc
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETUP_LOCK = threading.Lock()
_UNKNOWN_SIZE = 2**63 - 1


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    with _SETUP_LOCK:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            context.setCheckpointDir(
                configured_dir or _create_local_checkpoint_dir(context.master)
            )
        return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, to reuse its result or truncate its lineage."""
    spark = frame.sparkSession
    get_checkpoint_dir(spark)
    materialized = frame.checkpoint()
    if materialized._jdf.logicalPlan().stats().sizeInBytes() <= _UNKNOWN_SIZE:
        return materialized
    # A checkpoint inherits the optimizer's size estimate, and every join multiplies estimates. In a
    # loop this soon reaches millions of digits, so rebuild the DataFrame without statistics.
    rdd = materialized._jdf.logicalPlan().rdd()
    schema = materialized._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def written(
    frame: DataFrame, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, optionally in another session (`reader`).

    Unlike `checkpointed`, this allows column pruning and gives the optimizer an accurate size.
    """
    spark = reader or frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def release_unused(spark: SparkSession) -> None:
    """Trigger cleanup of the broadcasts and shuffle files of unreferenced DataFrames.

    Spark only cleans them up after garbage collection, which a long loop may not otherwise trigger.
    """
    gc.collect()
    spark._jvm.System.gc()


def _create_local_checkpoint_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="railreach-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
