"""File listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def list_input_files(source_df: DataFrame) -> DataFrame:
    """Return the `path` of every input file of a file source, including empty files with no rows.

    Reuses Spark's existing file listing and parallelizes it without leaving the JVM.
    """
    spark = source_df.sparkSession
    jvm = source_df.sparkSession._jvm
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source_df._jdf.inputFiles()
    )
    sc = spark._jsc.sc()
    uris_rdd = sc.parallelize(
        input_files, sc.defaultParallelism(), string_encoder.clsTag()
    )
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris_rdd, string_encoder).toDF(), spark
    )
    decode_expr = "url_decode(replace(value, '+', '%2B'))"
    return uris_df.selectExpr(
        f"regexp_replace({decode_expr}, '^([^/]*:)///', '$1/') AS path"
    )


def size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
