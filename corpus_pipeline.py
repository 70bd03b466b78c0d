"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its output is checkpointed as Parquet in the shared directory before the next stage reads it, so
losing an executor recomputes at most part of one stage. All stages except the last preserve their
input columns.

Toxicity filtering runs first so that the document retained from each near-duplicate cluster is
non-toxic. Secret masking is the last step before packing so that masks cannot cause false
duplicate matches.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.llm.classifiers import TOXICITY_CLASSIFIER
from railreach.llm.decontamination import remove_contaminated
from railreach.llm.near_duplicates import drop_near_duplicates
from railreach.llm.packing import pack_documents
from railreach.llm.queries import training_labels, word_encoder
from railreach.llm.secret_scans import SecretScanCache
from railreach.operators.scratch import new_scratch_path, written
from railreach.session import build_session
from railreach.sources.raw import RawTables

#: Spark config key for a shared, persistent scan cache directory, so later runs scan only new texts.
SECRET_SCAN_CACHE_CONF = "spark.railreach.secretLedger"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on `labels`.

    If there are no toxic labels, all rows are kept. Texts are scored without truncation. A null or
    empty text's score is the model's bias term, and duplicate rows are kept or dropped together.
    """
    return TOXICITY_CLASSIFIER.fit(docs, training_labels(spark, sf_dir)).keep_wanted(
        docs
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID from each cluster of exact and near duplicates.

    Texts are compared without truncation. Null and empty texts form a single cluster, and
    identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a `benchmark` item.

    Shorter items must match in full. A match can occur anywhere in a text, regardless of its
    length. Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return remove_contaminated(docs, RawTables(spark, sf_dir).read("benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and recompute `n_chars`, if present, for the redacted rows.

    All rows are kept, including duplicates, and null texts stay null. Texts are scanned without
    truncation. If `SECRET_SCAN_CACHE_CONF` is unset, each run creates a new scan cache.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    cache_dir = spark.conf.get(SECRET_SCAN_CACHE_CONF, None) or new_scratch_path(
        spark, "ledger"
    )
    return SecretScanCache(spark, cache_dir).redact(docs, length_column=length_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into segments of 4,096-token sequences, preserving the corpus mix.

    A long text spans multiple sequences, a null or empty text yields only its end token, and
    duplicate rows are packed once per occurrence.
    """
    return pack_documents(docs, word_encoder()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Empty input produces an empty result."""
    docs = RawTables(spark, sf_dir).read_spread("documents", "doc_id")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
