"""Queries that run each operator with production settings on the full tables in a directory.

The directory holds `documents`, `labels`, `benchmark`, `pages` and `embeddings` as
`<name>.parquet`. Reports replace long lists with digests so that runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.llm.classifiers import (
    QUALITY_CLASSIFIER,
    TOXICITY_CLASSIFIER,
    Classifier,
)
from railreach.llm.decontamination import measure_contamination
from railreach.llm.html_extraction import MainTextExtractor, generate_example_blocks
from railreach.llm.licenses import scan_licenses
from railreach.llm.lm_scoring import score_texts
from railreach.llm.near_duplicates import explain_duplicate_classes
from railreach.llm.neighbours import find_nearest_neighbours
from railreach.llm.packing import pack_documents
from railreach.llm.secret_rules import GENERIC_RULES
from railreach.llm.secret_scans import SecretScanCache
from railreach.llm.tokens import Encoder
from railreach.llm.url_filters import UrlFilter
from railreach.operators.scratch import new_scratch_path
from railreach.sources.raw import RawTables

#: Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
_HELD_OUT_FOLD = {"fold": 2, "of": 4}


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out a quarter."""
    return _score_documents(spark, sf_dir, QUALITY_CLASSIFIER)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, holding out a quarter."""
    return _score_documents(spark, sf_dir, TOXICITY_CLASSIFIER)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each piece's position in 4,096-token sequences packed with the corpus's source mix."""
    return pack_documents(_read_documents(spark, sf_dir), word_encoder()).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "source"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word count in 10-gram benchmark matches, and the items matched."""
    benchmark = RawTables(spark, sf_dir).read("benchmark")
    return measure_contamination(_read_documents(spark, sf_dir), benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        *("contaminated", "longest_match", "matches"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the generic kinds, and all spans."""
    kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    scan_cache = SecretScanCache(spark, new_scratch_path(spark, "ledger"))
    return scan_cache.scan(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licence mentions and the licences detected from names and notices."""
    mention_labels = F.array_sort(F.array_distinct("mentions.label"))
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        *("doc_id", "n_words"),
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(mention_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each text's likelihood with context-tree and word-count models, holding out a fifth."""
    return score_texts(_read_documents(spark, sf_dir), held_out=in_fold(1, of=5))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share 80% of their five-word shingles."""
    return explain_duplicate_classes(_read_documents(spark, sf_dir))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's crawl policy verdict and matching rule. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return UrlFilter(rules).judge(RawTables(spark, sf_dir).read("pages"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine of each embedding whose id is divisible by 50."""
    vectors = RawTables(spark, sf_dir).read("embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup."""
    pages = RawTables(spark, sf_dir).read_spread("pages", "page_id")
    return MainTextExtractor.fit(generate_example_blocks(spark)).extract(pages)


def word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Return the training tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoder(os.path.join(directory, "word_bpe_49k.json"), end_id=2, by_word=True)


def in_fold(fold: int, of: int) -> Column:
    """Test whether `doc_id` hashes to `fold` out of `of` folds, consistently across tables."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False)
    )


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classifier training labels, excluding the fold held out for evaluation."""
    return RawTables(spark, sf_dir).read("labels").filter(~in_fold(**_HELD_OUT_FOLD))


def _score_documents(
    spark: SparkSession, sf_dir: str, classifier: Classifier
) -> DataFrame:
    docs = _read_documents(spark, sf_dir)
    scores = classifier.fit(docs, training_labels(spark, sf_dir)).score(docs)
    held_out = in_fold(**_HELD_OUT_FOLD).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return RawTables(spark, sf_dir).read_spread("documents", "doc_id")
