"""Incremental secret scanning that skips content already scanned with the same rule.

Each file version is content-addressed by the SHA-256 of its text (the `blob` column). A cache
records which rule versions have been applied to which blobs, along with their findings. A scan adds
only the missing (blob, rule version) pairs, so new rules, edited rules and new commits cost only
the incremental work. Findings are then joined back to every path that contains the blob. The cache
never stores secret values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.llm.secret_rules import FINDINGS_SCHEMA, RULES, SecretRule, scan_texts
from railreach.llm.texts import apply_text_udf, text_or_empty, unique_column_name
from railreach.operators.joins import enrich
from railreach.operators.scratch import written
from railreach.operators.sieve import bloom_enrich
from railreach.operators.sizing import checkpoint_and_measure
from railreach.sources import folders

_CACHE_ENTRY_SCHEMA = (
    f"blob binary, rule_versions array<long>, findings {FINDINGS_SCHEMA}"
)


class SecretScanCache:
    """A cache of scan results, stored as Parquet in a `folder` shared by all executors.

    Entries are append-only and self-contained, so the cache stays consistent if a scan fails midway
    or runs twice. Only findings from the current `rules` are reported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        self.spark = spark
        self.folder = folder
        self.rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the applied `rule_versions` and `findings`."""
        if not folders.glob_paths(self.spark, self.folder):
            return self.spark.createDataFrame([], _CACHE_ENTRY_SCHEMA).limit(0)
        return self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(self.folder)

    def scan(
        self, docs: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the cache and return each row's `path_columns` with its `secrets`.

        `secrets` is an array of `kind`, `start` and `end` (code point offsets), sorted by start and
        then by rule order. It is empty for a clean, empty or null `text`. Duplicate rows are kept.
        """
        path_blobs = self._update(docs, path_columns)
        secrets = F.coalesce("secrets", F.array()).alias("secrets")
        return enrich(path_blobs, self._secrets(), "blob", "left").select(
            "path.*", secrets
        )

    def redact(
        self,
        docs: DataFrame,
        path_columns: Sequence[str] = ("doc_id",),
        mask: str = "[REDACTED]",
        length_column: str | None = None,
    ) -> DataFrame:
        """Update the cache and return all rows with each secret replaced by `mask`.

        Overlapping secrets share one mask. If `length_column` is given, it is set to the new
        character count of each redacted text. Other columns and clean or null texts are unchanged.
        """
        self._update(docs, path_columns)
        blob_col, secrets_col, masked_col = (
            unique_column_name(docs, name) for name in ("blob", "secrets", "new")
        )
        hashed_docs = docs.withColumn(blob_col, _content_hash())
        result = bloom_enrich(
            hashed_docs, self._secrets().toDF(blob_col, secrets_col), [blob_col], "left"
        )
        result = result.withColumn(
            masked_col,
            apply_text_udf(partial(_mask_secrets, mask), "string", secrets_col),
        )
        if length_column:
            result = result.withColumn(
                length_column, F.coalesce(F.length(masked_col), length_column)
            )
        return result.withColumn("text", F.coalesce(masked_col, "text")).drop(
            blob_col, secrets_col, masked_col
        )

    def _update(self, docs: DataFrame, path_columns: Sequence[str]) -> DataFrame:
        """Scan and cache new (blob, rule version) pairs, and return each row's `path` and `blob`."""
        contents = docs.select(
            F.struct(*path_columns).alias("path"), _content_hash().alias("blob"), "text"
        )
        path_blobs = written(contents.drop("text"))
        applied_versions = F.flatten(F.collect_set("rule_versions")).alias("applied")
        missing_versions = F.array_except(
            self._versions(), F.coalesce("applied", F.array())
        )
        # Pick one representative path per blob so duplicates under other paths are not scanned.
        pending = checkpoint_and_measure(
            path_blobs.groupBy("blob")
            .agg(F.min(F.xxhash64("path")).alias("origin"))
            .join(self.entries().groupBy("blob").agg(applied_versions), "blob", "left")
            .filter(F.size(missing_versions) > 0),
            unlike="NOT equal_null(min(xxhash64(applied)), max(xxhash64(applied)))",
        )
        if not pending.rows:
            return path_blobs
        blobs = path_blobs.select("blob").distinct()
        if (
            pending.is_small
            or pending.figures["unlike"]
            or pending.rows < blobs.count()
        ):
            keyed_contents = contents.withColumn("origin", F.xxhash64("path"))
            to_scan = bloom_enrich(keyed_contents, pending, ["blob", "origin"])
        else:
            # Every blob is missing the same rules, e.g. on the first scan or after adding a rule.
            # Scanning duplicates in place is cheaper than shuffling every text to deduplicate.
            to_scan = contents.withColumn(
                "applied", pending.frame.select("applied").limit(1).scalar()
            )
        findings = apply_text_udf(
            partial(scan_texts, self.rules), FINDINGS_SCHEMA, "rule_versions"
        )
        (
            to_scan.withColumn("rule_versions", missing_versions)
            .select("blob", "rule_versions", findings.alias("findings"))
            .distinct()
            .write.parquet(self.folder, mode="append")
        )
        return path_blobs

    def _versions(self) -> Column:
        return F.array(*(F.lit(rule.version).cast("long") for rule in self.rules))

    def _secrets(self) -> DataFrame:
        """Return each `blob` that has findings under the current rules, with its sorted `secrets`."""
        kinds = F.lit([rule.kind for rule in self.rules])

        def to_secret_struct(span: Column) -> Column:
            kind = F.element_at(kinds, span["rule"].cast("int")).alias("kind")
            return F.struct(
                kind, span["start"].alias("start"), span["end"].alias("end")
            )

        spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        return (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn(
                "rule", F.array_position(self._versions(), F.col("rule_version"))
            )
            .filter(F.col("rule") > 0)
            .groupBy("blob")
            .agg(F.transform(spans, to_secret_struct).alias("secrets"))
        )


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _mask_secrets(mask: str, texts: pa.Array, secrets: pa.ListArray) -> pa.Array:
    """Return the masked text for rows with secrets, and null for all other rows."""
    masked = [None] * len(texts)
    for row in pc.indices_nonzero(secrets.is_valid()).to_pylist():
        text = texts[row].as_py()
        clean_segments = []
        cursor = 0
        for span in secrets[row].as_py():
            if span["start"] >= cursor:
                clean_segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        masked[row] = mask.join([*clean_segments, text[cursor:]])
    return pa.array(masked, pa.string())
