"""Score texts against the corpus with context-tree weighting (CTW) and a unigram baseline.

The first pass counts byte n-grams and words, pre-aggregating in each task before the shuffle. The
context trees are then weighted bottom-up from small subtrees, which gives each n-gram's code length.
The second pass sums those per text. The most frequent n-grams and words, up to a fixed count, are
sent to every task; the rest are joined, without skew since they are rare. Nothing is pruned or
approximated.

Words are identified by a 128-bit hash, stored in `key` and `key_rest`: with a trillion words, a
collision occurs once in 10^14 runs. An n-gram is encoded directly in `key`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railreach.llm import context_tree
from railreach.llm.arrays import (
    to_list_array,
    lengths_to_group_ids,
    to_struct_array,
    runs,
)
from railreach.llm.context_tree import TOP_TREE_DEPTH, MAX_DEPTH, TopTree, subtree_depth
from railreach.llm.texts import (
    CHUNK_BYTES,
    WHITESPACE_LOWERCASE_TABLE,
    TokenizedTexts,
    iter_chunks,
    stretches,
    text_or_empty,
)
from railreach.operators.frames import union_all
from railreach.operators.scratch import written
from railreach.operators.sizing import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    get_size_limit,
)

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
# Worker memory per frequent key, including its values and its hash table slot.
_ENTRY_BYTES = 48
# Weighting one n-gram takes as much memory as this many ordinary rows.
_ROWS_PER_NGRAM = 4
_MAX_COUNTER_KEYS = 2**20
_KEY_COLUMNS = ["is_word", "key", "key_rest"]
_COUNTS_SCHEMA = "is_word boolean, key long, key_rest long, trained long, used long"
_CONTEXTS_SCHEMA = "slot long, zeros double, ones double, log_weighted double"
_PARTIAL_SUMS_SCHEMA = (
    "is_word boolean, n long, n_known long, cost double, "
    "rare array<struct<key: long, key_rest: long>>"
)


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 4, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Score every text with two models trained on the rows where `held_out` is not true.

    Returns `doc_id`, `held_out` and the scores of both models. CTW uses `depth` bytes of context:

    - `bits`: the code length of the UTF-8 bytes plus one end marker; `bits_per_byte` is its mean.
    - `score`: the same value as a log10 probability.

    The baseline lowercases A-Z, splits on ASCII whitespace and appends an end token:

    - `n_tokens`: the token count, of which `n_known` occur in the `train_tokens` training tokens.
    - `base_score`: the sum of log10((count + 0.5) / (train_tokens + 0.5 * (distinct + 1))).

    A null or empty text is scored on its end marker only. Duplicate rows are each counted.
    With no training data, every byte costs 8 bits and the baseline scores 0. A text larger than
    `chunk_bytes` is counted and scored in segments of about that size, with the same result.
    """
    if not TOP_TREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth is {TOP_TREE_DEPTH} to {MAX_DEPTH} bytes.")
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select("doc_id", is_held_out, text_or_empty().alias("text"))
    counts = written(
        texts.drop("doc_id")
        .mapInArrow(partial(_count, depth, chunk_bytes), _COUNTS_SCHEMA)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sum("trained").alias("trained"), F.sum("used").alias("used"))
    )
    stats = _CountStats(counts)
    costs = written(
        _compute_word_costs(counts, stats).unionByName(
            _compute_ngram_costs(counts, stats, depth)
        )
    )

    frequent_costs = _FrequentCostTable(
        costs.where(stats.is_frequent).drop("used").toArrow(), depth, chunk_bytes
    )
    indexed_texts = texts.withColumn("row", F.monotonically_increasing_id())
    schema = StructType(
        [*indexed_texts.drop("text").schema, *StructType.fromDDL(_PARTIAL_SUMS_SCHEMA)]
    )
    partial_sums = written(indexed_texts.mapInArrow(frequent_costs.add_up, schema))
    rare_costs = (
        partial_sums.select("row", "is_word", F.inline("rare"))
        .join(costs.where(~stats.is_frequent), _KEY_COLUMNS)
        .selectExpr("row", "is_word", "bigint(is_known) AS n_known", "cost")
    )
    sums = (
        union_all([partial_sums.drop("rare"), rare_costs])
        .groupBy("row")
        .agg(
            *(F.max(name).alias(name) for name in ("doc_id", "held_out")),
            F.expr("sum(n) FILTER (WHERE is_word) AS n_tokens"),
            F.expr("sum(n_known) AS n_known"),
            F.expr("sum(cost) FILTER (WHERE is_word) AS base_score"),
            F.expr("sum(n) FILTER (WHERE NOT is_word) AS n_grams"),
            F.expr("sum(cost) FILTER (WHERE NOT is_word) AS bits"),
        )
    )
    return sums.select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(stats.tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-F.col("bits") * np.log10(2).item()).alias("score"),
        "bits",
        F.expr("bits / n_grams AS bits_per_byte"),
    )


class _TokenBatch(NamedTuple):
    """Dictionary-encoded tokens: `ids` index the hashes in `keys`, and `owners` index the texts."""

    keys: np.ndarray
    ids: np.ndarray
    owners: np.ndarray


def _iter_token_batches(texts: pa.Array, limit: int) -> Iterator[_TokenBatch]:
    """Yield a chunk's tokens segment by segment. Order is irrelevant, so end tokens come first."""
    end_token_text_ids = np.arange(len(texts))
    for segment in stretches(texts, WHITESPACE_LOWERCASE_TABLE, limit):
        words = TokenizedTexts.of(segment, WHITESPACE_LOWERCASE_TABLE)
        vocabulary = [_END_TOKEN, *words.vocabulary.to_numpy(zero_copy_only=False)]
        keys = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocabulary)), "<i8"
        ).reshape(-1, 2)
        ids = np.pad(words.ids + 1, (len(end_token_text_ids), 0))
        yield _TokenBatch(
            keys, ids, np.concatenate([end_token_text_ids, words.owners()])
        )
        end_token_text_ids = end_token_text_ids[:0]


class _KeyCounter:
    """Map-side combiner for word or n-gram keys, tracking training and total counts."""

    def __init__(self, is_word: bool) -> None:
        self._is_word = is_word
        self._nothing = np.empty((4 if is_word else 3, 0), np.int64)
        self._parts, self._rows = [self._nothing], 0

    def add(
        self, keys: np.ndarray, counts: np.ndarray, held_out: bool
    ) -> Iterator[pa.RecordBatch]:
        """Buffer counts for `keys`, flushing a batch if the buffer holds too many distinct keys."""
        self._parts.append(np.vstack([keys.T, counts * (not held_out), counts]))
        self._rows += len(keys)
        if self._rows > _MAX_COUNTER_KEYS:
            self._merge()
            if self._rows > 0.75 * _MAX_COUNTER_KEYS:
                yield self.drain()

    def drain(self) -> pa.RecordBatch:
        self._merge()
        [merged], self._parts, self._rows = self._parts, [self._nothing], 0
        is_word = np.full(merged.shape[1], self._is_word)
        key_rest = merged[1] if self._is_word else np.zeros_like(merged[0])
        columns = [is_word, merged[0], key_rest, *merged[-2:]]
        return pa.record_batch(columns, [*_KEY_COLUMNS, "trained", "used"])

    def _merge(self) -> None:
        rows, self._parts = np.concatenate(self._parts, axis=1), []
        # Words that collide on `key` alone may span several runs, which are summed after the shuffle.
        order = np.argsort(rows[0], kind="stable")
        starts = runs(*(key[order] for key in rows[:-2]))[0]
        sums = (np.add.reduceat(counts[order], starts) for counts in rows[-2:])
        self._parts, self._rows = [np.stack([*rows[:-2, order[starts]], *sums])], len(
            starts
        )


def _count(
    depth: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    word_counter = _KeyCounter(is_word=True)
    ngram_counter = _KeyCounter(is_word=False)
    for batch in batches:
        for held_out in (False, True):
            texts = batch["text"].filter(np.asarray(batch["held_out"]) == held_out)
            for chunk in iter_chunks(texts, limit):
                for keys, ids, _ in _iter_token_batches(texts[chunk], limit):
                    yield from word_counter.add(
                        keys, np.bincount(ids, minlength=len(keys)), held_out
                    )
                for keys, _ in context_tree.iter_ngram_batches(
                    texts[chunk], depth, limit
                ):
                    yield from ngram_counter.add(
                        *np.unique(keys, return_counts=True), held_out
                    )
    yield word_counter.drain()
    yield ngram_counter.drain()


class _CountStats:
    """Totals and the frequent-key cutoff, from a frequency histogram of a few hundred tiers."""

    def __init__(self, counts: DataFrame) -> None:
        tier = F.floor(4 * F.log2("used"))
        train_word_count = F.when(
            F.col("is_word") & (F.col("trained") > 0), F.col("trained")
        )
        histogram = (
            counts.groupBy(tier.alias("tier"))
            .agg(
                F.count("*").alias("keys"),
                F.count_if(~F.col("is_word")).alias("grams"),
                F.count(train_word_count).alias("words"),
                F.coalesce(F.sum(train_word_count), F.lit(0)).alias("tokens"),
            )
            .collect()
        )
        self.grams, self.words, self.tokens = (
            sum(row[name] for row in histogram) for name in ("grams", "words", "tokens")
        )
        # Keys that occur only once (tier 0) are never worth broadcasting.
        capacity = (
            get_size_limit(counts.sparkSession, BROADCAST_BYTES_KEY) // _ENTRY_BYTES
        )
        max_rare_tier = 0
        for row in sorted(histogram, reverse=True):
            capacity -= row["keys"]
            max_rare_tier = max(max_rare_tier, row["tier"] if capacity < 0 else 0)
        self.is_frequent = tier > max_rare_tier


def _compute_word_costs(counts: DataFrame, stats: _CountStats) -> DataFrame:
    probability = (F.col("trained") + 0.5) / (stats.tokens + 0.5 * (stats.words + 1))
    is_known = (F.col("trained") > 0).alias("is_known")
    words = counts.where("is_word")
    return words.select(
        *_KEY_COLUMNS, "used", F.log10(probability).alias("cost"), is_known
    )


def _compute_ngram_costs(
    counts: DataFrame, stats: _CountStats, depth: int
) -> DataFrame:
    """Compute each n-gram's code length. Only the top tree, at most 65,536 slots, is collected.

    Frequent contexts do not skew a single task: a subtree has at most 65,536 n-grams, and each
    slot above it has at most 256 children.
    """
    spark = counts.sparkSession
    min_shards = (
        stats.grams * _ROWS_PER_NGRAM // get_size_limit(spark, ROWS_PER_TASK_KEY)
    )
    shard_count = max(min_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(shard_count, "shard").groupBy("shard")

    def aggregate_shard_roots(ngrams: pa.Table) -> pa.Table:
        keys, train_counts = map(
            np.asarray, ngrams.sort_by("key").select(["key", "trained"]).columns
        )
        sums = context_tree.aggregate_subtree_roots(keys, train_counts, depth)
        return sums.append_column("shard", pa.repeat(ngrams["shard"][0], len(sums)))

    ngram_counts = counts.where("NOT is_word").drop("key_rest")
    shards = group_by_shard(
        ngram_counts.withColumn("shard", _shard_id(depth, shard_count))
    )
    subtrees = written(
        shards.applyInArrow(aggregate_shard_roots, f"{_CONTEXTS_SCHEMA}, shard int")
    )
    top_tree, mixtures = _weight_upper_levels(subtrees, subtree_depth(depth) - 1)

    def compute_shard_costs(ngrams: pa.Table, shard_mixtures: pa.Table) -> pa.Table:
        ngrams = ngrams.sort_by("key")
        keys, train_counts = map(np.asarray, ngrams.select(["key", "trained"]).columns)
        code_lengths = context_tree.compute_code_lengths(
            keys, train_counts, depth, top_tree, shard_mixtures
        )
        return ngrams.select(["is_word", "key", "used"]).append_column(
            "cost", [code_lengths]
        )

    cogrouped = shards.cogroup(
        group_by_shard(subtrees.select("shard", "slot").join(mixtures, "slot"))
    )
    costs = cogrouped.applyInArrow(
        compute_shard_costs, "is_word boolean, key long, used long, cost double"
    )
    return costs.selectExpr("*", "0L AS key_rest", "false AS is_known")


def _shard_id(depth: int, shard_count: int) -> Column:
    subtree_id = F.shiftright("key", 8 * (depth + 1 - subtree_depth(depth)))
    return F.pmod(F.xxhash64(subtree_id), F.lit(shard_count)).cast("int")


def _weight_upper_levels(
    children: DataFrame, context_length: int
) -> tuple[TopTree, DataFrame]:
    """Return the top tree and the mixture coefficients for each `slot` in `children`.

    The coefficients cover the levels below the top tree, down to `context_length` bytes. Each byte
    of context takes one aggregation to roll counts up and one join to propagate mixtures down.
    """
    sum_exprs = (F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
    sums = children.groupBy("slot").agg(*sum_exprs)
    if context_length < TOP_TREE_DEPTH:
        return TopTree.over(sums.toArrow()), sums.selectExpr(
            "slot", "0D AS base", "1D AS scale"
        )

    schema = f"{_CONTEXTS_SCHEMA}, base double, scale double"
    weighted = written(sums.mapInArrow(context_tree.weigh_branches, schema))
    parent = F.expr("shiftleft(shiftright(slot, 16), 8) | (slot & 255)")
    top_tree, parent_mixtures = _weight_upper_levels(
        weighted.withColumn("slot", parent), context_length - 1
    )
    level_mixtures = weighted.select("slot", "base", "scale")
    if context_length == TOP_TREE_DEPTH:
        return top_tree, level_mixtures
    joined = level_mixtures.withColumn("parent", parent).join(
        parent_mixtures.toDF("parent", "shift", "share"), "parent"
    )
    mixtures = joined.selectExpr(
        "slot", "shift + share * base AS base", "share * scale AS scale"
    )
    return top_tree, mixtures


class _FrequentCostTable:
    """Lookup table of frequent word and n-gram costs, sent to every task."""

    def __init__(self, entries: pa.Table, depth: int, limit: int) -> None:
        is_word, keys, key_rests, costs, is_known = map(np.asarray, entries.columns)
        word_keys = _to_sortable_keys(
            np.column_stack([keys[is_word], key_rests[is_word]])
        )
        order = np.argsort(word_keys)
        self._depth, self._limit = depth, limit
        self._grams = keys[~is_word]
        self._words = word_keys[order]
        # Looking up a rare key returns index -1, which selects the trailing zero.
        self._bits = np.append(costs[~is_word], 0)
        self._log_chances = np.append(costs[is_word][order], 0)
        self._is_known = np.append(is_known[is_word][order], False)

    @cached_property
    def _gram_index(self) -> pd.Index:
        return pd.Index(self._grams)

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum frequent-key costs per text segment and key type, listing the other keys in `rare`."""
        for batch in batches:
            for chunk in iter_chunks(batch["text"], self._limit):
                texts = batch["text"][chunk]
                metadata = batch.drop_columns("text")[chunk]
                for sums in chain(self._word_sums(texts), self._gram_sums(texts)):
                    yield pa.record_batch(
                        dict(zip(metadata.column_names, metadata.columns)) | sums
                    )

    def _word_sums(self, texts: pa.Array) -> Iterator[dict]:
        for keys, ids, text_ids in _iter_token_batches(texts, self._limit):
            entry_idx = _find_in_sorted(self._words, _to_sortable_keys(keys))[ids]
            rare_idx = np.flatnonzero(entry_idx < 0)
            rare_idx = rare_idx[np.argsort(text_ids[rare_idx], kind="stable")]
            rare_keys = to_struct_array(
                key=keys[ids[rare_idx], 0], key_rest=keys[ids[rare_idx], 1]
            )
            yield {
                "is_word": np.full(len(texts), True),
                "n": np.bincount(text_ids, minlength=len(texts)),
                "n_known": np.bincount(
                    text_ids[self._is_known[entry_idx]], minlength=len(texts)
                ),
                "cost": np.bincount(
                    text_ids, self._log_chances[entry_idx], len(texts)
                ).astype(float),
                "rare": to_list_array(rare_keys, text_ids[rare_idx], len(texts)),
            }

    def _gram_sums(self, texts: pa.Array) -> Iterator[dict]:
        for ngrams, offsets in context_tree.iter_ngram_batches(
            texts, self._depth, self._limit
        ):
            entry_idx = self._gram_index.get_indexer(ngrams)
            rare_idx = np.flatnonzero(entry_idx < 0)
            rare_keys = to_struct_array(
                key=ngrams[rare_idx], key_rest=np.zeros_like(rare_idx)
            )
            yield {
                "is_word": np.full(len(texts), False),
                "n": np.diff(offsets),
                "n_known": np.zeros(len(texts), np.int64),
                "cost": np.add.reduceat(self._bits[entry_idx], offsets[:-1]),
                "rare": to_list_array(
                    rare_keys,
                    np.searchsorted(offsets, rare_idx, "right") - 1,
                    len(texts),
                ),
            }


def _to_sortable_keys(keys: np.ndarray) -> np.ndarray:
    """Pack each (`key`, `key_rest`) row into one 16-byte value for sorting and binary search."""
    return np.ascontiguousarray(keys).view("S16").ravel()


def _find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in `sorted_values`, or -1 if it is missing."""
    indices = np.searchsorted(sorted_values, targets, "right") - 1
    candidates = np.flatnonzero(indices >= 0)
    indices[candidates[sorted_values[indices[candidates]] != targets[candidates]]] = -1
    return indices
