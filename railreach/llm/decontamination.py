"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
searches it for every suffix of the benchmark. The corpus is never shuffled. The benchmark is sent
to the tasks in size-limited blocks, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A benchmark
has the columns `item_id` and `text`. Ids are cast to strings, with null treated as the empty string.
Rows that share an id count as one item, and a row with no words matches nothing. Items are never
split, regardless of length, so each must fit in a task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.llm.arrays import (
    to_list_array,
    is_run_start,
    lengths_to_group_ids,
    concat_ranges,
    to_struct_array,
)
from railreach.llm.suffix_array import SENTINEL, SuffixArray
from railreach.llm.texts import (
    TokenizedTexts,
    iter_chunks,
    apply_text_udf,
    text_or_empty,
    unique_column_name,
)
from railreach.operators.frames import union_all
from railreach.operators.scratch import written
from railreach.operators.sieve import bloom_enrich
from railreach.operators.sizing import (
    BROADCAST_BYTES_KEY,
    checkpoint_and_measure,
    get_size_limit,
)

SHARD_BYTES = 4 * 2**20
# Upper bound on the memory used by a benchmark's arrays, in bytes per byte of text.
_INDEX_MEMORY_FACTOR = 8
_MATCH_RESULT_SCHEMA = (
    "struct<n_words: long, longest_match: long, "
    "matches: array<struct<start_word: long, end_word: long, item_id: string>>>"
)


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and where.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. A document
    word is a hit if it falls within an occurrence of a window. The result has `doc_id` and:

    - `n_words`, `n_hit` and `contaminated`; a null or empty text has no words and is clean.
    - `item_ids`: the sorted, distinct ids of the items with a matching window.
    - `matches`: for each item, the spans of hit words from `start_word` to `end_word` (exclusive).
    - `longest_match`: the word count of the longest exact match that contains a window, or 0.
    """
    result_df, result_col = _with_matches(
        docs.select("doc_id", "text"), benchmark, window
    )
    matches = F.array_sort(F.col(result_col)["matches"])
    return result_df.select(
        "doc_id",
        f"{result_col}.n_words",
        _count_covered_words(matches).alias("n_hit"),
        (F.size(matches) > 0).alias("contaminated"),
        F.array_sort(F.array_distinct(f"{result_col}.matches.item_id")).alias(
            "item_ids"
        ),
        matches.alias("matches"),
        f"{result_col}.longest_match",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows whose text contains a benchmark window. Null and empty texts are kept."""
    result_df, result_col = _with_matches(docs, benchmark, window)
    return result_df.filter(F.size(F.col(result_col)["matches"]) == 0).drop(result_col)


def find_longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the longest exact match in the corpus for each suffix of each benchmark item.

    Each row is a match of `length` words, starting at `item_word` in `item_id` and at `doc_word` in
    `doc_id`. Ties return a single match. Suffixes whose first word is in no document are omitted.
    """
    corpus = docs.select("doc_id", text_or_empty().alias("text"))
    id_type = corpus.schema["doc_id"].dataType.simpleString()
    schema = (
        f"item_id string, item_word long, length long, doc_id {id_type}, doc_word long"
    )
    partition_matches = union_all(
        corpus.mapInArrow(partial(_find_longest_in_partition, items), schema)
        for items in _split_benchmark(benchmark)
    )
    best_match = F.max(F.struct("length", "doc_id", "doc_word")).alias("best")
    suffix_keys = ["item_id", "item_word"]
    return (
        partition_matches.groupBy(suffix_keys)
        .agg(best_match)
        .select(*suffix_keys, "best.*")
    )


class _SymbolSequence:
    """Tokenized texts concatenated into one `symbols` array, with a sentinel after each text."""

    def __init__(self, words: TokenizedTexts, ids: np.ndarray) -> None:
        self.symbols = np.insert(ids, words.bounds[1:], SENTINEL)
        self.counts = words.counts
        self._starts = words.bounds + np.arange(len(words.bounds))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map sequence positions to text indices and word offsets within those texts."""
        text_idx = np.searchsorted(self._starts, positions, "right") - 1
        return text_idx, positions - self._starts[text_idx]


class _BenchmarkBlock(_SymbolSequence):
    """A tokenized block of benchmark items."""

    def __init__(self, rows: pa.Table) -> None:
        words = TokenizedTexts.of(rows["text"].combine_chunks())
        super().__init__(words, words.ids)
        self.vocabulary = words.vocabulary
        self.ids = rows["item_id"].combine_chunks()

    def index(self, texts: pa.Array) -> tuple[_SymbolSequence, SuffixArray]:
        """Encode a shard and build its suffix array. Out-of-vocabulary words act as sentinels."""
        words = TokenizedTexts.of(texts)
        shard = _SymbolSequence(words, words.ids_in(self.vocabulary))
        return shard, SuffixArray(shard.symbols)


def _split_benchmark(benchmark: DataFrame) -> Iterator[_BenchmarkBlock]:
    """Hash-partition the benchmark into one or more blocks, each small enough to broadcast."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = checkpoint_and_measure(
        benchmark.select(item_id, text_or_empty().alias("text")).distinct()
    )
    max_block_bytes = (
        get_size_limit(benchmark.sparkSession, BROADCAST_BYTES_KEY)
        / _INDEX_MEMORY_FACTOR
    )
    num_blocks = max(
        1, min(items.rows, math.ceil(items.size_bytes / max(max_block_bytes, 1)))
    )
    for block_id in range(num_blocks):
        is_in_block = (
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        yield _BenchmarkBlock(items.frame.filter(is_in_block).toArrow())


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, str]:
    """Add a `_MATCH_RESULT_SCHEMA` column and return the DataFrame and that column's name."""
    if window < 1:
        raise ValueError("A window holds at least one word.")
    result_col, extra_col, digest_col = (
        unique_column_name(docs, name) for name in ("found", "more", "content")
    )
    searches = (
        apply_text_udf(
            partial(_search_shard, items, window),
            _MATCH_RESULT_SCHEMA,
            chunk_bytes=SHARD_BYTES,
        )
        for items in _split_benchmark(benchmark)
    )
    first_search = next(searches)
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias(digest_col)
    # For the remaining blocks, materialize only the matches, keyed by a digest of the text.
    extra_dfs = [
        written(
            docs.select(digest, search.alias("hit"))
            .filter("size(hit.matches) > 0")
            .distinct()
        )
        for search in searches
    ]
    if not extra_dfs:
        return docs.withColumn(result_col, first_search), result_col
    merge_expr = "struct(max(hit.longest_match) longest, flatten(collect_list(hit.matches)) matches)"
    extra_matches = (
        union_all(extra_dfs)
        .groupBy(digest_col)
        .agg(F.expr(merge_expr).alias(extra_col))
    )
    combined = F.struct(
        f"{result_col}.n_words",
        F.greatest(f"{result_col}.longest_match", f"{extra_col}.longest").alias(
            "longest_match"
        ),
        F.concat(
            f"{result_col}.matches", F.coalesce(f"{extra_col}.matches", F.array())
        ).alias("matches"),
    )
    joined = bloom_enrich(
        docs.withColumn(digest_col, digest), extra_matches, [digest_col], "left"
    )
    return (
        joined.withColumn(result_col, first_search)
        .withColumn(result_col, combined)
        .drop(digest_col, extra_col),
        result_col,
    )


def _search_shard(
    items: _BenchmarkBlock, window: int, texts: pa.Array
) -> pa.StructArray:
    shard, index = items.index(texts)
    longest = np.zeros(len(texts), np.int64)
    windows = [np.empty((0, 4), np.int64)]
    for length, starts, low, high in index.search(items.symbols, window):
        item_idx = items.locate(starts)[0]
        min_length = np.minimum(items.counts[item_idx], window)
        # Identical matches share a suffix array range, so deduplicate to expand each range once.
        range_starts, first_idx = np.unique(
            low[min_length <= length], return_index=True
        )
        ranks = concat_ranges(
            range_starts, high[min_length <= length][first_idx] - range_starts
        )
        longest[shard.locate(index.order[ranks])[0]] = length
        windows.append(
            np.column_stack([item_idx, min_length, low, high])[min_length == length]
        )

    item_idx, length, low, high = np.unique(np.concatenate(windows), axis=0).T
    window_idx = lengths_to_group_ids(high - low)
    starts = index.order[concat_ranges(low, high - low)]
    item_idx, starts, ends = _merge_overlapping_spans(
        item_idx[window_idx], starts, starts + length[window_idx]
    )
    text_idx, start_word = shard.locate(starts)
    matches = to_struct_array(
        start_word=start_word,
        end_word=start_word + ends - starts,
        item_id=items.ids.take(item_idx),
    )
    return to_struct_array(
        n_words=shard.counts,
        longest_match=longest,
        matches=to_list_array(matches, text_idx, len(texts)),
    )


def _merge_overlapping_spans(
    item_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge each item's overlapping or adjacent equal-length spans and sort the result by start."""
    order = np.lexsort((starts, item_idx))
    item_idx = item_idx[order]
    starts = starts[order]
    ends = ends[order]
    is_new_span = is_run_start(item_idx) | (starts > np.roll(ends, 1))
    item_idx = item_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    order = np.argsort(starts, kind="stable")
    return [item_idx[order], starts[order], ends[order]]


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by the union of the spans, which must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end_word"])
        newly_covered = end - F.greatest(acc["end"], span["start_word"])
        return F.struct(end.alias("end"), (acc["size"] + newly_covered).alias("size"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("end"), zero.alias("size")), add_span
    )["size"]


def _find_longest_in_partition(
    items: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's longest match per suffix, if it is longer than those of earlier shards."""
    best_lengths = np.zeros(len(items.symbols), np.int64)
    for batch in batches:
        for rows in iter_chunks(batch["text"], SHARD_BYTES):
            shard, index = items.index(batch["text"][rows])
            lengths = np.zeros_like(best_lengths)
            positions = np.zeros_like(best_lengths)
            for length, starts, low, _ in index.search(items.symbols, 1):
                lengths[starts], positions[starts] = length, index.order[low]
            # A suffix pruned from the search inherits the rest of the earlier match that ends last.
            suffixes = np.arange(len(best_lengths))
            ends = np.maximum.accumulate(suffixes + lengths)
            source = np.maximum.accumulate(suffixes * (suffixes + lengths == ends))
            lengths = ends - suffixes
            positions = positions[source] + suffixes - source
            improved = np.flatnonzero(lengths > best_lengths)
            best_lengths[improved] = lengths[improved]
            item_idx, item_word = items.locate(improved)
            doc_idx, doc_word = shard.locate(positions[improved])
            yield pa.record_batch(
                {
                    "item_id": items.ids.take(item_idx),
                    "item_word": item_word,
                    "length": lengths[improved],
                    "doc_id": pc.take(batch["doc_id"][rows], doc_idx),
                    "doc_word": doc_word,
                }
            )
