"""Pack documents into training sequences with a fixed mix of sources.

Each source is a queue of its documents' tokens in hash order, and deficit round-robin over the
queues fills the windows. Texts are tokenized once and their token ids shuffled once. Each queue is
split into segments (the `stretch` column) in proportion to its size, so a source with a third of
the corpus gets a third of the tasks. Each task derives the deficits at the start of its segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railreach.llm.arrays import lengths_to_offsets, from_binary, runs, to_binary
from railreach.llm.round_robin import RoundRobin, SplitSide
from railreach.llm.texts import iter_chunks
from railreach.llm.tokens import Encoder
from railreach.operators.joins import enrich
from railreach.operators.ranking import with_row_number
from railreach.operators.scratch import written
from railreach.operators.sizing import (
    ROWS_PER_TASK_KEY,
    MeasuredFrame,
    checkpoint_and_measure,
    get_size_limit,
    spread,
)

_SEGMENT_KEYS = ["queue", "stretch"]
_SEGMENTS_PER_TASK = 8
_COPIES_PER_BATCH = 2**14
_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    window: int = 4096,
    shares: Mapping[str, float] | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of `window` tokens.

    Each output row is a piece of document `doc_id` from `source`, covering `length` of its
    `doc_tokens` tokens from `start`. The piece is placed at `offset` in `sequence_id`, and `ids`
    holds its tokens as little-endian unsigned 32-bit integers. Each token belongs to exactly one
    piece, and only the last sequence can be partially filled.

    `shares` maps sources to mixing weights. Each sequence matches those proportions to within a few
    tokens until a source is exhausted; unlisted sources are packed last. By default each source is
    weighted by its share of the corpus, so none runs out early. Every source, including null, has
    its own queue and deficit, regardless of the number of sources.

    A null or empty text yields only the end token. Duplicate rows are packed once per occurrence.
    The result does not depend on how the input is partitioned.
    """
    if window < 1 or any(
        not 0 <= share < math.inf for share in (shares or {}).values()
    ):
        raise ValueError(
            "The window is positive, and shares are finite and not negative."
        )
    token_ids = encoder.ids(docs.sparkSession).alias("ids")
    token_count = F.expr(f"octet_length(ids) div {encoder.dtype.itemsize}")
    encoded_df = written(
        docs.select("doc_id", F.col("source").cast("string"), token_ids).withColumns(
            {"doc_tokens": token_count, "lot": _shuffle_key("doc_id", "ids")}
        )
    )
    shares = dict(sorted((shares or {}).items()))
    queue_stats, group_sizes = _compute_queue_stats(encoded_df, list(shares))
    id_type = encoded_df.schema["doc_id"].dataType.simpleString()
    return _assign_queue_positions(
        _salt_duplicates(encoded_df), queue_stats, sum(group_sizes)
    ).mapInArrow(
        partial(
            _split_into_pieces,
            RoundRobin(group_sizes, [0, *shares.values()], window),
            encoder.dtype,
        ),
        f"doc_id {id_type}, source string, doc_tokens long, start long, length long, "
        "sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens`, `ids` and piece `offsets`.

    `ids` is padded to `window` tokens, unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()),
            pad_length.cast("int"),
        )
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .withColumns(
            {
                "ids": F.concat(concatenated_ids, padding),
                "offsets": F.col("parts.offset"),
            }
        )
        .drop("parts")
    )


def _shuffle_key(*columns: str) -> Column:
    """Return the non-negative hash that orders a document within its queue."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def _salt_duplicates(encoded_df: DataFrame) -> DataFrame:
    """Salt the shuffle key (`lot`) of duplicate rows that would overload a single segment.

    Duplicates are counted and regenerated, so their salts do not depend on the input order.
    """
    max_tokens = get_size_limit(encoded_df.sparkSession, ROWS_PER_TASK_KEY)
    key_stats_df = encoded_df.groupBy("lot").agg(
        F.expr("count(*) rows"), F.expr("sum(doc_tokens) tokens")
    )
    hot_keys = checkpoint_and_measure(
        key_stats_df.where(f"rows > 1 AND tokens > {max_tokens}").select("lot")
    )
    if not hot_keys.rows:
        return encoded_df
    counts_df = (
        enrich(encoded_df, hot_keys, "lot", "left_semi")
        .groupBy(encoded_df.columns)
        .count()
    )
    batch_start = F.expr(f"explode(sequence(1, count, {_COPIES_PER_BATCH}))")
    copy_number = F.expr(
        f"explode(sequence(first, least(first + {_COPIES_PER_BATCH - 1}, count)))"
    )
    copies_df = spread(
        counts_df.withColumn("first", batch_start), "lot", "first"
    ).withColumn("copy", copy_number)
    salted_df = copies_df.withColumn("lot", _shuffle_key("lot", "copy")).select(
        encoded_df.columns
    )
    return enrich(encoded_df, hot_keys, "lot", "left_anti").unionByName(salted_df)


def _queue_key() -> Column:
    """Return a non-null queue key derived from `source`."""
    return F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("queue")


def _compute_queue_stats(
    encoded_df: DataFrame, weighted_sources: list[str]
) -> tuple[MeasuredFrame, list[int]]:
    """Return each queue's token count and split-tree path, and the token count of each group.

    Each weighted source is its own group. All others share group 0, which is bisected recursively
    down to single queues; `halves` is the path to each. Only group sizes are collected to the
    driver.
    """
    group = F.array_position(
        F.lit(weighted_sources).cast("array<string>"), F.col("source")
    )
    by_queue = encoded_df.groupBy(
        _queue_key(), F.coalesce(group, F.lit(0)).alias("group")
    )
    ranked_df = with_row_number(
        by_queue.agg(F.sum("doc_tokens").alias("tokens")),
        "rank",
        ["tokens", "queue"],
        ["group"],
    )
    queues = checkpoint_and_measure(ranked_df)
    group_sizes = dict(queues.frame.groupBy("group").sum("tokens").collect())

    split_keys = ["group", "level", "split"]
    levels = F.expr(f"explode(sequence(0, {queues.rows.bit_length()}))")
    split_members_df = queues.frame.withColumn("level", levels).selectExpr(
        "*",
        "shiftright(rank - 1, level + 1) AS split",
        "bit_get(rank - 1, level) = 1 AS is_second",
    )
    side_sizes_expr = (
        "array(sum(if(is_second, 0, tokens)), sum(if(is_second, tokens, 0))) AS sizes"
    )
    path_expr = (
        "sort_array(collect_list(struct(level, sizes, is_second)), false) AS halves"
    )
    paths_df = (
        enrich(
            split_members_df,
            split_members_df.groupBy(split_keys).agg(F.expr(side_sizes_expr)),
            split_keys,
        )
        .groupBy("queue", "group", "tokens")
        .agg(F.expr(path_expr))
    )
    return checkpoint_and_measure(paths_df), [
        group_sizes.get(group_id, 0) for group_id in range(len(weighted_sources) + 1)
    ]


def _assign_queue_positions(
    encoded_df: DataFrame, queue_stats: MeasuredFrame, total_tokens: int
) -> DataFrame:
    """Add each document's `queue` and token `position` in it, sorting rows within each segment."""
    num_partitions = int(
        encoded_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_segments = F.ceil(
        F.col("tokens") / max(total_tokens, 1) * _SEGMENTS_PER_TASK * num_partitions
    )
    segmented_df = enrich(
        encoded_df.withColumn("queue", _queue_key()), queue_stats, "queue"
    ).withColumn("stretch", F.shiftright(F.shiftright("lot", 31) * num_segments, 32))

    # Only large queues have multiple segments, so the partition count bounds the rows collected.
    segment_sizes_df = (
        segmented_df.where(num_segments > 1)
        .groupBy(_SEGMENT_KEYS)
        .agg(F.sum("doc_tokens").alias("size"))
    )
    offsets_pdf = segment_sizes_df.toPandas().sort_values(
        _SEGMENT_KEYS, ignore_index=True
    )
    offsets_pdf["size"] = (
        offsets_pdf.groupby("queue")["size"].cumsum() - offsets_pdf["size"]
    )
    offsets_df = encoded_df.sparkSession.createDataFrame(
        pa.table(offsets_pdf), segment_sizes_df.schema
    )

    segment_window = Window.partitionBy(_SEGMENT_KEYS).orderBy("lot", "doc_id")
    running_total = F.sum("doc_tokens").over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        F.coalesce("origin", F.lit(0)) + running_total - F.col("doc_tokens")
    ).alias("position")
    joined_df = segmented_df.join(
        F.broadcast(offsets_df.toDF(*_SEGMENT_KEYS, "origin")), _SEGMENT_KEYS, "left"
    )
    return joined_df.select(
        "doc_id", "source", "doc_tokens", "queue", "group", "halves", position, "ids"
    )


def _split_into_pieces(
    rounds: RoundRobin, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in (batch[rows] for rows in iter_chunks(batch["ids"])):
            # Queue position minus chunk offset is constant across consecutive documents of a queue.
            position_deltas = (
                docs["position"].to_numpy()
                - lengths_to_offsets(docs["doc_tokens"].to_numpy())[:-1]
            )
            queue_codes = docs["queue"].dictionary_encode().indices.to_numpy()
            for run_start, run_length in zip(*runs(queue_codes, position_deltas)):
                yield _split_consecutive_docs(
                    rounds, dtype, docs.slice(run_start, run_length)
                )


def _split_consecutive_docs(
    rounds: RoundRobin, dtype: np.dtype, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Split consecutive documents of one queue at document and round-robin turn boundaries."""
    token_ids = from_binary(docs["ids"], dtype)[0]
    positions = docs["position"].to_numpy()
    start = int(positions[0])
    end = int(positions[0]) + len(token_ids)
    split_path = docs["halves"][0].as_py()
    sides = [
        SplitSide.of(split["sizes"], split["sizes"], split["is_second"])
        for split in split_path
    ]
    schedule = rounds.turns(docs["group"][0].as_py(), start, end, sides)
    piece_starts = np.union1d(positions, schedule.starts[1:])
    doc_indices = np.searchsorted(positions, piece_starts, "right") - 1
    turn_indices = np.searchsorted(schedule.starts, piece_starts, "right") - 1
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_indices)
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": piece_starts - positions[doc_indices],
            "length": np.diff(piece_starts, append=end),
            "sequence_id": schedule.windows[turn_indices],
            "offset": schedule.offsets[turn_indices]
            + piece_starts
            - schedule.starts[turn_indices],
            "ids": to_binary(
                token_ids.astype(_TOKEN_ID_DTYPE), np.append(piece_starts, end) - start
            ).cast(pa.binary()),
        }
    )
