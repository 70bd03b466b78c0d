"""Test that sequence packing is lossless and its scheduler matches a sequential reference."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railreach.llm.packing import pack_documents, assemble_sequences
from railreach.llm.round_robin import WEIGHT_SCALE, RoundRobin
from railreach.llm.tokens import Encoder
from railreach.operators.sizing import ROWS_PER_TASK_KEY
from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import sort_rows, to_records, rows, session_settings


def vocabulary(name: str = "word_bpe_49k") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(vocabulary(), end_id=2, by_word=True)


def unpacked(ids: bytes, dtype="<u4") -> tuple:
    return tuple(np.frombuffer(ids, dtype).tolist())


def places(scheduler: RoundRobin, queue: int, start: int, end: int) -> list[int]:
    turns = scheduler.turns(queue, start, end)
    token_indices = np.arange(start, end)
    turn_indices = np.searchsorted(turns.starts, token_indices, "right") - 1
    return (
        (turns.windows * scheduler.window + turns.offsets - turns.starts)[turn_indices]
        + token_indices
    ).tolist()


@pytest.mark.parametrize("seed", range(30))
def test_round_robin_fills_each_position_once_regardless_of_task_split(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(2, 400) for _ in range(rng.randint(1, 7))]
    scheduler = RoundRobin(
        sizes, rng.choices([0, 0.01, 1, 7], k=len(sizes)), rng.choice([1, 5, 64])
    )
    positions = [places(scheduler, queue, 0, size) for queue, size in enumerate(sizes)]
    assert sorted(sum(positions, [])) == list(range(sum(sizes)))
    for queue, size in enumerate(sizes):
        split_at = rng.randrange(1, size)
        assert (
            places(scheduler, queue, 0, split_at)
            + places(scheduler, queue, split_at, size)
            == positions[queue]
        )


def reference_deficit_round_robin(
    sizes: list[int], weights: list[int], window: int
) -> list[list[int]]:
    """Run deficit round-robin sequentially. Queues must be listed in order of exhaustion."""
    remaining, deficits, schedule = list(sizes), [WEIGHT_SCALE // 2] * len(sizes), []
    while sum(remaining):
        capacity = min(window, sum(remaining))
        for queue, weight in enumerate(weights):
            deficits[queue] += capacity * round(
                WEIGHT_SCALE * weight / sum(weights[queue:])
            )
            allocated = min(
                max(
                    deficits[queue] // WEIGHT_SCALE,
                    capacity - sum(remaining[queue + 1 :]),
                ),
                remaining[queue],
            )
            deficits[queue] -= allocated * WEIGHT_SCALE
            remaining[queue], capacity = (
                remaining[queue] - allocated,
                capacity - allocated,
            )
            schedule += [queue] * allocated
    return [
        np.flatnonzero(np.array(schedule) == queue).tolist()
        for queue in range(len(sizes))
    ]


@pytest.mark.parametrize("seed", range(30))
def test_round_robin_matches_sequential_reference(seed):
    rng = random.Random(seed)
    queues = [
        (rng.randint(1, 400), weight)
        for weight in rng.choice([(1, 2, 5, 8), (3, 5), (1,)])
    ]
    sizes, weights = zip(*sorted(queues, key=lambda queue: queue[0] / queue[1]))
    scheduler = RoundRobin(sizes, weights, rng.choice([1, 7, 64]))
    actual = [places(scheduler, queue, 0, size) for queue, size in enumerate(sizes)]
    assert actual == reference_deficit_round_robin(sizes, weights, scheduler.window)


def test_deficits_prevent_mixture_drift_over_trillions_of_tokens():
    scheduler = RoundRobin([10**13, 3 * 10**13], [1, 2], window=4096)
    turns = scheduler.turns(0, 9 * 10**12, 9 * 10**12 + 50_000)
    assert np.abs(turns.starts - turns.windows * 4096 / 3).max() < 9 * 10**12 / 2**29
    assert Counter(np.diff(turns.starts[:31]).tolist()) == {1365: 20, 1366: 10}


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    rng = random.Random(1)
    fragments = [*"aZ.,'s 9\n\x00\x1c\u0301\u00a0Σİ😀", "<|endoftext|>", "'re", "th"]
    fragments += [*"×÷ßÉ\u030c", " J", " Th", "<|Endoftext|>"]
    docs = with_edge_case_rows(
        "".join(rng.choices(fragments, k=40)) for _ in range(500)
    )
    tokenizer = Tokenizer.from_file(vocabulary(name))
    encoder = Encoder(vocabulary(name), 2, by_word)
    actual = rows(documents(spark, docs).select("doc_id", encoder.ids(spark)))
    assert sort_rows(
        (doc_id, unpacked(ids, encoder.dtype)) for doc_id, ids in actual
    ) == sort_rows(
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in docs
    )


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="by word"):
        Encoder(vocabulary("byte_bpe_50k"), 2, by_word=True)


def test_every_token_is_packed_once(spark, encoder):
    rng = random.Random(2)
    texts = [random_text(rng, rng.randint(1, 60)) for _ in range(60)] + [
        "long " * 250_000
    ]
    docs = [
        (*row, rng.choice([None, *"aabcdef"])) for row in with_edge_case_rows(texts)
    ]
    packed_df = pack_documents(documents(spark, docs), encoder, window=500)
    segments = to_records(packed_df)
    tokenizer = Tokenizer.from_file(vocabulary())
    assert Counter(
        (segment["doc_id"], segment["doc_tokens"], *token)
        for segment in segments
        for token in enumerate(unpacked(segment["ids"]), segment["start"])
    ) == Counter(
        (doc_id, len(ids) + 1, *token)
        for doc_id, text, _ in docs
        for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids]
        for token in enumerate([*ids, 2])
    )

    stream = []
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        assert divmod(len(stream), 500) == (segment["sequence_id"], segment["offset"])
        assert (
            len(segment["ids"])
            == 4 * segment["length"]
            <= 4 * (500 - segment["offset"])
        )
        stream += unpacked(segment["ids"])
    sequence_bytes = b"".join(
        row[2] for row in rows(assemble_sequences(packed_df, 500, pad_id=7))
    )
    assert unpacked(sequence_bytes) == (*stream, *[7] * (-len(stream) % 500))
    reordered_df = documents(spark, docs[::-1]).coalesce(1)
    assert rows(pack_documents(reordered_df, encoder, window=500)) == rows(packed_df)


def test_windows_match_target_mixture_until_sources_are_exhausted(spark, encoder):
    docs = [
        (doc_id, "word " * 99, source)
        for doc_id, source in enumerate("aabbbbbbbbccccccd")
    ]
    windows = [Counter() for _ in range(17)]
    for segment in to_records(
        pack_documents(documents(spark, docs), encoder, 100, {"a": 5, "b": 3, "c": 2})
    ):
        windows[segment["sequence_id"]][segment["source"]] += segment["length"]
    assert windows[:4] == [{"a": 50, "b": 30, "c": 20}] * 4
    assert windows[4:15] == [{"b": 60, "c": 40}] * 11
    assert windows[16] == {"d": 100}


def test_windows_preserve_proportions_for_hundreds_of_sources(spark, encoder):
    sizes = np.array([1, 3, *[20] * 150, *[60] * 150, 7996])
    docs = [
        (n, "word " * (size - 1), str(n) if n else None) for n, size in enumerate(sizes)
    ]
    token_counts = np.zeros((20, len(sizes)))
    for segment in to_records(
        pack_documents(documents(spark, docs), encoder, window=1000)
    ):
        token_counts[segment["sequence_id"], segment["doc_id"]] += segment["length"]
    assert (token_counts.sum(axis=1) == 1000).all()
    assert (
        np.abs(
            token_counts.cumsum(axis=0) - np.outer(np.arange(1, 21) / 20, sizes)
        ).max()
        < 2
    )


def test_packs_all_duplicate_rows_across_multiple_tasks(spark, encoder):
    docs_df = documents(
        spark, [(None, "same words", "a")] * 20_000 + [(1, "other", "a")]
    )
    with session_settings(
        spark, {ROWS_PER_TASK_KEY: "1000", "spark.sql.adaptive.enabled": "false"}
    ):
        segments = to_records(
            pack_documents(docs_df, encoder).withColumn("task", F.spark_partition_id())
        )
    assert Counter(row["doc_id"] for row in segments if row["start"] == 0) == {
        None: 20_000,
        1: 1,
    }
    spans = sorted(
        (row["sequence_id"] * 4096 + row["offset"], row["length"]) for row in segments
    )
    assert [*map(sum, spans)] == [*(start for start, _ in spans[1:]), 3 * 20_000 + 2]
    assert max(Counter(row["task"] for row in segments).values()) < 20_000 / 3


def test_empty_table_and_unpadded_sequence(spark, encoder):
    assert rows(pack_documents(documents(spark, []), encoder)) == []
    [(_, num_tokens, ids, offsets)] = rows(
        assemble_sequences(pack_documents(documents(spark, [(1, None)] * 4), encoder))
    )
    assert (num_tokens, unpacked(ids), offsets) == (4, (2, 2, 2, 2), (0, 1, 2, 3))
