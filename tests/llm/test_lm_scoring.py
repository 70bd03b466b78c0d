"""Test code lengths against a recursive reference implementation of context-tree weighting."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railreach.llm import lm_scoring
from railreach.llm.context_tree import MAX_DEPTH, iter_ngram_batches, extract_ngrams
from railreach.llm.lm_scoring import score_texts
from tests.llm.support import documents, lower, random_text, with_edge_case_rows
from tests.support import assert_same_rows, to_records, rows


def iter_bit_events(text: str | None, depth: int):
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[position - depth : position][::-1], bits[
                bit_index
            ]


def log_weighted(events: Counter) -> float:
    """Return the log of the context-tree weighted probability, given (context, bit) counts."""
    bit_counts = Counter()
    children = defaultdict(Counter)
    for (context, bit), count in events.items():
        bit_counts[bit] += count
        if context:
            children[context[0]][context[1:], bit] += count
    log_node = sum(
        math.lgamma(count + 0.5) - math.lgamma(0.5) for count in bit_counts.values()
    )
    log_node -= math.lgamma(bit_counts.total() + 1)
    log_split = sum(map(log_weighted, children.values())) if children else log_node
    return max(log_node, log_split) + math.log(
        (1 + math.exp(-abs(log_node - log_split))) / 2
    )


def expected_scores(docs: list[tuple], depth: int):
    def split_tokens(text):
        return [*re.findall(r"[^ \t-\r]+", lower(text)), None]

    trees = defaultdict(Counter)
    word_counts = Counter()
    for text in (text for doc_id, text in docs if doc_id not in (2, -4)):
        word_counts.update(split_tokens(text))
        for node, *event in iter_bit_events(text, depth):
            trees[node][tuple(event)] += 1
    train_log_probs = {node: log_weighted(tree) for node, tree in trees.items()}
    for doc_id, text in docs:
        doc_events = list(iter_bit_events(text, depth))
        bits = sum(
            train_log_probs.get(node, 0)
            - log_weighted(trees[node] + Counter([tuple(event)]))
            for node, *event in doc_events
        ) / math.log(2)
        counts, total = [
            word_counts[token] for token in split_tokens(text)
        ], word_counts.total()
        unigram_log_prob = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(word_counts) + 1)))
            for count in counts
        )
        baseline = len(counts), sum(map(bool, counts)), total, unigram_log_prob
        yield doc_id, doc_id in (2, -4), *baseline, -bits * math.log10(
            2
        ), bits, 8 * bits / len(doc_events)


def test_scores_match_reference(spark, either_size):
    rng = random.Random(1)
    depth = {"small": 4, "large": 2}[either_size]
    docs = with_edge_case_rows(
        [random_text(rng, 9, 1), "Ba ba\tBA.", "ba ce unseen", "ce di " * 4]
    )
    scores_df = score_texts(documents(spark, docs), F.col("doc_id").isin(2, -4), depth)
    assert_same_rows(rows(scores_df), expected_scores(docs, depth))


def test_max_depth_scores_match_reference_with_nested_branches(spark):
    docs = with_edge_case_rows(
        ["abcdex zbcdey " * 3, "abcde abcdf", "abcdex unseen", "ce di " * 4]
    )
    scores_df = score_texts(
        documents(spark, docs), F.col("doc_id").isin(2, -4), MAX_DEPTH
    )
    assert_same_rows(rows(scores_df), expected_scores(docs, MAX_DEPTH))


def test_ngrams_with_common_two_byte_context_are_sharded_without_skew(spark):
    rng = random.Random(4)
    words = (
        "".join(map(chr, rng.choices(range(33, 127), k=3))) + "e" for _ in range(5000)
    )
    ngrams = np.unique(extract_ngrams(pa.array([" ".join(words)]), 4)[0])
    skewed_keys = pa.table({"key": ngrams[ngrams >> 24 == int.from_bytes(b" e")]})
    shard_sizes = dict(
        rows(
            spark.createDataFrame(skewed_keys)
            .groupBy(lm_scoring._shard_id(4, 8))
            .count()
        )
    )
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < len(skewed_keys) / 4


def test_chunking_long_texts_does_not_change_scores(spark):
    texts = [
        random_text(random.Random(3), 9, 1),
        "Ba" + " " * 22 + "ba",
        "ba ce unseen",
        "é" * 12,
    ]
    docs = with_edge_case_rows(texts)
    scores_df = score_texts(
        documents(spark, docs), F.col("doc_id").isin(2, -4), 3, chunk_bytes=4
    )
    assert_same_rows(rows(scores_df), expected_scores(docs, 3))


@pytest.mark.parametrize("limit", [1, 3, 5, 19, 20])
def test_batches_preserve_ngrams_and_respect_size_limit(limit):
    text = pa.array(["ba ké 😀 ba ce di"])
    batches = [ngrams for ngrams, _ in iter_ngram_batches(text, 4, limit)]
    assert np.concatenate(batches).tolist() == extract_ngrams(text, 4)[0].tolist()
    assert max(map(len, batches)) <= limit + 1


def test_distinguishes_words_with_partial_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        lm_scoring.xxhash, "xxh3_128_digest", lambda word: word.rjust(16, b"\0")
    )
    batch = pa.record_batch({"held_out": [False], "text": ["a b a c a b"]})
    words = next(lm_scoring._count(2, 4, [batch])).to_pandas()
    counts = words.groupby(["is_word", "key", "key_rest"], as_index=False)[
        "trained"
    ].sum()
    assert counts["trained"].tolist() == [1, 3, 2, 1]

    entries = pa.table(counts[1:3].astype({"trained": float}).assign(is_known=True))
    [totals] = next(
        lm_scoring._FrequentCostTable(entries, 2, 100).add_up([batch])
    ).to_pylist()
    assert (totals["n"], totals["n_known"], totals["cost"], len(totals["rare"])) == (
        7,
        5,
        13,
        2,
    )


def test_held_out_text_needs_fewer_bits_than_shuffled_text(spark):
    rng = random.Random(2)
    text = random_text(rng, 300)
    docs = [
        (0, random_text(rng, 200_000)),
        (1, text),
        (2, "".join(rng.sample(text, len(text)))),
    ]
    scores = to_records(
        score_texts(documents(spark, docs), F.col("doc_id") > 0).orderBy("doc_id")
    )
    assert scores[0]["n_tokens"] == scores[0]["n_known"] == 200_001
    # Each word has three syllables drawn from 16, giving 12 bits of entropy per word.
    assert scores[1]["bits"] == pytest.approx(300 * 12, rel=0.2)
    assert scores[2]["bits"] > 3 * scores[1]["bits"]


def test_scores_eight_bits_per_byte_without_training_data(spark):
    actual = rows(score_texts(documents(spark, [(1, "é a")]), F.lit(True)))
    assert_same_rows(actual, [(1, True, 3, 0, 0, 0.0, -40 * math.log10(2), 40.0, 8.0)])
    assert rows(score_texts(documents(spark, []), F.lit(False))) == []
