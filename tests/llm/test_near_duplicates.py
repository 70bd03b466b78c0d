"""Test MinHash signatures, bounds and duplicate classes against exact pairwise weighted Jaccard."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from railreach.llm.bag_minhash import Bags
from railreach.llm.near_duplicates import (
    _LinkFinder,
    drop_near_duplicates,
    find_duplicate_classes,
)
from railreach.operators.sizing import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from tests import brute_force
from tests.llm.support import (
    track_shuffled_rows,
    documents,
    random_text,
    with_edge_case_rows,
    tokenize,
)
from tests.support import sort_rows, rows, session_settings


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = tokenize(text)
    shingles = (
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )
    return Counter(shingles if words else [text or ""])


def similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def expected_classes(docs: list[tuple]) -> list[tuple]:
    bags = [count_shingles(text) for _, text in docs]
    pairs = itertools.combinations_with_replacement(range(len(docs)), 2)
    edges = [
        (left, right)
        for left, right in pairs
        if similarity(bags[left], bags[right]) >= 0.8
    ]
    groups = (
        [docs[row][0] for row in component]
        for component in brute_force.components(edges)
    )
    return sort_rows(
        (doc_id, min(set(doc_ids) - {None}, default=None), len(doc_ids))
        for doc_ids in groups
        for doc_id in doc_ids
    )


@pytest.mark.parametrize(
    "counts",
    [
        [(1, 1), (1, 0), (0, 1)],
        [(4, 3)],
        [(1, 10)],
        [(1000, 777), (5, 90), (0, 33)],
        [(2, 1)] * 200,
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(counts):
    texts = [
        "".join(f"{word} " * n for word, n in enumerate(word_counts))
        for word_counts in zip(*counts)
    ]
    left, right = Bags.of(pa.array(texts), 1).signatures(20_000)
    exact = similarity(*(count_shingles(text, 1) for text in texts))
    assert np.mean(left == right) == pytest.approx(exact, abs=0.012)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "a b", "la " * 99, random_text(random.Random(1), 900)]
    unbatched_signatures = [
        Bags.of(pa.array([text]), 5).signatures(64)[0] for text in texts
    ]
    assert (Bags.of(pa.array(texts), 5).signatures(64) == unbatched_signatures).all()


def test_similarities_are_exact_and_bitmap_upper_bounds_are_tight():
    rng = random.Random(2)
    original = random_text(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, original, i % 5).split()[i:])
        for i in range(40)
    ]
    texts += ["", "?", "a", "la " * 50, "la " * 60]
    left, right = np.array(list(itertools.product(range(len(texts)), repeat=2))).T
    exact = np.array(
        [
            similarity(count_shingles(texts[a]), count_shingles(texts[b]))
            for a, b in zip(left, right)
        ]
    )
    bags = (Bags.of(pa.array(texts).take(indices), 5) for indices in (left, right))
    assert (Bags.similarities(*bags) == exact).all()
    upper_bounds = Bags.of(pa.array(texts), 5).bitmaps().ceilings(left, right)
    assert (upper_bounds >= exact).all()
    assert exact[upper_bounds >= 0.8].min() > 0.75


def test_duplicate_classes_match_brute_force(spark):
    rng = random.Random(3)
    original = random_text(rng, 120)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 120)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(70)
    ] + [original] * 30
    texts += [
        f"{passage} {random_text(rng, rng.randint(4, 40))}" for _ in range(50)
    ] + chain
    texts += [
        "la " * 104,
        "la " * 84,
        "la " * 67,
        "Two words",
        "two, WORDS!",
        "words two",
    ]
    docs = with_edge_case_rows(texts)
    # Limit tiles to eight nodes so that the buckets of these groups span many tiles.
    with session_settings(spark, {ROWS_PER_TASK_KEY: "4000"}):
        assert rows(find_duplicate_classes(documents(spark, docs))) == expected_classes(
            docs
        )


def test_skips_pairwise_comparison_for_texts_sharing_only_a_passage(spark, monkeypatch):
    rng = random.Random(5)
    oversized_counts = []
    original_mixed_buckets = _LinkFinder._mixed_buckets

    def spy_mixed_buckets(link_finder, members):
        buckets = original_mixed_buckets(link_finder, members)
        oversized_counts.append(buckets.figures["crowded"])
        return buckets

    passage = random_text(rng, 75)
    docs = [(doc_id, f"{passage} {random_text(rng, 25)}") for doc_id in range(200)]
    monkeypatch.setattr(_LinkFinder, "_mixed_buckets", spy_mixed_buckets)
    with session_settings(spark, {ROWS_PER_TASK_KEY: "4000"}):
        actual = rows(find_duplicate_classes(documents(spark, docs)))
    assert actual == [(doc_id, doc_id, 1) for doc_id in range(200)]
    assert oversized_counts[0] > 0 == oversized_counts[1]


def test_keeps_one_row_per_duplicate_class(spark, either_size):
    rng = random.Random(4)
    long_text = random_text(rng, 160_000)
    docs = with_edge_case_rows(
        [
            random_text(rng, 50),
            "other",
            long_text,
            apply_random_edits(rng, long_text, 100),
        ]
    )
    expected = [
        docs[0],
        (0, "other"),
        docs[2],
        *(row for row in docs if row[0] in (-2, -3, -4)),
    ]
    assert rows(drop_near_duplicates(documents(spark, docs))) == rows(
        documents(spark, expected)
    )


def test_shuffles_only_duplicate_candidates_above_broadcast_limit(spark, monkeypatch):
    rng = random.Random(6)
    shuffled_counts = track_shuffled_rows(monkeypatch)
    texts = [random_text(rng, 30) for _ in range(1000)]
    docs_df = documents(
        spark, enumerate([*texts, *(f"{text} too" for text in texts[:80])])
    )
    with session_settings(spark, {BROADCAST_BYTES_KEY: "3000"}):
        assert rows(drop_near_duplicates(docs_df).select("doc_id")) == [
            (n,) for n in range(1000)
        ]
    shuffled_for_compare, shuffled_for_drop = shuffled_counts
    assert 160 <= shuffled_for_compare < 190 and 80 <= shuffled_for_drop < 110


def test_empty_table(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []
