"""Test suffix array search and benchmark overlap against brute-force references."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from railreach.llm.decontamination import (
    measure_contamination,
    find_longest_matches,
    remove_contaminated,
)
from railreach.llm.suffix_array import SENTINEL, SuffixArray
from railreach.operators.sizing import BROADCAST_BYTES_KEY
from tests.llm.support import (
    documents,
    random_text,
    table,
    with_edge_case_rows,
    tokenize,
)
from tests.support import sort_rows, to_records, rows, session_settings

RNG = random.Random(1)
QUESTION = random_text(RNG, 30)
ANSWER = random_text(RNG, 12)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, f"{ANSWER} {QUESTION}"),
    (11, "Short, item!"),
    (11, "la " * 25),
    (12, None),
    (13, "..."),
    (None, "nameless item"),
    (9, QUESTION),
]
DOCS = with_edge_case_rows(
    [
        f"Before. {QUESTION.replace(' ', ', ').replace('b', 'B')} and after",
        " ".join(ANSWER.split()[:9]),
        " ".join(ANSWER.split()[:10]) + " SHORT item short",
        "item " + "la " * 60,
        "a nameless item",
        f"{random_text(RNG, 700_000, 2)} {ANSWER}",
    ]
)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def expected_overlap(text: str | None) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    ngram_index = {}
    for item_id, item in (
        (str(key or ""), tokenize(item)) for key, item in BENCHMARK_ITEMS
    ):
        for start in range(max(len(item) - 9, bool(item))):
            ngram_index.setdefault(item[start], []).append(
                (item_id, item[start : start + 10])
            )
    for start, word in enumerate(words):
        for item_id, ngram in ngram_index.get(word, ()):
            if words[start : start + len(ngram)] == ngram:
                matched_positions.update(range(start, start + len(ngram)))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        bool(matched_positions),
        tuple(sorted(matched_ids)),
    )


@pytest.mark.parametrize("seed", range(20))
def test_search_finds_all_substring_occurrences(seed):
    rng = random.Random(seed)
    text, pattern = (
        rng.choices([SENTINEL, 0, 1, 2], [1, 20, 4, 1], k=k) + [SENTINEL]
        for k in (90, 25)
    )
    index = SuffixArray(np.array(text))
    matches = {
        (start, length, offset)
        for length, starts, lows, highs in index.search(np.array(pattern))
        for start, low, high in zip(starts, lows, highs)
        for offset in index.order[low:high]
    }
    assert matches == {
        (start, length, offset)
        for start in range(len(pattern))
        for length in range(1, pattern.index(SENTINEL, start) - start + 1)
        for offset in range(len(text))
        if text[offset : offset + length] == pattern[start : start + length]
    }


@pytest.mark.parametrize("seed", range(20))
def test_skipping_lengths_preserves_maximal_matches(seed):
    rng = random.Random(seed)
    pattern = rng.choices([0, 1, 2], [6, 3, 1], k=40) + [SENTINEL]
    substrings = [pattern[rng.randrange(20) : rng.randrange(20, 42)] for _ in range(4)]
    text = sum(substrings, []) + [SENTINEL]
    index = SuffixArray(np.array(text))

    def find_maximal_matches(*search_args: int) -> set[tuple]:
        return {
            (start, length, offset)
            for length, starts, lows, highs in index.search(
                np.array(pattern), *search_args
            )
            for start, low, high in zip(starts, lows, highs)
            for offset in index.order[low:high]
            if not any(
                text[offset + n] == pattern[start + n] != SENTINEL for n in (-1, length)
            )
        }

    assert find_maximal_matches(2) == find_maximal_matches()


def test_long_match_requires_few_search_steps(spark):
    tokens = np.append(np.random.default_rng(1).integers(0, 4096, 100_000), SENTINEL)
    assert len(list(SuffixArray(tokens).search(tokens, 10))) == 11
    item = " ".join(map(str, tokens[:-1]))
    result = measure_contamination(
        documents(spark, [(1, f"see {item}")]), benchmark(spark, [(7, item)])
    )
    assert rows(result) == [
        (1, 100_001, 100_000, True, ("7",), ((1, 100_001, "7"),), 100_000)
    ]


@pytest.mark.parametrize(
    "limit", ["67108864", "4000"], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force(spark, limit):
    with session_settings(spark, {BROADCAST_BYTES_KEY: limit}):
        result = rows(measure_contamination(documents(spark, DOCS), benchmark(spark)))
    assert [row[:5] for row in result] == sort_rows(
        (doc_id, *expected_overlap(text)) for doc_id, text in DOCS
    )
    details = {row[0]: row[5:] for row in result}
    assert details[None] == (((1, 31, "10"), (1, 31, "9")), 30)
    assert details[2] == (((0, 10, "10"), (10, 12, "11")), 10)
    assert details[3] == (((1, 61, "11"),), 25)


def test_only_contaminated_rows_are_removed(spark):
    clean_df = remove_contaminated(documents(spark, DOCS), benchmark(spark))
    assert rows(clean_df) == rows(
        documents(spark, (row for row in DOCS if not expected_overlap(row[1])[2]))
    )


def test_finds_longest_match_and_valid_offset_for_each_suffix(spark):
    rng = random.Random(2)
    texts, items = (
        [tokenize(random_text(rng, 40, 1)) for _ in range(count)] for count in (12, 3)
    )
    matches = to_records(
        find_longest_matches(
            documents(spark, enumerate(map(" ".join, texts))),
            benchmark(spark, list(enumerate(map(" ".join, items)))),
        )
    )
    assert len(matches) == 120
    for match in matches:
        item_suffix = items[int(match["item_id"])][match["item_word"] :]
        max_length = max(
            len(commonprefix([item_suffix, text[offset:]]))
            for text in texts
            for offset in range(40)
        )
        doc_suffix = texts[match["doc_id"]][match["doc_word"] :]
        assert (
            match["length"]
            == max_length
            == len(commonprefix([item_suffix, doc_suffix]))
        )


def test_empty_tables(spark):
    assert rows(measure_contamination(documents(spark, []), benchmark(spark))) == []
    result = measure_contamination(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert rows(result) == [(1, 2, 0, False, (), (), 0)]
