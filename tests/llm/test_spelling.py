"""Test spelling variant detection against brute force. All misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from railreach.llm.spelling import (
    count_words,
    group_variants,
    find_near_pairs,
    extract_words,
)
from railreach.llm.variable_grams import GramDictionary, GramSettings, count_grams
from tests.brute_force import edit_distance
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support import sort_rows, rows


def random_edit_chains(seed: int, num_chains: int) -> list[str]:
    """Generate words by chaining single edits on 0-16 character stems from a small alphabet."""
    rng, words = random.Random(seed), set()
    for _ in range(num_chains):
        word = "".join(rng.choices("aaabbcé😀", k=rng.randint(0, 16)))
        for _ in range(5):
            words.add(word)
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choice(["", "a", "b", "é"])
                + word[position + rng.randint(0, 1) :]
            )
    return sorted(words)


def brute_force_near_pairs(words: list[str]) -> list[tuple[str, str]]:
    candidates = (
        pair for pair in combinations(words, 2) if abs(len(pair[0]) - len(pair[1])) <= 1
    )
    return [pair for pair in candidates if edit_distance(*pair) == 1]


def build_gram_dictionary(words: list[str], settings: GramSettings) -> GramDictionary:
    return GramDictionary(
        pa.table(count_grams(pa.array(words), settings)), len(words), settings
    )


def make_word_counts_df(spark, counts):
    return with_conflicting_columns(
        table(spark, counts, word=pa.string(), n=pa.int64())
    )


def test_extends_frequent_grams_and_omits_subsumed_grams():
    words = [f"{first}the{last}" for first, last in zip("abcdefgijk", "lmnopqrsuv")]
    grams = build_gram_dictionary(words, GramSettings(2, 4, 0.5)).decompose(
        pa.array(["xythez"])
    )
    gram_strings = [
        "^xythez$"[start:end] for start, end in zip(grams.starts, grams.ends)
    ]
    assert gram_strings == ["^x", "xy", "yt", "thez", "z$"]


@pytest.mark.parametrize(
    "settings",
    [
        GramSettings(),
        GramSettings(1, 6, 0.05, 2),
        GramSettings(3, 8, 0, 1),
        GramSettings(2, 2),
    ],
)
def test_near_pairs_share_a_posting_list_and_respect_affected_gram_bounds(settings):
    words = random_edit_chains(1, 90)
    dictionary = build_gram_dictionary(words, settings)
    entries = dict(zip(words, dictionary.entries(pa.array(words)).to_pylist()))
    grams = dictionary.decompose(pa.array(words))
    gram_counts = {
        word: Counter(grams.hashes[grams.owners == n]) for n, word in enumerate(words)
    }
    for pair in brute_force_near_pairs(words):
        assert np.intersect1d(*(entries[word]["lists"] for word in pair)).size
        for word, other in (pair, pair[::-1]):
            assert (gram_counts[word] - gram_counts[other]).total() <= entries[word][
                "affected"
            ]


def test_preferred_forms_and_roots_match_brute_force(spark, either_size):
    rng = random.Random(2)
    counts = {
        word: rng.choice([1, 1, 9, 10, 100, 1000]) for word in random_edit_chains(2, 40)
    }
    counts |= {"z" * length: 10**length for length in range(3, 11)}
    counts |= {f"crowded{chr(code_point)}": 5 for code_point in range(0x400, 0x440)}
    neighbours = {word: [] for word in counts}
    for word, other in brute_force_near_pairs(list(counts)):
        neighbours[word].append(other)
        neighbours[other].append(word)
    preferred_forms = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=word)
        preferred_forms[word] = best if counts[best] >= 10 * counts[word] else None

    def find_root(word: str) -> str:
        return (
            word if preferred_forms[word] is None else find_root(preferred_forms[word])
        )

    expected = [
        (w, f, find_root(w), counts[w], len(neighbours[w]), counts.get(f))
        for w, f in preferred_forms.items()
    ]
    assert find_root("zzz") == "z" * 10
    assert rows(
        group_variants(make_word_counts_df(spark, counts.items()))
    ) == sort_rows(expected)


def test_handles_edge_case_counts_and_very_long_words(spark):
    long_word = "ab" * 10_000
    counts = [
        (long_word, 1),
        (long_word, 2),
        (long_word + "c", 30),
        (None, 5),
        ("x", None),
        ("y", 0),
        ("z", 1),
    ]
    assert rows(find_near_pairs(make_word_counts_df(spark, counts))) == [
        (long_word, 3, long_word + "c", 30)
    ]
    assert rows(group_variants(make_word_counts_df(spark, []))) == []
    with pytest.raises(ValueError, match="more common"):
        group_variants(make_word_counts_df(spark, counts), ratio=1)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        (1, "ÉCOLIERS, Écoliers4 short"),
        (2, None),
        (3, ""),
        (None, "StraßenĀStraßen"),
    ]
    docs_df = documents(
        spark, [*texts, texts[0], (4, "Repeated word " * 200_000 + "onlyonce")]
    )
    expected = [("repeated", 200_000), ("straßen", 2), ("Écoliers", 4)]
    assert rows(count_words(extract_words(docs_df))) == expected
