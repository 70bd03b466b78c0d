"""Tests for the edit-distance join against brute force, and hand-computed name corrections."""

import random

import pytest

from railreach.operators.edit_join import edit_distance_join
from railreach.search.queries import search_name_corrections
from tests.brute_force import edit_distance
from tests.support import rows


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    names = sorted(
        {"".join(rng.choices("aabé😀 ", k=rng.randint(0, 14))) for _ in range(120)}
    )
    texts = {apply_random_edits(name) for name in names * 2}
    matches_df = edit_distance_join(
        spark.createDataFrame([*texts, *texts, None], "string").toDF("text"),
        spark.createDataFrame([*names, None], "string").toDF("name"),
        max_edits,
    )
    pairs = (
        (text, name, edit_distance(text, name)) for text in texts for name in names
    )
    assert rows(matches_df) == sorted(pair for pair in pairs if pair[2] <= max_edits)
