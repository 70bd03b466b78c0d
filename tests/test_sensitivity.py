"""Tests for rank sensitivity across all weightings, against brute force in exact decimals."""

import random
from decimal import Decimal
from itertools import product

import pytest

from railreach.tourism.scores import SCORE_WEIGHTS
from railreach.tourism.sensitivity import compute_rank_sensitivity
from tests.support import rows

SCORES_SCHEMA = "uic string, nom_gare string, " + ", ".join(
    f"{name} double" for name in SCORE_WEIGHTS
)


def test_all_969_weightings_match_brute_force(spark, either_size):
    rng = random.Random(1)
    # Sums such as 0.1 + 0.2 and 0.3 tie only in exact arithmetic. The threshold of 70 is exclusive.
    levels = [None, 0.0, 0.1, 0.2, 0.3, 69.9, 70.0, 70.1, 100.0]
    scores = [rng.choices(levels, k=4) for _ in range(25)]
    scores += [[70.0] * 4] * 3 + [
        [0.1, 0.2, 0.0, 0.0],
        [0.0, 0.0, 0.3, None],
        [100.0] * 4,
    ]

    grid = [Decimal(step) / 20 for step in range(1, 18)]
    exact_scores = [
        [Decimal(str(score or 0)) for score in station] for station in scores
    ]
    totals_by_weights = {
        weights: [
            sum(w * score for w, score in zip(weights, station))
            for station in exact_scores
        ]
        for weights in product(grid, repeat=4)
        if sum(weights) == 1
    }
    base_weights = tuple(Decimal(str(weight)) for weight in SCORE_WEIGHTS.values())
    assert len(totals_by_weights) == 969
    expected = []
    for n in range(len(scores)):
        ranks = {
            key: 1 + sum(other > totals[n] for other in totals)
            for key, totals in totals_by_weights.items()
        }
        high_score_count = sum(totals[n] > 70 for totals in totals_by_weights.values())
        expected.append(
            (
                f"{n:02d}",
                None,
                ranks[base_weights],
                *sorted(ranks.values())[::484],
                high_score_count,
            )
        )

    stations = [(f"{n:02d}", None, *station) for n, station in enumerate(scores)]
    assert (
        rows(compute_rank_sensitivity(spark.createDataFrame(stations, SCORES_SCHEMA)))
        == expected
    )


@pytest.mark.parametrize("weights", [(0.33, 0.67), (0.5, 0.45), (1.0, 0.0)])
def test_rejects_base_weights_outside_weight_grid(spark, weights):
    with pytest.raises(ValueError, match="multiples of 1/20"):
        compute_rank_sensitivity(
            spark.createDataFrame([], SCORES_SCHEMA), dict(zip(SCORE_WEIGHTS, weights))
        )
