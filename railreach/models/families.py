"""Naive Bayes classifier that predicts a POI's family from its name and description.

The model is a DataFrame with one row per word, so vocabulary size is not limited.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.models.holdout import is_held_out
from railreach.operators.joins import enrich
from railreach.operators.sizing import spread
from railreach.poi.categories import (
    OTHER_FAMILY,
    decode_family_bitmask,
    encode_family_bitmask,
)

# Smoothing pseudocount added to each word across all families, so rare words have little influence.
_PRIOR_PSEUDOCOUNT = 10

# Weight of length-normalized description words relative to name words.
_DESCRIPTION_WEIGHT = 4

_BASE_COLUMNS = ["poi_id", "famille", "is_test"]


def classify(pois: DataFrame) -> DataFrame:
    """Return each POI's predicted family, along with its `famille` label if it has exactly one."""
    families = F.array_remove(decode_family_bitmask("familles"), OTHER_FAMILY)
    examples = spread(
        pois.withColumn("familles", encode_family_bitmask("type")).select(
            "poi_id",
            F.when(F.size(families) == 1, families[0]).alias("famille"),
            is_held_out("poi_id").alias("is_test"),
            "nom_fr",
            "description_fr",
        ),
        "poi_id",
    )
    training = examples.filter("famille IS NOT NULL AND NOT is_test")
    class_counts = dict(sorted(training.groupBy("famille").count().collect()))
    if not class_counts:
        return examples.selectExpr(*_BASE_COLUMNS, "string(NULL) AS predicted_famille")

    priors = {
        family: count / sum(class_counts.values())
        for family, count in class_counts.items()
    }
    weight = f"weight * if(is_name, 1, {_DESCRIPTION_WEIGHT})"
    scores = ", ".join(
        f"coalesce(sum({weight} * evidence[{i}]), 0) + {math.log(prior)}d"
        for i, prior in enumerate(priors.values())
    )
    best_index = F.expr("int(array_position(scores, array_max(scores)))")
    return (
        enrich(
            _words(examples),
            _compute_log_likelihood_ratios(training, priors),
            ["is_name", "word"],
            "left",
        )
        .groupBy(*_BASE_COLUMNS)
        .agg(F.expr(f"array({scores}) AS scores"))
        .select(
            *_BASE_COLUMNS,
            F.element_at(F.lit(list(priors)), best_index).alias("predicted_famille"),
        )
    )


def _words(examples: DataFrame) -> DataFrame:
    """Explode to one row per POI, text field and distinct word. A text with no words yields a null word.

    Description words are down-weighted by length, since a very long description contains almost any word.
    """
    stacked_texts = "stack(2, true, nom_fr, false, description_fr) AS (is_name, text)"
    words = F.expr(r"array_distinct(regexp_extract_all(lower(text), r'\p{L}+', 0))")
    return (
        examples.selectExpr(*_BASE_COLUMNS, stacked_texts)
        .withColumn("words", words)
        .withColumn(
            "weight", F.expr("if(is_name, 1, 1 / sqrt(greatest(size(words), 1)))")
        )
        .selectExpr(*_BASE_COLUMNS, "is_name", "weight", "explode_outer(words) AS word")
    )


def _compute_log_likelihood_ratios(
    training: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Compute the smoothed log of P(family | word) / P(family) for each word and family."""
    weighted_count = F.sum("weight").alias("count")
    counts = _words(training).groupBy("is_name", "word", "famille").agg(weighted_count)
    counts_by_word = counts.groupBy("is_name", "word").agg(
        F.expr("map_from_entries(collect_list(struct(famille, count))) AS seen"),
        F.expr(f"sum(count) + {_PRIOR_PSEUDOCOUNT} AS total"),
    )
    lift = f"(coalesce(try_element_at(seen, family), 0) / share + {_PRIOR_PSEUDOCOUNT}) / total"
    constants = {
        "families": F.lit(list(priors)),
        "shares": F.lit(list(priors.values())),
    }
    return counts_by_word.withColumns(constants).selectExpr(
        "is_name",
        "word",
        f"zip_with(families, shares, (family, share) -> ln({lift})) AS evidence",
    )
