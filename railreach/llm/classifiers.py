"""Quality and toxicity classifiers, trained on a size-limited sample and applied to all documents."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.llm.subwords import SgdConfig, FeatureConfig, SubwordModel, train
from railreach.llm.texts import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_CASED_TABLE,
    apply_text_udf,
    text_or_empty,
)
from railreach.operators.scratch import written

# Added to each sampled row's text size, so that the byte limit also caps the row count.
_ROW_OVERHEAD_BYTES = 256
_TIERS_PER_HALVING = 16


@dataclass(frozen=True)
class Classifier:
    """A binary text classifier for the 0/1 column `label`, where `wanted` is the class to keep.

    Training samples whole texts by a hash of their ids, up to `sample_bytes` in total, split evenly
    between the two classes. SGD visits every sampled text. Scores depend only on the text.
    """

    label: str
    wanted: int
    threshold: float
    features: FeatureConfig
    descent: SgdConfig = SgdConfig()
    sample_bytes: int = 32 * 2**20

    def fit(self, docs: DataFrame, labels: DataFrame) -> FittedClassifier:
        """Train on the documents whose `doc_id` appears in `labels`.

        Null, non-binary and conflicting labels are ignored. If only one class has examples, the
        model always predicts that class; if neither does, it always predicts `wanted`. Raises
        `ValueError` if a class has examples but none fits in its half of `sample_bytes`.
        """
        sample, class_counts = _sample_training_data(
            docs, labels, self.label, self.sample_bytes // 2
        )
        if not all(class_counts):
            return FittedClassifier(
                self, float(class_counts[1] > 0 if any(class_counts) else self.wanted)
            )
        # Balance batches by the square root of the class counts, so a rare class is still learned.
        positive_fraction = math.sqrt(class_counts[1]) / sum(
            map(math.sqrt, class_counts)
        )
        # SGD is sequential, so train on the bounded sample in one task and collect only the model.
        train_fn = partial(
            _train_partition, positive_fraction, self.features, self.descent
        )
        arrays = (
            sample.repartition(1)
            .mapInArrow(train_fn, "array binary")
            .toArrow()["array"]
        )
        parameters = (np.load(io.BytesIO(array.as_py())) for array in arrays)
        return FittedClassifier(self, SubwordModel(self.features, *parameters))


@dataclass(frozen=True)
class FittedClassifier:
    """A trained classifier, backed by either a fixed-size model or a constant score."""

    classifier: Classifier
    model: SubwordModel | float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score` (the probability of label 1) and `predicted` label.

        `predicted` is 1 when the score is at least the threshold. Texts that are null, empty or
        contain no words are scored by the bias term alone.
        """
        scored = docs.select("doc_id", self._score().alias("score"))
        return scored.withColumn("predicted", self._predicted(F.col("score")))

    def keep_wanted(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows predicted as the `wanted` class, preserving all columns."""
        return docs.filter(self._predicted(self._score()) == self.classifier.wanted)

    def _score(self) -> Column:
        if isinstance(self.model, float):
            return F.lit(self.model)
        return apply_text_udf(self.model.scores, "double")

    def _predicted(self, score: Column) -> Column:
        return (score >= self.classifier.threshold).cast("int")


#: Symbols, case and word order signal low quality, so use unnormalized tokens and word bigrams.
QUALITY_CLASSIFIER = Classifier(
    "quality",
    wanted=1,
    threshold=0.7,
    features=FeatureConfig(WHITESPACE_CASED_TABLE, (2, 3, 4), pair_weight=16),
    descent=SgdConfig(steps=300),
)

#: Individual words signal toxicity, and a misspelling shares most n-grams with the known spelling.
#: Character trigrams are excluded because too many harmless words share them as well.
TOXICITY_CLASSIFIER = Classifier(
    "toxic",
    wanted=0,
    threshold=0.3,
    features=FeatureConfig(ALPHANUMERIC_TABLE, (4, 5, 6), padding=400),
    descent=SgdConfig(blur=0.7),
)


def _train_partition(
    share: float,
    features: FeatureConfig,
    descent: SgdConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a model and yield its serialized vectors, layer and bias, independent of row order."""
    sample = pa.concat_batches(batches).sort_by(
        [("label", "ascending"), ("text", "ascending")]
    )
    model = train(sample["text"], sample["label"].to_numpy(), share, features, descent)
    for parameters in (model.vectors, model.layer, model.bias):
        np.save(buffer := io.BytesIO(), parameters)
        yield pa.record_batch({"array": [buffer.getvalue()]})


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, bytes_per_label: int
) -> tuple[DataFrame, list[int]]:
    """Return a size-limited sample of `label` and `text`, and the total labelled ids per class."""
    consistent_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("value"))
        .filter("value IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("value").alias("label"), F.max("value").alias("other"))
        .filter("label = other")
    )
    doc_bytes = F.sum(F.octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES).alias(
        "bytes"
    )
    # Tier sizes shrink geometrically, so some tiers fit the budget however many rows are labelled.
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) + 1.0
    tier = F.floor(-_TIERS_PER_HALVING * F.log2(id_hash))
    labelled = written(
        docs.groupBy("doc_id")
        .agg(doc_bytes)
        .join(consistent_labels, "doc_id")
        .withColumn("tier", tier)
    )
    tier_stats = (
        labelled.groupBy("tier", "label").agg(F.sum("bytes"), F.count("*")).collect()
    )

    remaining_bytes = [bytes_per_label] * 2
    class_counts = [0, 0]
    selected_keys = []
    for tier, label, tier_bytes, count in sorted(tier_stats, reverse=True):
        class_counts[label] += count
        if tier_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= tier_bytes
            selected_keys.append(2 * tier + label)
    sampled = labelled.filter((2 * F.col("tier") + F.col("label")).isin(selected_keys))
    for label in (0, 1):
        if class_counts[label] and remaining_bytes[label] == bytes_per_label:
            shortest = (
                labelled.filter(F.col("label") == label)
                .orderBy("bytes", "doc_id")
                .limit(1)
            )
            if shortest.first()["bytes"] > bytes_per_label:
                raise ValueError(
                    f"No example with {label_col} = {label} fits; raise sample_bytes."
                )
            sampled = sampled.union(shortest)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return (
        texts.join(F.broadcast(sampled), "doc_id").select("label", "text"),
        class_counts,
    )
