"""A fastText-style subword text classifier (Joulin et al. 2017, Bojanowski et al. 2017).

Words, character n-grams and word bigrams are hashed to the rows of one embedding table. A text is
represented by the mean of its feature embeddings, which a linear softmax layer maps to
probabilities for labels 0 and 1. The table and layer are trained jointly by stochastic gradient
descent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from railreach.llm.arrays import GOLDEN_GAMMA, mix64
from railreach.llm.texts import (
    CHUNK_BYTES,
    TokenizedTexts,
    stretches,
    concat_with_terminator,
)

_NUM_CLASSES = 2
_EPSILON = 1e-16
_EMPTY_HASHES = np.empty(0, np.uint64)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings and the shape of the embedding table.

    Word bigrams are weighted by `pair_weight` so the many character n-grams do not outweigh them.
    Every mean includes `padding` zero vectors, so one ambiguous word cannot dominate a short text.
    """

    alphabet: bytes
    character_ngrams: tuple[int, ...]
    pair_weight: int = 0
    padding: int = 0
    buckets: int = 2**18
    dimensions: int = 8


@dataclass(frozen=True)
class SgdConfig:
    """Hyperparameters for stochastic gradient descent.

    Training samples `steps` random batches, or one epoch's worth if that is more. It then iterates
    over the examples that were never sampled, so every example is used at least once.

    Learning rates adapt per embedding, using the dual-averaging form of AdaGrad (Duchi, Hazan and
    Singer 2011). An embedding stays at zero until its accumulated gradient exceeds `noise` times
    the magnitude expected by chance, plus a `penalty` for each pass over the minority class. This
    lets the model learn a few predictive words without overfitting a small sample.

    With `blur`, every batch reduces each word's weight by a random fraction of up to `blur` to
    simulate misspellings. The model then learns to classify from the remaining signal.
    """

    steps: int = 400
    batch_rows: int = 16
    vector_rate: float = 25.0
    layer_rate: float = 0.1
    bias_rate: float = 0.5
    noise: float = 3.0
    penalty: float = 8e-6
    blur: float = 0.0
    seed: int = 1


@dataclass(frozen=True)
class SubwordModel:
    """Embedding `vectors` (one per hash bucket) and the softmax `layer` weights and `bias`."""

    features: FeatureConfig
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def embed(self, texts: pa.Array, limit: int = CHUNK_BYTES) -> np.ndarray:
        """Return each text's mean feature embedding, or a zero vector if it has no features.

        A single text larger than `limit` bytes is summed in segments, with the same result.
        """
        totals = 0.0
        counts = self.features.padding
        last_word = _EMPTY_HASHES
        for segment in stretches(texts, self.features.alphabet, limit):
            bags = Bags(segment, self.features, last_word)
            totals = totals + np.column_stack(
                [bags.total(column) for column in self.vectors.T]
            )
            counts = counts + bags.counts
            last_word = bags.last_word
        return totals / np.maximum(counts, 1)[:, None]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        return pa.array(_softmax(self.embed(texts) @ self.layer + self.bias)[:, 1])


def train(
    texts: pa.Array,
    labels: np.ndarray,
    positive_fraction: float,
    features: FeatureConfig,
    descent: SgdConfig,
) -> SubwordModel:
    """Fit a model on texts of both classes, with about `positive_fraction` of label 1 per batch."""
    rng = np.random.default_rng(descent.seed)
    num_positives = min(
        max(1, round(positive_fraction * descent.batch_rows)), descent.batch_rows - 1
    )
    quotas = descent.batch_rows - num_positives, num_positives
    strata = [np.flatnonzero(labels == label) for label in range(_NUM_CLASSES)]
    targets = np.eye(_NUM_CLASSES).repeat(quotas, axis=0)
    steps_per_epoch = max(
        len(stratum) / quota for quota, stratum in zip(quotas, strata)
    )
    steps = max(descent.steps, math.ceil(steps_per_epoch))
    num_passes = steps * max(
        quota / len(stratum) for quota, stratum in zip(quotas, strata)
    )
    layer = rng.normal(0, 0.25, (features.dimensions, _NUM_CLASSES))
    trainer = _Trainer(
        features, replace(descent, penalty=descent.penalty * num_passes), layer
    )
    for step, batch in enumerate(_iter_stratified_batches(strata, quotas, steps, rng)):
        bags = Bags(texts.take(batch), features)
        if descent.blur:
            bags.weights = bags.weights * rng.uniform(
                1 - descent.blur, 1, len(bags.weights)
            )
        trainer.step(bags, targets, 1 - min(step, steps - 1) / steps)
    return SubwordModel(
        features, np.asfortranarray(trainer.vectors), trainer.layer, trainer.bias
    )


def _iter_stratified_batches(
    strata: Sequence[np.ndarray],
    quotas: Sequence[int],
    steps: int,
    rng: np.random.Generator,
) -> Iterator[np.ndarray]:
    """Yield batches with a quota per stratum: `steps` at random, then enough to cover all rows."""
    is_unseen = np.ones(sum(map(len, strata)), bool)
    for _ in range(steps):
        batch = np.concatenate([rng.choice(*args) for args in zip(strata, quotas)])
        is_unseen[batch] = False
        yield batch
    unseen = [stratum[is_unseen[stratum]] for stratum in strata]
    extra_steps = max(
        math.ceil(len(rows) / quota) for rows, quota in zip(unseen, quotas)
    )
    stratum_batches = []
    for rows, stratum, quota in zip(unseen, strata, quotas):
        padded_rows = np.append(
            rows, rng.choice(stratum, extra_steps * quota - len(rows))
        )
        stratum_batches.append(rng.permutation(padded_rows).reshape(extra_steps, quota))
    yield from np.hstack(stratum_batches)


class _Trainer:
    """Training state: model parameters and their accumulated gradients and squared gradients."""

    def __init__(
        self, features: FeatureConfig, descent: SgdConfig, layer: np.ndarray
    ) -> None:
        self.descent = descent
        self.layer = layer.astype(np.float32)
        self.bias = np.zeros(_NUM_CLASSES)
        self.vectors, self.sums = np.zeros(
            (2, features.buckets, features.dimensions), np.float32
        )
        self.squares = np.zeros(features.buckets)
        self.layer_squares = np.zeros_like(layer)

    def step(self, bags: Bags, targets: np.ndarray, decay: float) -> None:
        """Take one gradient step on a batch's cross-entropy. Unused embeddings are not updated."""
        active_buckets = bags.compact(len(self.vectors))
        descent = self.descent
        vectors = self.vectors[active_buckets]
        # Averaging is linear, so apply the layer first and average only two values per feature.
        logits = np.column_stack(
            [bags.mean(column) for column in self.layer.T @ vectors.T]
        )
        errors = (_softmax(logits + self.bias) - targets) / len(targets)
        bucket_errors = np.array(
            [bags.blame(column) for column in errors.T], np.float32
        ).T
        gradient = bucket_errors @ self.layer.T
        layer_gradient = vectors.T @ bucket_errors

        self.sums[active_buckets] = sums = self.sums[active_buckets] + gradient
        self.squares[active_buckets] += np.einsum("ij,ij->i", gradient, gradient)
        sum_norm = np.sqrt(np.einsum("ij,ij->i", sums, sums))
        noise_scale = np.sqrt(self.squares[active_buckets])
        layer_gain = np.linalg.norm(np.diff(self.layer))
        thresholded_norm = np.maximum(
            sum_norm - descent.noise * noise_scale - descent.penalty * layer_gain, 0
        )
        scale = (
            -descent.vector_rate
            * thresholded_norm
            / (sum_norm * noise_scale + _EPSILON)
        )
        self.vectors[active_buckets] = sums * scale[:, None].astype(np.float32)

        self.layer_squares += layer_gradient**2
        layer_step = layer_gradient / np.sqrt(self.layer_squares + _EPSILON)
        self.layer -= decay * descent.layer_rate * layer_step
        self.bias -= decay * descent.bias_rate * errors.sum(axis=0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


class Bags:
    """Hashed bags of features for a batch of texts. Each distinct word is featurised only once.

    If the first text continues a previous batch, pass that batch's `last_word` as `previous_word`.
    """

    def __init__(
        self,
        texts: pa.Array,
        features: FeatureConfig,
        previous_word: np.ndarray = _EMPTY_HASHES,
    ) -> None:
        words = TokenizedTexts.of(texts, features.alphabet)
        digests = words.digests()
        # A term is a distinct word or a bigram occurrence. Texts map to terms, and terms to features.
        self.texts = words.owners()
        self.terms = words.ids
        self.last_word = _EMPTY_HASHES
        feature_groups = [(np.arange(len(digests)), digests)]
        feature_groups += _hash_character_ngrams(
            words.vocabulary, features.character_ngrams
        )
        if features.pair_weight:
            word_hashes = np.concatenate([previous_word, digests[words.ids]])
            text_ids = np.pad(self.texts, (len(previous_word), 0))
            self.last_word = word_hashes[-1:]
            bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
            bigram_ids = len(digests) + np.arange(len(bigram_starts))
            # Hash bigrams by difference so all doubled words, even unseen ones, share one embedding.
            feature_groups.append(
                (
                    bigram_ids,
                    word_hashes[bigram_starts] - word_hashes[bigram_starts + 1],
                )
            )
            self.texts = np.concatenate([self.texts, text_ids[bigram_starts]])
            self.terms = np.concatenate([self.terms, bigram_ids])
        self.owners, hashes = map(np.concatenate, zip(*feature_groups))
        self.buckets = (mix64(hashes) % np.uint64(features.buckets)).view(np.int64)
        features_per_term = np.bincount(self.owners)
        self.weights = np.where(
            np.arange(len(features_per_term)) < len(digests), 1, features.pair_weight
        )
        self.counts = np.bincount(
            self.texts, (features_per_term * self.weights)[self.terms], len(texts)
        )
        self.sizes = np.maximum(self.counts + features.padding, 1)

    def total(self, per_bucket: np.ndarray) -> np.ndarray:
        """Return the weighted sum of `per_bucket` over each text's features."""
        per_term = np.bincount(self.owners, per_bucket[self.buckets]) * self.weights
        return np.bincount(self.texts, per_term[self.terms], len(self.sizes))

    def mean(self, per_bucket: np.ndarray) -> np.ndarray:
        """Return the mean of `per_bucket` over each text's features, or 0 if it has none."""
        return self.total(per_bucket) / self.sizes

    def blame(self, per_text: np.ndarray) -> np.ndarray:
        """Backpropagate per-text values to the buckets they use (the transpose of `mean`)."""
        per_term = (
            np.bincount(self.terms, (per_text / self.sizes)[self.texts]) * self.weights
        )
        return np.bincount(self.buckets, per_term[self.owners])

    def compact(self, buckets: int) -> np.ndarray:
        """Reindex the used buckets from 0 in place, and return their original indices."""
        is_used = np.zeros(buckets, bool)
        is_used[self.buckets] = True
        self.buckets = np.cumsum(is_used)[self.buckets] - 1
        return np.flatnonzero(is_used)


def _hash_character_ngrams(
    vocabulary: pa.Array, sizes: tuple[int, ...]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the word IDs and hashes of all n-grams of each size. Spaces mark word boundaries."""
    joined_words = " " + concat_with_terminator(vocabulary, b" ")[0].tobytes().decode()
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_ids = np.cumsum(code_points == ord(" ")) - 1
    ngrams, hashes = [], code_points
    for size in range(2, max(sizes, default=0) + 1):
        hashes = hashes[:-1] * GOLDEN_GAMMA + code_points[size - 1 :]
        if size in sizes:
            valid_starts = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[size - 2 : -1]
            )
            ngrams.append((word_ids[valid_starts], hashes[valid_starts]))
    return ngrams
