"""Test the subword classifiers on held-out texts. Insults and low-quality texts are synthetic."""

import math
import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from railreach.llm import subwords
from railreach.llm.arrays import GOLDEN_GAMMA, mix64
from railreach.llm.classifiers import (
    QUALITY_CLASSIFIER,
    TOXICITY_CLASSIFIER,
    _sample_training_data,
)
from railreach.llm.subwords import Bags, SgdConfig, SubwordModel, train
from tests.llm.support import documents, random_text, table, with_edge_case_rows
from tests.support import sort_rows, rows

INSULTS = ["blockhead", "nincompoop", "scoundrel", "dunderpate"]
MISSPELT_INSULTS = ["blokhead", "nincompooop", "sc0undrel", "dunderpatte"]


def random_text_with_words(rng: random.Random, words: list[str]) -> str:
    return " ".join(
        f"{random_text(rng, 15)} {word}" for word in rng.choices(words, k=3)
    )


def random_low_quality_text(rng: random.Random) -> str:
    words = random_text(rng, 40).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 40]
    )


def make_labels_df(spark, labels):
    return table(spark, labels, doc_id=pa.int64(), toxic=pa.int32(), quality=pa.int32())


def fit_classifier(classifier, negatives: list[str], positives: list[str]):
    labels = np.repeat([0, 1], [len(negatives), len(positives)])
    return train(
        pa.array(negatives + positives),
        labels,
        0.5,
        classifier.features,
        classifier.descent,
    )


def test_bags_average_word_ngram_and_bigram_features():
    bags = Bags(pa.array(["é ab é", "", "ab"]), QUALITY_CLASSIFIER.features)
    # " é " has 3 n-grams of two to four characters and " ab " has 6; each word is a feature too.
    assert bags.sizes.tolist() == [
        4 + 7 + 4 + 2 * QUALITY_CLASSIFIER.features.pair_weight,
        1,
        7,
    ]
    per_bucket = np.random.default_rng(1).normal(
        size=len(bags.compact(QUALITY_CLASSIFIER.features.buckets))
    )
    per_text = np.array([2.0, 3.0, 5.0])
    assert bags.mean(per_bucket) @ per_text == pytest.approx(
        bags.blame(per_text) @ per_bucket
    )


SMALL_FEATURE_CONFIG = replace(
    QUALITY_CLASSIFIER.features, buckets=32, dimensions=3, padding=2
)
PHRASES = ["é ab é", "", "abc abc d"]


def reference_probability(
    text: str, embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> float:
    """Compute the forward pass for `SMALL_FEATURE_CONFIG`, one feature at a time."""
    word_hashes = [xxhash.xxh3_64_intdigest(word) for word in text.split()]
    features = (
        word_hashes
        + [left - right for left, right in zip(word_hashes, word_hashes[1:])]
        * SMALL_FEATURE_CONFIG.pair_weight
    )
    for word in (f" {word} " for word in text.split()):
        for size in SMALL_FEATURE_CONFIG.character_ngrams:
            for start in range(len(word) - size + 1):
                ngram = reversed(word[start : start + size])
                features.append(
                    sum(
                        ord(char) * int(GOLDEN_GAMMA) ** n
                        for n, char in enumerate(ngram)
                    )
                )
    buckets = (
        mix64(np.array([value % 2**64 for value in features], np.uint64))
        % SMALL_FEATURE_CONFIG.buckets
    )
    neg_logit, pos_logit = (
        embeddings[buckets].sum(axis=0)
        / (len(features) + SMALL_FEATURE_CONFIG.padding)
        @ weights
        + bias
    )
    return 1 / (1 + math.exp(neg_logit - pos_logit))


def test_scores_and_gradients_match_reference():
    normal = np.random.default_rng(4).normal
    embeddings = normal(size=(32, 3))
    weights = normal(size=(3, 2))
    bias = normal(size=2)
    scores = (
        SubwordModel(SMALL_FEATURE_CONFIG, embeddings, weights, bias)
        .scores(pa.array(PHRASES))
        .to_pylist()
    )
    assert scores == pytest.approx(
        [reference_probability(text, embeddings, weights, bias) for text in PHRASES]
    )

    def loss(delta: np.ndarray) -> float:
        return -np.mean(
            np.log(
                [
                    reference_probability(t, embeddings + delta, weights, bias)
                    for t in PHRASES
                ]
            )
        )

    trainer = subwords._Trainer(SMALL_FEATURE_CONFIG, SgdConfig(), weights)
    trainer.vectors[:], trainer.bias = embeddings, bias.copy()
    trainer.step(
        Bags(pa.array(PHRASES), SMALL_FEATURE_CONFIG), np.array([[0, 1]] * 3), decay=1
    )
    numerical_grads = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(96).reshape(-1, 32, 3)
    ]
    np.testing.assert_allclose(trainer.sums.ravel(), numerical_grads, atol=1e-6)


def test_chunked_embedding_matches_unchunked_with_less_memory():
    model = SubwordModel(
        SMALL_FEATURE_CONFIG,
        np.random.default_rng(5).normal(size=(32, 3)),
        np.eye(3, 2),
        np.zeros(2),
    )
    text = pa.array(
        [random_text(random.Random(5), 40_000) + " " * 20_000 + "last words"]
    )

    def embed_with_peak_memory(chunk_size: int) -> tuple[np.ndarray, int]:
        tracemalloc.start()
        try:
            return model.embed(text, chunk_size), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    (unchunked, unchunked_peak), (chunked, chunked_peak) = embed_with_peak_memory(
        2**30
    ), embed_with_peak_memory(5000)
    np.testing.assert_allclose(chunked, unchunked, rtol=1e-10)
    assert chunked_peak < unchunked_peak / 5


def test_sgd_uses_every_example_in_large_training_set(monkeypatch):
    seen = set()
    texts = pa.array(map(str, range(9000)))

    def bags_spy(batch: pa.Array, features) -> Bags:
        seen.update(batch.to_pylist())
        return Bags(batch, features)

    monkeypatch.setattr(subwords, "Bags", bags_spy)
    train(texts, np.arange(9000) % 50 == 0, 0.3, SMALL_FEATURE_CONFIG, SgdConfig())
    assert len(seen) == 9000


def test_toxicity_classifier_detects_unseen_misspellings():
    rng = random.Random(1)
    clean = [random_text(rng, 48) for _ in range(400)]
    toxic = [random_text_with_words(rng, INSULTS) for _ in range(90)]
    model = fit_classifier(TOXICITY_CLASSIFIER, clean[:300], toxic)
    misspelt = [random_text_with_words(rng, MISSPELT_INSULTS) for _ in range(100)]
    assert (
        np.mean(
            model.scores(pa.array(misspelt)).to_numpy() >= TOXICITY_CLASSIFIER.threshold
        )
        >= 0.95
    )
    assert (
        np.mean(
            model.scores(pa.array(clean[300:])).to_numpy()
            < TOXICITY_CLASSIFIER.threshold
        )
        >= 0.95
    )


def test_quality_classifier_separates_held_out_texts():
    rng = random.Random(2)
    low_quality = [random_low_quality_text(rng) for _ in range(200)]
    high_quality = [random_text(rng, 40) for _ in range(200)]
    model = fit_classifier(QUALITY_CLASSIFIER, low_quality[:100], high_quality[:100])
    assert (
        model.scores(pa.array(low_quality[100:])).to_numpy().max()
        < QUALITY_CLASSIFIER.threshold
    )
    assert (
        model.scores(pa.array(high_quality[100:])).to_numpy().min()
        >= QUALITY_CLASSIFIER.threshold
    )
    assert 0 < model.scores(pa.array([""]))[0].as_py() < 1


@pytest.mark.parametrize(
    "classifier", [QUALITY_CLASSIFIER, TOXICITY_CLASSIFIER], ids=["quality", "toxicity"]
)
def test_handles_edge_case_rows_and_invalid_labels(spark, classifier):
    rng = random.Random(3)
    texts = [
        random_text_with_words(rng, INSULTS) if doc_id % 2 else random_text(rng, 48)
        for doc_id in range(80)
    ]
    docs = with_edge_case_rows([*texts, f"{texts[1]} " * 4000])
    labels = [(doc_id, doc_id % 2, doc_id % 2) for doc_id in [*range(1, 80), 3]]
    labels += [(None, 1, 1), (4, 1, 1), (-1, None, None), (-2, 7, 7), (999, 1, 1)]
    model = classifier.fit(documents(spark, docs), make_labels_df(spark, labels))

    scores = model.model.scores(pa.array([text or "" for _, text in docs])).to_pylist()
    predictions = list(
        zip(docs, scores, (int(score >= classifier.threshold) for score in scores))
    )
    assert [label for *_, label in predictions[:81]] == [0, 1] * 40 + [1]
    assert rows(model.score(documents(spark, docs))) == sort_rows(
        (row[0], score, label) for row, score, label in predictions
    )
    expected = [row for row, _, label in predictions if label == classifier.wanted]
    assert rows(model.keep_wanted(documents(spark, docs))) == rows(
        documents(spark, expected)
    )


def test_sampling_respects_byte_limit_without_truncating_texts(spark):
    docs = documents(spark, [(doc_id, "x" * 744) for doc_id in range(500)])
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id < 5), 0) for doc_id in range(500)]
    )
    sample, counts = _sample_training_data(
        docs, labels, "toxic", bytes_per_label=40_000
    )
    sample = sample.toArrow()
    assert counts == [495, 5]
    assert sample["text"].unique().to_pylist() == ["x" * 744]
    assert 35 <= sample["label"].to_pylist().count(0) <= 40
    assert sample["label"].to_pylist().count(1) == 5


def test_fit_raises_when_byte_limit_excludes_a_class(spark):
    docs = documents(
        spark, [(doc_id, "x" * (5000 if doc_id < 5 else 10)) for doc_id in range(50)]
    )
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id < 5), 0) for doc_id in range(50)]
    )
    with pytest.raises(ValueError, match="No example with toxic = 1 fits"):
        replace(TOXICITY_CLASSIFIER, sample_bytes=8000).fit(docs, labels)


def test_score_is_constant_when_a_class_has_no_examples(spark):
    docs = documents(spark, [(1, "text")])
    single_class_labels = make_labels_df(spark, [(1, 1, 1)])
    assert rows(
        QUALITY_CLASSIFIER.fit(docs, make_labels_df(spark, [])).score(docs)
    ) == [(1, 1.0, 1)]
    assert rows(
        replace(TOXICITY_CLASSIFIER, threshold=1)
        .fit(docs, single_class_labels)
        .score(docs)
    ) == [(1, 1.0, 1)]
    untrained_model = TOXICITY_CLASSIFIER.fit(documents(spark, []), single_class_labels)
    assert rows(untrained_model.score(docs)) == [(1, 0.0, 0)]
    assert rows(untrained_model.score(documents(spark, []))) == []
