"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens 1995; Volf 2002).

Each byte is decomposed into eight binary decisions. Each decision is made at one of 255 nodes,
identified by the preceding bits of the byte. Every node has its own context tree, which branches on
the preceding bytes, most recent first. A context's weighted probability is the average of its own
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities, which
mixes all prunings of the tree at once. With the training counts fixed, the next bit is predicted by
the contexts along its path, each weighted by the probability that the mixture stops there.

An n-gram is a byte and its preceding context, packed into an integer. The most recent context byte
is the most significant and the predicted byte the least, so sorting groups n-grams by context. A
slot is a (context, node) key packed in the same way.

The trees are weighted in three layers: subtrees, which hold the longest contexts and at most 65,536
n-grams each, the branches above them, and the top tree, which holds the shortest contexts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from railreach.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    runs,
    to_binary,
)
from railreach.llm.texts import CHUNK_BYTES, is_oversized_text, concat_with_terminator

#: Contexts shorter than this many bytes belong to the top tree.
TOP_TREE_DEPTH = 2
MAX_DEPTH = 6
# Never occurs in UTF-8. Terminates each text and pads the context before its first byte.
_BOUNDARY_BYTE = b"\xff"
_LOG_GAMMA_TABLE_SIZE = 1024


def subtree_depth(depth: int) -> int:
    """Return the number of context bytes shared by all n-grams in a subtree."""
    return max(TOP_TREE_DEPTH, depth - 1)


def extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram for each byte and text terminator, and each text's offsets into them."""
    data, offsets = concat_with_terminator(texts, _BOUNDARY_BYTE * depth)
    padded = b"".join([_BOUNDARY_BYTE * depth, data, bytes(8)])
    contexts = np.ndarray(len(data), "<i8", padded, strides=1) & (1 << 8 * depth) - 1
    lengths = np.diff(offsets) - depth + 1
    return (contexts << 8 | data)[
        concat_ranges(offsets[:-1], lengths)
    ], lengths_to_offsets(lengths)


def iter_ngram_batches(
    texts: pa.Array, depth: int, limit: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `extract_ngrams` for a chunk, splitting one oversized text into batches of `limit`."""
    if not is_oversized_text(texts, limit):
        yield extract_ngrams(texts, depth)
        return
    data = from_binary(texts)[0]
    for start in range(0, len(data) + 1, limit):
        context_len = min(start, depth)
        segment = to_binary(
            data, np.array([start - context_len, min(start + limit, len(data))])
        )
        ngrams = extract_ngrams(segment, depth)[0][context_len : context_len + limit]
        yield ngrams, np.array([0, len(ngrams)])


class _TreeLevel(NamedTuple):
    """Bit counts and log weighted probabilities for the contexts at one depth."""

    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray


class TopTree(NamedTuple):
    """Order-0 and order-1 contexts, indexed by byte and node: P(1) = base + scale * P_subtree(1)."""

    base: np.ndarray
    scale: np.ndarray

    @classmethod
    def over(cls, roots: pa.Table) -> TopTree:
        """Build the top tree from the summed child statistics of each order-1 `slot`."""
        slots = roots["slot"].to_numpy()
        sums = (
            np.bincount(slots, roots[name].to_numpy(), 2**16)
            for name in _TreeLevel._fields
        )
        zeros, ones, log_children = (values.reshape(256, 256) for values in sums)
        order1, order1_stop, order1_estimate = _weight_contexts(
            zeros.astype(int), ones.astype(int), log_children
        )
        _, root_stop, root_estimate = _weight_contexts(
            *(values.sum(axis=0) for values in order1)
        )
        base = (
            root_stop * root_estimate + (1 - root_stop) * order1_stop * order1_estimate
        )
        return cls(base.ravel(), ((1 - root_stop) * (1 - order1_stop)).ravel())


def aggregate_subtree_roots(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> pa.Table:
    """Sum subtree root statistics by parent `slot`, given sorted n-grams of complete subtrees."""
    tables = []
    for prediction in _iter_bit_predictions(ngrams, counts, depth):
        starts = runs(prediction.root_slots)[0]
        sums = (
            np.add.reduceat(values, starts).astype(float) for values in prediction.roots
        )
        tables.append(
            pa.table(
                [prediction.root_slots[starts], *sums], ["slot", *_TreeLevel._fields]
            )
        )
    return pa.concat_tables(tables)


def weigh_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weight each slot against its summed child statistics: P(1) = base + scale * P_child(1)."""
    for batch in batches:
        zeros, ones, log_children = (
            np.asarray(batch[name]) for name in _TreeLevel._fields
        )
        level, stop_prob, estimate = _weight_contexts(
            zeros.astype(int), ones.astype(int), log_children
        )
        columns = [
            batch["slot"],
            zeros,
            ones,
            level.log_weighted,
            stop_prob * estimate,
            1 - stop_prob,
        ]
        yield pa.record_batch(columns, ["slot", *_TreeLevel._fields, "base", "scale"])


def compute_code_lengths(
    ngrams: np.ndarray,
    counts: np.ndarray,
    depth: int,
    top_tree: TopTree,
    branches: pa.Table,
) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte.

    `ngrams` must be sorted and cover complete subtrees. For each `slot` from
    `aggregate_subtree_roots`, `branches` holds the `base` and `scale` that mix all contexts below
    the top tree, down to that slot, into a subtree's prediction.
    """
    branches, code_lengths = branches.sort_by("slot"), np.zeros(len(ngrams))
    slots, base, scale = (
        np.asarray(branches[name]) for name in ("slot", "base", "scale")
    )
    for prediction in _iter_bit_predictions(ngrams, counts, depth):
        branch_idx = np.searchsorted(slots, prediction.slots)
        top_idx = ngrams[prediction.order] >> 8 * depth << 8 | prediction.slots & 255
        branch_prob = base[branch_idx] + scale[branch_idx] * prediction.chance_of_one
        prob_one = top_tree.base[top_idx] + top_tree.scale[top_idx] * branch_prob
        code_lengths[prediction.order] -= np.log2(
            np.where(prediction.bits, prob_one, 1 - prob_one)
        )
    return code_lengths


class _BitPrediction(NamedTuple):
    """Subtree predictions for one of the eight bit positions, with n-grams permuted by `order`."""

    order: np.ndarray
    bits: np.ndarray
    slots: np.ndarray
    chance_of_one: np.ndarray
    roots: _TreeLevel
    root_slots: np.ndarray


def _iter_bit_predictions(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[_BitPrediction]:
    root_depth = subtree_depth(depth)
    for bit_idx in range(8):
        nodes = ((ngrams & 255 | 256) >> 8 - bit_idx).astype(np.uint8)
        order = np.argsort(nodes, kind="stable")
        sorted_ngrams = ngrams[order]
        nodes = nodes[order].astype(np.int64)
        bits = sorted_ngrams >> 7 - bit_idx & 1
        slots = sorted_ngrams >> 8 * (depth + 2 - root_depth) << 8 | nodes

        keys = nodes << 8 * depth | sorted_ngrams >> 8
        context_ids = np.arange(len(ngrams))
        level, prob_one, root_slots = (
            (counts[order] * (1 - bits), counts[order] * bits),
            0.0,
            slots,
        )
        for _ in range(depth, root_depth - 1, -1):
            starts, sizes = runs(keys)
            level, stop_prob, estimate = _weight_contexts(
                *(np.add.reduceat(values, starts) for values in level)
            )
            context_ids = np.repeat(np.arange(len(starts)), sizes)[context_ids]
            prob_one = (stop_prob * estimate)[context_ids] + (1 - stop_prob)[
                context_ids
            ] * prob_one
            keys = keys[starts] >> 8
            root_slots = root_slots[starts]
        yield _BitPrediction(order, bits, slots, prob_one, level, root_slots)


def _weight_contexts(
    zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None = None
) -> tuple[_TreeLevel, np.ndarray, np.ndarray]:
    """Mix contexts with their children; return the level, stop probability and KT estimate of P(1)."""
    log_kt = (
        _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - _log_gamma(zeros + ones, 1.0)
    )
    log_kt -= 2 * math.lgamma(0.5)
    log_total = np.logaddexp(log_kt, log_kt if log_children is None else log_children)
    stop_prob = (
        np.ones(log_kt.shape) if log_children is None else np.exp(log_kt - log_total)
    )
    return (
        _TreeLevel(zeros, ones, log_total - math.log(2)),
        stop_prob,
        (ones + 0.5) / (zeros + ones + 1),
    )


def _log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    table = np.array(
        [math.lgamma(count + shift) for count in range(_LOG_GAMMA_TABLE_SIZE)]
    )
    values = table.take(counts, mode="clip")
    is_large = counts >= _LOG_GAMMA_TABLE_SIZE
    values[is_large] = [
        math.lgamma(count + shift) for count in counts[is_large].tolist()
    ]
    return values
