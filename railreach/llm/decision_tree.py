"""A binary classification tree (CART; Breiman et al. 1984), small enough for a task closure."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf that predicts `label`, or an internal node that splits on `feature` at `threshold`."""

    label: bool
    feature: int | None = None
    threshold: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    @classmethod
    def grow(
        cls, features: np.ndarray, labels: np.ndarray, depth: int, leaf_cost: float
    ) -> DecisionTree:
        """Fit a tree by Gini impurity, pruning leaves that prevent fewer than `leaf_cost` errors.

        The result is independent of row order. Ties and empty input predict True.
        """
        return _build_subtree(features, labels, depth, leaf_cost)[0]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict a label for each row of the feature matrix."""
        labels = np.full(len(features), self.label)
        if self.feature is not None:
            is_low = features[:, self.feature] <= self.threshold
            labels[is_low] = self.low.predict(features[is_low])
            labels[~is_low] = self.high.predict(features[~is_low])
        return labels

    def rules(self, feature_names: Sequence[str], *conditions: str) -> Iterator[str]:
        """Yield one decision rule per leaf: the conditions on its path and its label."""
        if self.feature is None:
            yield f"{' and '.join(conditions) or 'always'}: {self.label}"
        else:
            for child, op in ((self.low, "<="), (self.high, ">")):
                condition = f"{feature_names[self.feature]} {op} {self.threshold:.3g}"
                yield from child.rules(feature_names, *conditions, condition)


def _build_subtree(
    features: np.ndarray, labels: np.ndarray, depth: int, leaf_cost: float
) -> tuple[DecisionTree, float]:
    """Return the lowest-cost subtree and its cost: the error count plus `leaf_cost` per leaf."""
    n_pos = int(labels.sum())
    n_neg = int((~labels).sum())
    leaf = DecisionTree(n_pos >= n_neg)
    pruned_cost = min(n_pos, n_neg) + leaf_cost
    split = _find_best_split(features, labels) if depth and n_pos and n_neg else None
    if split is None:
        return leaf, pruned_cost
    feature, threshold = split
    is_low = features[:, feature] <= threshold
    low, low_cost = _build_subtree(
        features[is_low], labels[is_low], depth - 1, leaf_cost
    )
    high, high_cost = _build_subtree(
        features[~is_low], labels[~is_low], depth - 1, leaf_cost
    )
    if low_cost + high_cost >= pruned_cost:
        return leaf, pruned_cost
    return DecisionTree(leaf.label, feature, threshold, low, high), low_cost + high_cost


def _find_best_split(
    features: np.ndarray, labels: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and threshold that minimize impurity, or None if all rows are identical."""
    candidates = []
    for feature, column in enumerate(features.T):
        values, value_ids = np.unique(column, return_inverse=True)
        if len(values) > 1:
            n_low = np.bincount(value_ids).cumsum()[:-1]
            pos_low = np.bincount(value_ids, labels).cumsum()[:-1]
            n_high = len(labels) - n_low
            pos_high = labels.sum() - pos_low
            impurity = pos_low * (1 - pos_low / n_low) + pos_high * (
                1 - pos_high / n_high
            )
            best_idx = impurity.argmin()
            candidates.append(
                (
                    impurity[best_idx],
                    feature,
                    float(values[best_idx : best_idx + 2].mean()),
                )
            )
    return min(candidates)[1:] if candidates else None
