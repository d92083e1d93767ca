"""A binary classification tree that uses Gini impurity as its split criterion."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    at_most: "Tree"
    above: "Tree"


type Tree = Split | bool


def fit_tree(
    examples: np.ndarray, labels: np.ndarray, max_depth: int = 8, min_leaf: int = 2
) -> Tree:
    """Fit a tree to a matrix with one row per example. Leaves predict the majority class, or true if tied or empty."""
    majority = bool(2 * labels.sum() >= len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority
    splits = [
        split
        for feature, values in enumerate(examples.T)
        if (split := _find_best_split(feature, values, labels, min_leaf))
    ]
    if not splits:
        return majority
    _, feature, threshold = min(splits)
    is_above = examples[:, feature] > threshold
    child_masks = (~is_above, is_above)
    at_most, above = (
        fit_tree(examples[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in child_masks
    )
    return above if at_most == above else Split(feature, threshold, at_most, above)


def classify(tree: Tree, examples: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(examples), tree)
    is_above = examples[:, tree.feature] > tree.threshold
    return np.where(
        is_above, classify(tree.above, examples), classify(tree.at_most, examples)
    )


def _find_best_split(
    feature: int, values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, int, float] | None:
    """Return ``(impurity, feature, threshold)`` for the best split on one feature, or None if no split is valid."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    positives = np.cumsum(labels[order])
    n_left = np.flatnonzero(np.diff(values)) + 1
    n_left = n_left[(n_left >= min_leaf) & (len(values) - n_left >= min_leaf)]
    if not len(n_left):
        return None
    child_counts = (
        (positives[n_left - 1], n_left),
        (positives[-1] - positives[n_left - 1], len(values) - n_left),
    )
    impurity = sum(
        n_positive * (size - n_positive) / size for n_positive, size in child_counts
    )
    split_index = n_left[impurity.argmin()]
    return (
        float(impurity.min()),
        feature,
        float(values[split_index - 1] + values[split_index]) / 2,
    )
