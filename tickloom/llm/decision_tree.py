"""A binary decision tree classifier, fitted on a small table and applied as a Spark expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """Internal node that routes rows with `feature <= threshold` to `low`, the rest to `high`."""

    feature: str
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    strata: Sequence[str] = (),
    max_depth: int = 10,
    min_leaf: int = 8,
) -> Tree:
    """Fit a tree greedily by Gini impurity. Leaves predict the majority label, or True on a tie.

    The features in `strata` are split on first, so a spuriously correlated one can't replace them.
    """
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or len(labels) < 2 * min_leaf or labels.all() or not labels.any():
        return majority
    splits = {
        name: _find_best_split(values, labels, min_leaf)
        for name, values in features.items()
    }
    eligible = [name for name in splits if splits[name][0] < np.inf]
    if not eligible:
        return majority
    feature = next(
        (name for name in strata if name in eligible), min(eligible, key=splits.get)
    )
    threshold = splits[feature][1]

    def fit_child(mask: np.ndarray) -> Tree:
        child_features = {name: values[mask] for name, values in features.items()}
        return fit_tree(child_features, labels[mask], strata, max_depth - 1, min_leaf)

    low = fit_child(features[feature] <= threshold)
    high = fit_child(features[feature] > threshold)
    return low if low == high else Split(feature, threshold, low, high)


def predict_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict_tree(tree.low, features)).otherwise(
        predict_tree(tree.high, features)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    n_low = np.arange(1, len(values))
    n_pos_low = np.cumsum(labels[order])[:-1]
    n_high = len(values) - n_low
    n_pos_high = labels.sum() - n_pos_low
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    impurity[(ordered[:-1] == ordered[1:]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best_idx = impurity.argmin()
    return impurity[best_idx], float(ordered[best_idx] + ordered[best_idx + 1]) / 2
