"""A small binary decision tree, fitted by Gini impurity and applied as a Spark expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    up_to: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: pd.DataFrame, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a tree. Ties between splits go to the earlier feature, and tied leaves predict true."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    splits = {
        feature: _find_best_split(
            features[feature].to_numpy(), labels, min_samples_leaf
        )
        for feature in features
    }
    feature = min(splits, key=lambda feature: splits[feature][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority_label
    is_above = features[feature].to_numpy() > threshold
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (~is_above, is_above)
    )
    return left if left == right else Split(feature, threshold, left, right)


def predict_with_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_above = features[tree.feature] > tree.threshold
    return F.when(is_above, predict_with_tree(tree.above, features)).otherwise(
        predict_with_tree(tree.up_to, features)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return the lowest weighted Gini impurity of any split, and the threshold that achieves it."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return np.inf, 0.0
    left_counts, left_positives = (
        np.bincount(inverse, weights).cumsum()[:-1] for weights in (None, labels)
    )
    right_counts = len(labels) - left_counts
    right_positives = labels.sum() - left_positives
    impurities = left_positives * (
        1 - left_positives / left_counts
    ) + right_positives * (1 - right_positives / right_counts)
    impurities[np.minimum(left_counts, right_counts) < min_samples_leaf] = np.inf
    best = int(impurities.argmin())
    return float(impurities[best]), float(unique_values[best : best + 2].mean())
