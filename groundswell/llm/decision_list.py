"""Ordered lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the
other third (Fürnkranz and Widmer, "Incremental Reduced Error Pruning", 1994). An early rule may
overgeneralise to examples that a later rule fits better, so each rule is then refitted on the
examples that no other rule covers.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Classifier that applies the first matching rule, or predicts `default` if none matches."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self, features: Mapping[str, Column]) -> Column:
        return self._case(
            features, [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null if the default applies."""
        return self._case(
            features, list(map(str, self.rules)), F.lit(None).cast("string")
        )

    def _case(
        self, features: Mapping[str, Column], outcomes: list, fallback: Column
    ) -> Column:
        if not self.rules:
            return fallback
        first, *rest = zip((rule.covers(features) for rule in self.rules), outcomes)
        return reduce(
            lambda acc, branch: acc.when(*branch), rest, F.when(*first)
        ).otherwise(fallback)


def fit_decision_list(features: pd.DataFrame, labels: np.ndarray) -> DecisionList:
    """Learn rules for the minority class until a new rule fails on its pruning set.

    The default is the majority class of the uncovered examples, or true if they are tied or there
    are none. Ties between conditions go to the earlier feature.
    """
    rules: list[Rule] = []
    while True:
        uncovered_features, uncovered_labels = _filter_uncovered(
            rules, features, labels
        )
        default = bool(2 * uncovered_labels.sum() >= len(uncovered_labels))
        if not (rule := _fit_rule(uncovered_features, uncovered_labels, not default)):
            break
        rules.append(rule)
    for i, rule in enumerate(rules):
        uncovered = _filter_uncovered(rules[:i] + rules[i + 1 :], features, labels)
        refitted = _fit_rule(*uncovered, rule.verdict)
        if refitted and _count_errors(refitted, *uncovered) <= _count_errors(
            rule, *uncovered
        ):
            rules[i] = refitted
    return DecisionList(tuple(rules), default)


def _filter_uncovered(
    rules: list[Rule], features: pd.DataFrame, labels: np.ndarray
) -> tuple[pd.DataFrame, np.ndarray]:
    is_uncovered = np.ones(len(labels), bool)
    for rule in rules:
        is_uncovered &= ~rule.covers(features).to_numpy()
    return features[is_uncovered], labels[is_uncovered]


def _count_errors(rule: Rule, features: pd.DataFrame, labels: np.ndarray) -> int:
    return (rule.covers(features).to_numpy() != (labels == rule.verdict)).sum()


def _fit_rule(
    features: pd.DataFrame, labels: np.ndarray, target_label: bool
) -> Rule | None:
    is_positive = labels == target_label
    # Stratified split: hold out every third example of each class for pruning.
    is_holdout = (
        np.where(is_positive, is_positive.cumsum(), (~is_positive).cumsum()) % 3 == 2
    )
    unpruned = _grow_rule(features[~is_holdout], is_positive[~is_holdout])
    conditions = _prune_rule(unpruned, features[is_holdout], is_positive[is_holdout])
    return (
        Rule(_drop_redundant_conditions(conditions), target_label)
        if conditions
        else None
    )


def _grow_rule(features: pd.DataFrame, is_positive: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive examples are covered."""
    conditions = []
    while is_positive.any() and not is_positive.all():
        candidates = (
            _find_best_condition(
                feature, features[feature].to_numpy(), is_positive, is_above
            )
            for feature in features
            for is_above in (True, False)
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        is_covered = condition.holds(features).to_numpy()
        features, is_positive = features[is_covered], is_positive[is_covered]
    return conditions


def _find_best_condition(
    feature: str, values: np.ndarray, is_positive: np.ndarray, is_above: bool
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and its condition, splitting midway between adjacent values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    covered, positives = (
        np.bincount(inverse, weights).cumsum()[:-1] for weights in (None, is_positive)
    )
    if is_above:
        covered = len(values) - covered
        positives = is_positive.sum() - positives
    gains = positives * np.log2(np.maximum(positives, 1) / covered / is_positive.mean())
    best = int(gains.argmax())
    low, high = unique_values[best : best + 2].tolist()
    midpoint = (low + high) / 2
    return float(gains[best]), Condition(
        feature, is_above, midpoint if midpoint < high else low
    )


def _prune_rule(
    conditions: list[Condition], features: pd.DataFrame, is_positive: np.ndarray
) -> list[Condition]:
    """Return the shortest prefix with the fewest errors, or [] if none beats having no rule."""
    is_covered = np.ones(len(features), bool)
    scores = [0]
    for condition in conditions:
        is_covered &= condition.holds(features).to_numpy()
        scores.append(2 * is_positive[is_covered].sum() - is_covered.sum())
    return conditions[: int(np.argmax(scores))]


def _drop_redundant_conditions(conditions: list[Condition]) -> tuple[Condition, ...]:
    """Keep only the last bound per feature and direction, since it implies the earlier ones."""
    return tuple({(cond.feature, cond.is_above): cond for cond in conditions}.values())
