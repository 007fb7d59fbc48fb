"""Sparse rule ensembles (Friedman and Popescu, 2008), fitted on a sample and evaluated in Spark.

Shallow boosted trees generate candidate rules, one per path from a root. Lasso logistic regression
selects a small subset, which is compiled into a single column expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.arrays import sigmoid

NUM_TREES = 40
MAX_DEPTH = 3
ROWS_PER_TREE = 4_000
MIN_LEAF_ROWS = 3
LEARNING_RATE = 0.2
L1_PENALTY = 0.001
NEWTON_STEPS = 20
COORDINATE_DESCENT_SWEEPS = 30
TOLERANCE = 1e-3

Values = TypeVar("Values", np.ndarray, Column)


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: Mapping[str, Values]) -> Values:
    """Evaluate the conjunction of a rule's conditions on NumPy arrays or Spark columns."""
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log-odds of label 1 are the intercept plus the matching rules' weights."""

    intercept: float
    weights: Mapping[Rule, float]

    @property
    def statistics(self) -> list[str]:
        """The sorted names of the features used by any rule."""
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Build a column expression for the predicted probability of label 1."""
        terms = [
            F.when(holds(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray], labels: np.ndarray, penalty: float = L1_PENALTY
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels, falling back to the smoothed base rate if a class is absent."""
    num_positives = labels.sum()
    prior_log_odds = float(
        np.log((num_positives + 1) / (len(labels) - num_positives + 1))
    )
    rules = (
        _generate_candidate_rules(features, labels)
        if 0 < num_positives < len(labels)
        else []
    )
    if not rules:
        return RuleEnsemble(prior_log_odds, {})
    design = np.array(
        [np.ones(len(labels), bool), *(holds(rule, features) for rule in rules)]
    )
    intercept, *weights = fit_lasso_logistic(
        design.astype(np.float32), labels, penalty
    ).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def _generate_candidate_rules(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> list[Rule]:
    """Extract rules from boosted trees, keeping the largest-margin rule per distinct row split."""
    rng = np.random.default_rng(0)
    residuals = labels - labels.mean()
    candidates: list[Rule] = []
    for _ in range(NUM_TREES):
        rows = rng.permutation(len(labels))[
            : min(ROWS_PER_TREE, 1 + len(labels) * 3 // 4)
        ]
        names = rng.permutation(list(features))[: 1 + len(features) // 2].tolist()
        nodes = list(
            _grow_tree({name: features[name] for name in names}, residuals, rows, ())
        )
        for rule, leaf_value in nodes[1:]:
            candidates.append(rule)
            residuals -= LEARNING_RATE * leaf_value * holds(rule, features)
    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(
        candidates, key=lambda rule: (-_compute_margin(rule, features), len(rule))
    ):
        mask = holds(rule, features)
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(unique_rules.values())


def _compute_margin(rule: Rule, features: Mapping[str, np.ndarray]) -> float:
    """Return the nearest row's distance to the rule's decision boundary, in standard deviations."""
    signed_distances = [
        (features[name] - threshold) * (1 if above else -1) / features[name].std()
        for name, above, threshold in rule
    ]
    return float(np.abs(np.min(signed_distances, axis=0)).min())


def _grow_tree(
    features: Mapping[str, np.ndarray],
    targets: np.ndarray,
    rows: np.ndarray,
    path: Rule,
) -> Iterator[tuple[Rule, float]]:
    """Grow a regression tree, yielding (path, value) in preorder. Internal nodes have value 0."""
    split = _find_best_split(features, targets, rows) if len(path) < MAX_DEPTH else None
    yield path, 0.0 if split else float(targets[rows].mean())
    if split:
        name, threshold = split
        for above in (False, True):
            child_rows = rows[(features[name][rows] > threshold) == above]
            yield from _grow_tree(
                features,
                targets,
                child_rows,
                (*path, Condition(name, above, threshold)),
            )


def _find_best_split(
    features: Mapping[str, np.ndarray], targets: np.ndarray, rows: np.ndarray
) -> tuple[str, float] | None:
    """Find the split that minimises squared error, at the midpoint of two adjacent values."""
    left_counts = np.arange(1, len(rows))
    right_counts = len(rows) - left_counts
    centred = targets[rows] - targets[rows].mean()
    best_split, best_gain = None, 1e-12
    for name, column in features.items():
        order = np.argsort(column[rows], kind="stable")
        values = column[rows][order]
        is_valid = (values[1:] > values[:-1]) & (
            np.minimum(left_counts, right_counts) >= MIN_LEAF_ROWS
        )
        gains = (
            is_valid
            * np.cumsum(centred[order])[:-1] ** 2
            / (left_counts * right_counts)
        )
        if gains.max(initial=0) > best_gain:
            index = gains.argmax()
            best_split = (name, float(values[index : index + 2].mean()))
            best_gain = gains[index]
    return best_split


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise mean log loss plus an L1 ``penalty`` on all weights but the first (the intercept).

    The ``design`` matrix has one row per weight. Each Newton step is solved by coordinate descent.
    """
    weights = np.zeros(len(design))
    penalties = [0.0, *[penalty] * (len(design) - 1)]
    for _ in range(NEWTON_STEPS):
        previous_weights = weights.copy()
        predicted = sigmoid(weights.astype(np.float32) @ design)
        gradient = (design @ (predicted - labels).astype(np.float32)).astype(
            float
        ) / len(labels)
        curvature = np.maximum(predicted * (1 - predicted), 1e-3)
        hessian = ((design * curvature) @ design.T).astype(float) / len(labels)
        for _ in range(COORDINATE_DESCENT_SWEEPS):
            for index, diagonal in enumerate(np.diag(hessian)):
                unpenalised = diagonal * weights[index] - gradient[index]
                soft_thresholded = unpenalised - min(
                    max(unpenalised, -penalties[index]), penalties[index]
                )
                if step := soft_thresholded / diagonal - weights[index]:
                    weights[index] = soft_thresholded / diagonal
                    gradient += step * hessian[index]
        if np.abs(weights - previous_weights).max() < TOLERANCE:
            break
    return weights
