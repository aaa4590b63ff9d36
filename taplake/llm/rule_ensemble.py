"""A sparse rule ensemble (Friedman and Popescu, 2008) evaluated as a Spark column expression.

Shallow gradient-boosted trees are trained on a sample. The path to each node defines a rule, a
conjunction of threshold conditions. A lasso logistic regression then selects a small subset of the rules.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from taplake.llm.training import LogisticModel, fit_logistic, sigmoid

_MAX_THRESHOLDS = 127
_LEARNING_RATE = 0.3
_MIN_NODE_ROWS = 3


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def test(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on an array or column of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A set of rules and a logistic model with one weight per rule."""

    rules: tuple[Rule, ...]
    model: LogisticModel

    def probability(self) -> Column:
        """Return the predicted probability as a single expression over columns named after the features."""
        rule_predicates = (
            [condition.test(F.col(condition.statistic)) for condition in rule]
            for rule in self.rules
        )
        return self.model.probability(
            [reduce(and_, predicates).cast("double") for predicates in rule_predicates]
        )

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""
        weighted_rules = sorted(
            zip(self.model.weights, self.rules), key=lambda pair: -abs(pair[0])
        )
        return [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for weight, rule in weighted_rules
        ]


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: tuple[str, ...],
    n_trees: int = 30,
    max_depth: int = 3,
    lasso: float = 0.5,
) -> RuleEnsemble:
    """Fit an ensemble to a matrix with one column per feature name. Training is deterministic.

    Rules that cover the same rows are deduplicated, keeping the shortest. The ensemble has no rules
    unless both classes are present.
    """
    columns = dict(zip(feature_names, features.T))
    paths = (
        set(_boosted_paths(columns, labels, n_trees, max_depth))
        if 0 < labels.sum() < len(labels)
        else set()
    )
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(paths, key=lambda rule: (len(rule), rule)):
        is_covered = reduce(
            and_, (condition.test(columns[condition.statistic]) for condition in rule)
        )
        rules_by_coverage.setdefault(is_covered.tobytes(), rule)
    coverage = (
        np.frombuffer(b"".join(rules_by_coverage), bool)
        .reshape(len(rules_by_coverage), len(labels))
        .T
    )
    model = fit_logistic(coverage, labels, lasso=lasso)
    selected_rules = {
        rule: weight
        for rule, weight in zip(rules_by_coverage.values(), model.weights)
        if weight
    }
    return RuleEnsemble(
        tuple(selected_rules),
        LogisticModel(model.intercept, tuple(selected_rules.values())),
    )


def _boosted_paths(
    columns: dict[str, np.ndarray], labels: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Train gradient-boosted trees, each on a random half of the features, and yield the path to every non-root node."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in columns.items()
    }
    bins = {
        name: thresholds[name].searchsorted(values) for name, values in columns.items()
    }
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(n_trees):
        sampled_features = rng.choice(
            list(columns), (len(columns) + 1) // 2, replace=False
        ).tolist()
        predicted = sigmoid(log_odds)
        residuals, variances = labels - predicted, predicted * (1 - predicted)
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            splits = (
                _find_best_split(bins[name][rows], residuals[rows], variances[rows])
                + (name,)
                for name in sampled_features
            )
            gain, split_bin, name = (
                max(splits) if len(path) < max_depth else (0.0, 0, "")
            )
            if gain <= 0:
                log_odds[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (variances[rows].sum() + 1)
                )
                continue
            for above in (False, True):
                condition = Condition(name, above, float(thresholds[name][split_bin]))
                nodes.append(
                    ((*path, condition), rows[condition.test(columns[name][rows])])
                )
                yield tuple(sorted(nodes[-1][0]))


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, taken at the quantiles and in the widest gaps."""
    distinct = np.unique(values)
    quantile_indices = distinct.searchsorted(
        np.quantile(values, np.linspace(0, 1, _MAX_THRESHOLDS), method="lower")
    )
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1],
        np.argsort(-np.diff(distinct))[:_MAX_THRESHOLDS],
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, variances: np.ndarray
) -> tuple[float, int]:
    """Return the gain of the best split on one feature and the last bin of its left child."""
    cum_count, cum_grad, cum_hess = (
        np.cumsum(np.bincount(bins, weights))
        for weights in (None, residuals, variances)
    )
    gains = (
        cum_grad**2 / (cum_hess + 1)
        + (cum_grad[-1] - cum_grad) ** 2 / (cum_hess[-1] - cum_hess + 1)
        - cum_grad[-1] ** 2 / (cum_hess[-1] + 1)
    )
    gains[np.minimum(cum_count, cum_count[-1] - cum_count) < _MIN_NODE_ROWS] = 0
    return float(gains.max()), int(gains.argmax())
