"""Fit a sparse ensemble of tree-derived rules (RuleFit; Friedman and Popescu, 2008) and score it as a Spark column."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_BINS = 64
_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 3
_NUM_REFITS = 4
_MIN_NOISE = 0.02
_RULES_PER_WEIGHT = 5
_ROW_BATCH_SIZE = 4096


class Condition(NamedTuple):
    """A threshold test on one feature: ``> threshold`` if ``above`` is true, otherwise ``<= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a dict of feature arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1, using built-in Spark expressions over a struct of features."""
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 60,
    max_depth: int = 3,
    sparsity: float = 1.3,
    seed: int = 42,
) -> RuleEnsemble:
    """Train boosted trees, extract the path to each node as a rule, and fit rule weights by lasso logistic regression.

    The L1 penalty is ``sparsity`` times the residual norm, estimated over a few refits as in the scaled
    lasso (Sun and Zhang, 2012), so noisy labels produce fewer rules rather than more. Unless both classes
    are present, the model has no rules and predicts the smoothed rate of label 1.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    paths = _boosted_paths(features, labels, prior, num_trees, max_depth, seed)
    # The lasso cannot distinguish rules that match the same rows. Share one weight among a few of them that use
    # different features, so predictions on unseen texts do not depend on a single overfitted threshold.
    equivalent_rules: dict[bytes, dict[frozenset[str], Rule]] = defaultdict(dict)
    for rule in sorted(paths, key=len):
        feature_names = frozenset(condition.statistic for condition in rule)
        equivalent_rules[
            np.packbits(_evaluate_rule(rule, features)).tobytes()
        ].setdefault(feature_names, rule)
    groups = [
        list(rules.values())[:_RULES_PER_WEIGHT] for rules in equivalent_rules.values()
    ]
    design = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rules[0], features) for rules in groups),
        ]
    ).T
    coefficients = np.append(prior, np.zeros(len(groups)))
    for _ in range(_NUM_REFITS):
        noise_std = max(
            np.std(labels - _sigmoid(_log_odds(design, coefficients))), _MIN_NOISE
        )
        coefficients = lasso_logistic(
            design, labels, sparsity * noise_std * math.sqrt(len(labels)), coefficients
        )
    intercept, *weights = coefficients.tolist()
    selected = (
        (rules, weight) for rules, weight in zip(groups, weights, strict=True) if weight
    )
    return RuleEnsemble(
        intercept,
        {rule: weight / len(rules) for rules, weight in selected for rule in rules},
    )


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sum(
        (weights[rule] * design[:, rule] for rule in np.flatnonzero(weights)),
        np.zeros(len(design)),
    )


def _boosted_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield the decision path to each node of gradient-boosted trees, each trained on a random half of the features."""
    quantiles = np.linspace(0, 1, _NUM_BINS + 1)[1:-1]
    bins = {}
    for name, values in features.items():
        # Add equal-width edges to the quantiles to cover the gaps that separate rare kinds of low-quality text.
        edges = np.union1d(
            np.quantile(values, quantiles), values.min() + quantiles * np.ptp(values)
        )
        bins[name] = np.searchsorted(edges, values)
    log_odds = np.full(len(labels), prior)
    rng = np.random.default_rng(seed)
    for _ in range(num_trees):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        names = rng.choice(
            list(features), math.ceil(len(features) / 2), replace=False
        ).tolist()
        stack: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            split = (
                _best_split(bins, names, rows, residuals, hessians)
                if len(path) < max_depth
                else None
            )
            if split is None:
                log_odds[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            name, is_above = split
            threshold = (
                float(
                    features[name][rows[is_above]].min()
                    + features[name][rows[~is_above]].max()
                )
                / 2
            )
            for side in (False, True):
                stack.append(
                    ((*path, Condition(name, side, threshold)), rows[is_above == side])
                )
                yield stack[-1][0]


def _best_split(
    bins: dict[str, np.ndarray],
    names: Sequence[str],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[str, np.ndarray] | None:
    """Return the feature with the best split gain and a mask of rows above the split, or None if there is no gain."""
    best_split, best_gain = None, 1e-6
    for name in names:
        binned = bins[name][rows]
        counts, cum_grad, cum_hess = (
            np.bincount(binned, x).cumsum()
            for x in (None, residuals[rows], hessians[rows])
        )
        gains = cum_grad**2 / (cum_hess + 1) + (cum_grad[-1] - cum_grad) ** 2 / (
            cum_hess[-1] - cum_hess + 1
        )
        gains = (gains - gains[-1]) * (
            np.minimum(counts, len(rows) - counts) >= _MIN_LEAF_ROWS
        )
        if gains.max() > best_gain:
            best_split = (name, binned > gains.argmax())
            best_gain = gains.max()
    return best_split


def lasso_logistic(
    design: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    init_weights: np.ndarray | None = None,
    max_steps: int = 30,
) -> np.ndarray:
    """Minimize the total log loss plus ``penalty`` times the L1 norm of all weights but the first (the intercept).

    Each step solves a quadratic approximation of the loss by coordinate descent, followed by a backtracking
    line search that halves the step until the objective does not increase.
    """
    penalties = np.append(0.0, np.full(design.shape[1] - 1, penalty))
    batch_slices = [
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, len(design), _ROW_BATCH_SIZE)
    ]

    def objective(weights: np.ndarray) -> float:
        log_odds = _log_odds(design, weights)
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalties @ np.abs(weights)

    weights = np.zeros(len(penalties)) if init_weights is None else init_weights
    loss = objective(weights)
    for _ in range(max_steps):
        gradient = np.zeros(len(weights))
        hessian = 1e-6 * np.eye(len(weights))
        for rows in batch_slices:
            batch = design[rows].astype(np.float64)
            probabilities = _sigmoid(batch @ weights)
            gradient += (probabilities - labels[rows]) @ batch
            batch *= np.sqrt(probabilities * (1 - probabilities))[:, None]
            hessian += batch.T @ batch
        step = (
            _coordinate_descent(weights.copy(), gradient, hessian, penalties) - weights
        )
        while (new_loss := objective(weights + step)) > loss:
            step /= 2
        weights, loss, improvement = weights + step, new_loss, loss - new_loss
        if improvement < 1e-4 * loss:
            break
    return weights


def _coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
    max_sweeps: int = 100,
) -> np.ndarray:
    for _ in range(max_sweeps):
        previous_weights = weights.copy()
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[index, index] * weights[index] - gradient[index]
            new_weight = (
                math.copysign(max(abs(rho) - penalties[index], 0), rho)
                / hessian[index, index]
            )
            gradient += hessian[index] * (new_weight - weights[index])
            weights[index] = new_weight
        if np.abs(weights - previous_weights).max() < 1e-4:
            break
    return weights
