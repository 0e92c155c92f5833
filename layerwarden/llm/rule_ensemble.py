"""A classifier built from a small set of weighted if-then rules over numeric features.

Shallow boosted trees generate candidate rules: the path to each node is one conjunction. An
L1-regularised (lasso) logistic regression then selects a sparse subset. See Friedman and Popescu,
"Predictive Learning via Rule Ensembles" (2008).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from layerwarden.functions.columns import all_of, tree_reduce
from layerwarden.llm.learning import fit_logistic, sigmoid

_MAX_SPLITS_PER_FEATURE = 255
_LEARNING_RATE = 0.15
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def test(self, values):
        """Apply the condition to a NumPy array or to a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold


Path = tuple[Condition, ...]


class Rule(NamedTuple):
    conditions: Path
    weight: float

    def __str__(self) -> str:
        return f"{self.weight:+.2f} if {' and '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are ``intercept`` plus the weights of matching rules."""

    intercept: float
    rules: tuple[Rule, ...]

    def __str__(self) -> str:
        return "\n".join([f"{self.intercept:+.2f}", *map(str, self.rules)])

    def probability(self, get_feature: Callable[[str], Column] = F.col) -> Column:
        """Return the probability of label 1. ``get_feature`` maps feature names to columns."""
        terms = [F.lit(self.intercept)]
        for conditions, weight in self.rules:
            matches = all_of(
                cond.test(get_feature(cond.statistic)) for cond in conditions
            )
            terms.append(F.when(matches, weight).otherwise(0.0))
        return 1 / (1 + F.exp(-tree_reduce(lambda a, b: a + b, terms)))


def _cuts(values: np.ndarray) -> np.ndarray:
    """Return candidate split thresholds: the midpoints between adjacent distinct values.

    If there are too many, keep those at evenly spaced ranks and those in the widest gaps.
    """
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) <= _MAX_SPLITS_PER_FEATURE:
        return midpoints
    quantile_indices = np.linspace(
        0, len(midpoints) - 1, _MAX_SPLITS_PER_FEATURE // 2
    ).astype(int)
    widest_gap_indices = np.argsort(np.diff(distinct))[
        -(_MAX_SPLITS_PER_FEATURE // 2) :
    ]
    return midpoints[np.union1d(quantile_indices, widest_gap_indices)]


class _GradientBooster:
    """Gradient boosting with log loss, used only to generate decision paths."""

    def __init__(self, columns: dict[str, np.ndarray], labels: np.ndarray):
        self._cuts = {name: _cuts(values) for name, values in columns.items()}
        self._bins = {
            name: np.searchsorted(self._cuts[name], columns[name]) for name in columns
        }
        self._columns, self._labels = columns, labels
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        self._margins = np.full(len(labels), np.log(odds))

    def grow(
        self,
        feature_names: Sequence[str],
        depth: int,
        rows: np.ndarray,
        path: Path = (),
    ) -> Iterator[Path]:
        """Grow the subtree rooted at ``path``, yielding the path to each new node."""
        probs = sigmoid(self._margins[rows])
        residuals = self._labels[rows] - probs
        hessians = probs * (1 - probs)
        splits = (
            self._best_split(name, rows, residuals, hessians) for name in feature_names
        )
        gain, name, threshold = max(splits) if len(path) < depth else (0.0, "", 0.0)
        if gain <= 1e-6:
            self._margins[rows] += (
                _LEARNING_RATE * residuals.sum() / (hessians.sum() + 1)
            )
            return
        for above in (False, True):
            condition = Condition(name, above, threshold)
            child_rows = rows[condition.test(self._columns[name][rows])]
            yield (*path, condition)
            yield from self.grow(feature_names, depth, child_rows, (*path, condition))

    def _best_split(
        self, name: str, rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[float, str, float]:
        thresholds = self._cuts[name]
        bins = self._bins[name][rows]
        cum_count, cum_residual, cum_hessian = (
            np.bincount(bins, weights, len(thresholds) + 1).cumsum()
            for weights in (None, residuals, hessians)
        )
        gains = (
            cum_residual**2 / (cum_hessian + 1)
            + (cum_residual[-1] - cum_residual) ** 2
            / (cum_hessian[-1] - cum_hessian + 1)
            - cum_residual[-1] ** 2 / (cum_hessian[-1] + 1)
        )
        gains[np.minimum(cum_count, len(rows) - cum_count) < _MIN_LEAF_ROWS] = 0
        if gains.max() <= 0:
            return 0.0, name, 0.0
        # Of all thresholds that produce this split, the midpoint of the gap is the most robust.
        values = self._columns[name][rows]
        is_left = bins <= gains.argmax()
        return (
            float(gains.max()),
            name,
            float(values[is_left].max() + values[~is_left].min()) / 2,
        )


def fit_rule_ensemble(
    columns: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 3,
    l1: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels, given one array of finite values per feature.

    Each tree uses a random half of the features to diversify the rules. Rules that match the same
    rows, or exactly their complement, are deduplicated before the lasso, keeping the shortest.
    """
    if not len(labels):
        return RuleEnsemble(0.0, ())
    booster = _GradientBooster(columns, labels)
    rng = np.random.default_rng(seed)
    paths: list[Path] = []
    for _ in range(trees):
        feature_names = rng.permutation(list(columns))[
            : max(depth, len(columns) // 2)
        ].tolist()
        paths += booster.grow(feature_names, depth, np.arange(len(labels)))

    candidates: dict[bytes, tuple[Path, np.ndarray]] = {}
    for path in sorted(paths, key=len):
        mask = np.all([cond.test(columns[cond.statistic]) for cond in path], axis=0)
        candidates.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (path, mask))
    rule_matrix = (
        np.array([mask for _, mask in candidates.values()]).reshape(-1, len(labels)).T
    )
    intercept, weights = fit_logistic(rule_matrix, labels, l1)
    rules = [
        Rule(path, float(weight))
        for (path, _), weight in zip(candidates.values(), weights)
        if weight != 0
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )
