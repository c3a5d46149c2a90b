"""A quality classifier made of readable rules.

Small trees are grown on labelled statistics. The path to each of their nodes is
a rule, a conjunction of limits. A logistic model with a lasso penalty weighs the
rules and drops most; what is left becomes one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.common import bounded_sample
from lodgewatch.llm.text_stats import SHARES

FEATURES = SHARES
TREES = 40
DEPTH = 3
CUTS = 24  # split values tried per feature
PENALTY = 2e-3
# Labelled rows that the rules are learnt from, at most about.
SAMPLE_ROWS = 20_000

# Limits (feature, is it an upper one, value) that must all hold.
Rule = tuple[tuple[str, bool, float], ...]


@dataclass
class RuleEnsemble:
    rules: list[Rule]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, over the columns ``FEATURES``."""

        def holds(rule: Rule) -> Column:
            return reduce(lambda a, b: a & b, [F.col(f) <= v if upper else F.col(f) > v for f, upper, v in rule])

        terms = [F.when(holds(r), F.lit(w)).otherwise(F.lit(0.0)) for r, w in zip(self.rules, self.weights)]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.intercept))))


def _grow(values: np.ndarray, target: np.ndarray, rng: np.random.Generator) -> list[Rule]:
    """Rules of the nodes of one regression tree that tries half the features per split."""
    found: list[Rule] = []

    def split(rows: np.ndarray, rule: Rule) -> None:
        if len(rule) == DEPTH or len(rows) < 20 or np.ptp(target[rows]) == 0:
            return
        best = (1e-9, 0, 0.0)
        y = target[rows] - target[rows].mean()
        for f in rng.choice(values.shape[1], (values.shape[1] + 1) // 2, replace=False):
            x = values[rows, f]
            for cut in np.unique(np.quantile(x, np.linspace(0.02, 0.98, CUTS))):
                low = x <= cut
                n = int(low.sum())
                if 5 <= n <= len(rows) - 5:
                    gain = y[low].sum() ** 2 * (1 / n + 1 / (len(rows) - n))
                    best = max(best, (gain, int(f), float(cut)))
        if best[1:] == (0, 0.0):
            return
        _, f, cut = best
        for upper in (True, False):
            part = (*rule, (FEATURES[f], upper, cut))
            found.append(part)
            split(rows[(values[rows, f] <= cut) == upper], part)

    split(rng.choice(len(values), max(1, len(values) // 2), replace=False), ())
    return found


def _lasso(held: np.ndarray, target: np.ndarray, steps: int = 1500) -> tuple[np.ndarray, float]:
    """Logistic weights with an L1 penalty, by accelerated proximal gradient steps."""
    x = np.column_stack([held, np.ones(len(held))]).astype(np.float32)
    rate = 4 * len(x) / max(float(np.linalg.norm(x, 2)) ** 2, 1e-9)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    pace = 1.0
    for _ in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - target) / len(x)
        moved = ahead - rate * slope
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate * PENALTY, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, weights, pace = (moved + (pace - 1) / faster * (moved - weights)).astype(np.float32), moved, faster
    return weights[:-1], float(weights[-1])


def fit_rules(labelled: DataFrame) -> RuleEnsemble:
    """Learn from rows with ``FEATURES`` and quality (1 good, 0 not).

    With no labelled rows, or labels all alike, there are no rules and the score is
    the same for every document: 0.5, or near the label that all have.
    """
    rows = bounded_sample(labelled, SAMPLE_ROWS).select("doc_id", "quality", *FEATURES).toPandas().sort_values("doc_id")
    target, values = rows["quality"].to_numpy(float), rows[FEATURES].to_numpy(float)
    if len(rows) == 0 or np.ptp(target) == 0:
        share = (target.sum() + 1) / (len(target) + 2)
        return RuleEnsemble([], [], float(np.log(share / (1 - share))))
    rng = np.random.default_rng(0)
    rules = list(dict.fromkeys(r for _ in range(TREES) for r in _grow(values, target, rng)))
    column = {f: values[:, i] for i, f in enumerate(FEATURES)}
    held = np.column_stack(
        [np.logical_and.reduce([column[f] <= v if upper else column[f] > v for f, upper, v in r]) for r in rules]
        or [np.zeros(len(rows), bool)]
    )
    weights, intercept = _lasso(held, target)
    used = [i for i in np.argsort(-np.abs(weights), kind="stable") if weights[i] != 0 and i < len(rules)]
    return RuleEnsemble([rules[i] for i in used], [float(weights[i]) for i in used], intercept)
