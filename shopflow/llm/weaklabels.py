"""Weak supervision: a generative model of overlapping voters, and a linear scorer taught by it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LabelModel:
    """How often each voter fires on positive and on negative rows, and how much its vote counts.

    A voter that doesn't fire abstains.  Voters that fire together beyond what the classes explain share one vote's worth.
    """

    on_positive: np.ndarray
    on_negative: np.ndarray
    weight: np.ndarray
    prior: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        fired = np.log(self.on_positive / self.on_negative) * self.weight
        odds = np.log(self.prior / (1 - self.prior)) + votes @ fired
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def fit_label_model(votes: np.ndarray, start: np.ndarray, trust: float = 0.0,
                    rounds: int = 25, count: np.ndarray | None = None) -> tuple[LabelModel, np.ndarray]:
    """Estimate the voters of ``votes`` (rows by voters, 0 or 1) by expectation-maximisation.

    ``start`` is a first guess of each row's label, and ``trust`` the log odds it adds in every round
    (0 for a mere guess, more for labels that people gave).  Every round refits the rates and the
    correlations of voters within the classes, then relabels the rows.  ``count`` tells how many times
    each row occurs (once if it is missing).  Returns the model and the rows' labels between 0 and 1.
    """
    votes = votes.astype(np.float32)
    count = np.ones(len(votes)) if count is None else count.astype(float)
    label, model = start.astype(float), None
    prior = float(np.clip(np.average(start, weights=count), 1e-4, 0.5)) if len(start) else 0.5
    heard = votes.any(1)  # where all voters abstain, the guess stands
    for _ in range(rounds):
        yes, no = label * count, (1 - label) * count
        positive, negative = yes.sum() + 1e-6, no.sum() + 1e-6
        high = (yes @ votes + 0.1) / (positive + 0.2)
        low = (no @ votes + 0.1) / (negative + 0.2)
        rest = votes - np.outer(label, high) - np.outer(1 - label, low)
        rest = (rest * np.sqrt(count)[:, None]).astype(np.float32)
        cross = rest.T @ rest
        spread = np.sqrt(np.maximum(np.diag(cross), 1e-6))
        together = np.clip(cross / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        together[together < 0.1] = 0
        model = LabelModel(high, low, 1 / together.sum(1), prior)
        fresh = np.where(heard, model.posterior(votes), start)
        if trust:
            fresh = 1 / (1 + (1 - fresh) / np.maximum(fresh, 1e-12) * np.exp(-trust * (2 * start - 1)))
        done = len(label) == 0 or np.abs(fresh - label).max() < 1e-4
        label = fresh
        if done:
            break
    return model, label


def fit_linear(row: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray, width: int,
               steps: int = 300, penalty: float = 1e-4, weight: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic scorer on sparse rows with soft labels.

    ``row``, ``feature`` and ``value`` list the entries other than zero.  ``weight`` tells how much each
    row counts, all alike if it is missing.
    """
    weights, bias = np.zeros(width), 0.0
    part = np.full(len(label), 1 / max(1, len(label))) if weight is None else weight / weight.sum()
    m, v = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        odds = bias + np.bincount(row, weights[feature] * value, len(label))
        error = part * (1 / (1 + np.exp(-np.clip(odds, -40, 40))) - label)
        slope = np.append(np.bincount(feature, error[row] * value, width) + penalty * weights, error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope * slope
        move = 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)
