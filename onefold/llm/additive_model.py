"""A generalised additive model with pairwise interactions, trained by cyclic boosting of shallow trees.

See Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions", 2013.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters.

    Attributes:
        bins, pair_bins: Maximum bins per feature for main effects and for interactions, respectively.
        pairs: Maximum number of pairwise interactions.
        cycles: Maximum boosting rounds over the main effects, and then over the interactions.
        shrinkage: L2 regularization added to each leaf's Hessian sum, which shrinks small leaves towards zero.
        least_gain: Minimum split gain, in chi-squared units. Boosting stops when no split exceeds it.
    """

    bins: int = 256
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 100
    learning_rate: float = 0.05
    shrinkage: float = 2.0
    least_gain: float = 8.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...], bin_edges: Sequence[np.ndarray]) -> Term:
        term_edges = tuple(bin_edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            edges.searchsorted(rows[:, feature])
            for feature, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier whose log-odds for label 1 are the intercept plus one entry from each term's table."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _sigmoid(log_odds)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, settings: BoostingConfig
) -> AdditiveModel:
    """Boost the main effects, rank all feature pairs by single-tree gain on the residuals, and boost the top pairs.

    Unless both classes are present, return an intercept-only model that predicts the smoothed positive rate.
    """
    positives = labels.sum()
    intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    if positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    booster = _Booster(rows, labels, intercept, settings)
    features = range(rows.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(values, bins) for values in rows.T]
        for bins in (settings.bins, settings.pair_bins)
    )
    main_effects = booster.boost(
        [Term.flat((feature,), main_edges) for feature in features]
    )
    ranked_pairs = sorted(
        (Term.flat(pair, pair_edges) for pair in combinations(features, 2)),
        key=booster.gain,
        reverse=True,
    )
    return AdditiveModel(
        intercept, (*main_effects, *booster.boost(ranked_pairs[: settings.pairs]))
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two consecutive distinct values."""
    distinct = np.unique(values)
    lower_indices = np.unique(
        distinct.searchsorted(
            np.quantile(values, np.arange(1, bins) / bins, method="lower")
        )
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


class _Booster:
    """Newton boosting with logistic loss, where each tree is restricted to the features of one term."""

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        settings: BoostingConfig,
    ) -> None:
        self.rows = rows
        self.labels = labels
        self.settings = settings
        self.log_odds = np.full(len(labels), intercept)

    def boost(self, terms: list[Term]) -> list[Term]:
        """Add trees to the terms' tables in round-robin order and return the terms with nonzero tables."""
        cells_by_term = [term.cells(self.rows) for term in terms]
        for _ in range(self.settings.cycles):
            improved = False
            for term, cells in zip(terms, cells_by_term, strict=True):
                gain, tree = self._tree(term, cells)
                if gain > 0:
                    improved = True
                    term.table[...] += self.settings.learning_rate * tree
                    self.log_odds += self.settings.learning_rate * tree.ravel()[cells]
            if not improved:
                break
        return [term for term in terms if term.table.any()]

    def gain(self, term: Term) -> float:
        return self._tree(term, term.cells(self.rows))[0]

    def _tree(self, term: Term, cells: np.ndarray) -> tuple[float, np.ndarray]:
        """Fit a depth-2 tree and return its net gain and its leaf values, shaped like the term's table."""
        predicted = _sigmoid(self.log_odds)
        derivatives = (self.labels - predicted, predicted * (1 - predicted))
        hist = np.stack(
            [
                np.bincount(cells, d, term.table.size).reshape(term.table.shape)
                for d in derivatives
            ],
            -1,
        )
        if len(term.features) == 1:
            return self._along(hist, depth=2)
        (gain, tree), (transposed_gain, transposed_tree) = self._across(
            hist
        ), self._across(hist.swapaxes(0, 1))
        return (
            (gain, tree)
            if gain >= transposed_gain
            else (transposed_gain, transposed_tree.T)
        )

    def _along(self, hist: np.ndarray, depth: int) -> tuple[float, np.ndarray]:
        """Fit a greedy tree on one feature from its histogram of gradient and Hessian sums."""
        gains = self._cut_gains(hist)
        if depth == 0 or gains.max(initial=0) <= 0:
            gradient, hessian = hist.sum(axis=0)
            return 0.0, np.full(
                len(hist), gradient / (hessian + self.settings.shrinkage)
            )
        subtrees = [
            self._along(side, depth - 1)
            for side in np.split(hist, [gains.argmax() + 1])
        ]
        return gains.max() + sum(gain for gain, _ in subtrees), np.concatenate(
            [values for _, values in subtrees]
        )

    def _across(self, hist: np.ndarray) -> tuple[float, np.ndarray]:
        """Find the best tree that splits on the first feature, then on the second feature in each child."""
        left = hist.cumsum(axis=0)[:-1]
        sides = (left, hist.sum(axis=0) - left)
        gains = self._cut_gains(hist.sum(axis=1)) + sum(
            self._cut_gains(side).max(axis=1, initial=0) for side in sides
        )
        if gains.max(initial=0) <= 0:
            return 0.0, np.zeros(hist.shape[:2])
        best_split = gains.argmax()
        leaf_values = [self._along(side[best_split], depth=1)[1] for side in sides]
        return gains[best_split], np.repeat(
            leaf_values, [best_split + 1, len(hist) - best_split - 1], axis=0
        )

    def _cut_gains(self, hist: np.ndarray) -> np.ndarray:
        """Return the gain from splitting after each bin except the last, minus the minimum split gain."""

        def score_leaf(sums: np.ndarray) -> np.ndarray:
            return sums[..., 0] ** 2 / (sums[..., 1] + self.settings.shrinkage)

        cumulative = hist.cumsum(axis=-2)
        left = cumulative[..., :-1, :]
        total = cumulative[..., -1:, :]
        return (
            score_leaf(left)
            + score_leaf(total - left)
            - score_leaf(total)
            - self.settings.least_gain
        )
