"""A generalised additive model with pairwise interactions (Lou, Caruana et al., KDD 2012 and 2013).

The log odds are a sum of lookup tables: one per binned feature and one per selected feature pair.
The tables are trained by cyclic boosting, where each step fits one shallow tree to the residuals.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 256
# Interaction tables merge this many adjacent bins of each feature.
PAIR_COARSENING = 8
TREE_DEPTH = 2
# L2 regularisation, which shrinks the values of leaves with few rows.
RIDGE = 1.0

# The feature indices of a table: one for a main effect, two for an interaction.
Term = tuple[int, ...]


@dataclass
class AdditiveModel:
    """A binary classifier with upper bin ``edges`` per feature and a lookup table per term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_pairs: int = 4,
        num_rounds: int = 40,
        learning_rate: float = 0.05,
    ) -> "AdditiveModel":
        """Fit 0/1 labels: main effects first, then the top ``num_pairs`` interactions by gain.

        With no training rows, the model always predicts 0.5.
        """
        if not len(labels):
            return cls([], 0.0, {})
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        edges = [np.unique(np.quantile(values, quantiles)) for values in features.T]
        model = cls(
            edges, float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), {}
        )
        bins = model._bins(features)
        logits = np.full(len(labels), model.intercept)
        model._boost(
            [(i,) for i in range(len(edges))],
            bins,
            labels,
            logits,
            num_rounds,
            learning_rate,
        )

        derivatives = _gradients_and_hessians(labels, logits)

        def interaction_gain(pair: Term) -> float:
            return _fit_tree(
                *_histograms(*model._cells(pair, bins), derivatives), TREE_DEPTH
            )[1]

        top_pairs = sorted(
            combinations(range(len(edges)), 2), key=interaction_gain, reverse=True
        )[:num_pairs]
        model._boost(top_pairs, bins, labels, logits, num_rounds, learning_rate)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bins = self._bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.take(self._cells(term, bins)[0])
        return _sigmoid(logits)

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def _cells(
        self, term: Term, bins: list[np.ndarray]
    ) -> tuple[np.ndarray, list[int]]:
        """Return each row's flat index into a term's table, and the table's shape."""
        coarsening = PAIR_COARSENING if len(term) > 1 else 1
        shape = [len(self.edges[feature]) // coarsening + 1 for feature in term]
        return (
            np.ravel_multi_index(
                [bins[feature] // coarsening for feature in term], shape
            ),
            shape,
        )

    def _boost(
        self,
        terms: list[Term],
        bins: list[np.ndarray],
        labels: np.ndarray,
        logits: np.ndarray,
        num_rounds: int,
        learning_rate: float,
    ) -> None:
        """Add one tree to each term's table per round, updating ``logits`` in place."""
        cells = {term: self._cells(term, bins) for term in terms}
        for term in terms * num_rounds:
            step, _ = _fit_tree(
                *_histograms(*cells[term], _gradients_and_hessians(labels, logits)),
                TREE_DEPTH
            )
            self.tables[term] = self.tables.get(term, 0) + learning_rate * step
            logits += learning_rate * step.take(cells[term][0])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _gradients_and_hessians(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negated Hessian of each row's log likelihood."""
    probs = _sigmoid(logits)
    return labels - probs, probs * (1 - probs)


def _histograms(
    cells: np.ndarray, shape: list[int], derivatives: tuple
) -> list[np.ndarray]:
    return [
        np.bincount(cells, values, np.prod(shape)).reshape(shape)
        for values in derivatives
    ]


def _fit_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, float]:
    """Fit a greedy tree to the histograms and return its table of Newton steps and its gain."""
    total_grad = gradient.sum()
    total_hess = hessian.sum()
    splits = []
    for axis in [
        axis for axis, size in enumerate(gradient.shape) if size > 1 and depth
    ]:
        other_axes = tuple(other for other in range(gradient.ndim) if other != axis)
        left_grad, left_hess = (
            np.cumsum(hist.sum(axis=other_axes))[:-1] for hist in (gradient, hessian)
        )
        gains = left_grad**2 / (left_hess + RIDGE) + (total_grad - left_grad) ** 2 / (
            total_hess - left_hess + RIDGE
        )
        # Splits across empty bins tie; choose the middle one to maximise the margin.
        best = np.flatnonzero(gains == gains.max())
        splits.append((axis, best[len(best) // 2] + 1))
    if not splits:
        return np.full(
            gradient.shape, total_grad / (total_hess + RIDGE)
        ), total_grad**2 / (total_hess + RIDGE)
    candidates = []
    for axis, split_idx in splits:
        children = zip(
            np.split(gradient, [split_idx], axis), np.split(hessian, [split_idx], axis)
        )
        tables, gains = zip(*[_fit_tree(*child, depth - 1) for child in children])
        candidates.append((np.concatenate(tables, axis), sum(gains)))
    return max(candidates, key=lambda tree: tree[1])
