"""A generalised additive model with pairwise interactions, for binary classification.

The log-odds are a sum of lookup tables over binned features: one per feature, and one per selected
feature pair. Shallow trees are boosted round-robin, one term at a time, and added into that term's
table. See Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (KDD 2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 128
PAIR_BINS = 16
TREE_DEPTH = 2
LEARNING_RATE = 0.05

# Added to each leaf's Hessian sum, which shrinks the values of leaves with little data.
L2_REGULARIZATION = 2.0

# One in VALIDATION_STRIDE rows is held out for validation. Training stops after
# EARLY_STOPPING_ROUNDS cycles without an improvement in validation loss.
VALIDATION_STRIDE = 6
EARLY_STOPPING_ROUNDS = 8
MIN_IMPROVEMENT = 1e-5
MAX_CYCLES = 200


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature in `features`, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(bin_edges, matrix[:, f])
            for f, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...] = ()

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        total = np.full(len(matrix), self.intercept)
        for term in self.terms:
            total += term.table.take(term.cells(matrix))
        return total

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(matrix))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next distinct value."""
    distinct = np.unique(values).astype(float)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
    )


def _gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the gradient and negative Hessian of the log-likelihood in each table cell."""
    gradients = np.bincount(cells, labels - probabilities, term.table.size)
    hessians = np.bincount(cells, probabilities * (1 - probabilities), term.table.size)
    return gradients.reshape(term.table.shape), hessians.reshape(term.table.shape)


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to the histograms and return its Newton steps in a same-shaped table."""
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_gain = grad_sum**2 / (hess_sum + L2_REGULARIZATION)
    best_split = None
    for axis in range(gradients.ndim if depth else 0):
        other_axes = tuple(other for other in range(gradients.ndim) if other != axis)
        left_grad = gradients.sum(other_axes).cumsum()[:-1]
        left_hess = hessians.sum(other_axes).cumsum()[:-1]
        gains = left_grad**2 / (left_hess + L2_REGULARIZATION) + (
            grad_sum - left_grad
        ) ** 2 / (hess_sum - left_hess + L2_REGULARIZATION)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(gradients.shape, grad_sum / (hess_sum + L2_REGULARIZATION))
    children = zip(np.split(gradients, *best_split), np.split(hessians, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], best_split[1]
    )


def _boost_terms(
    model: AdditiveModel, terms: list[Term], matrix: np.ndarray, labels: np.ndarray
) -> AdditiveModel:
    """Extend the model with terms fitted to its residuals by cyclic boosting."""
    validation_size = len(labels) // VALIDATION_STRIDE
    train = slice(validation_size, None)
    validation = slice(validation_size or None)
    log_odds = model.log_odds(matrix)
    cells_by_term = [term.cells(matrix) for term in terms]

    def validation_loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * labels[validation]) * log_odds[validation]
        ).mean()

    best_loss = validation_loss()
    best_cycle = 0
    best_terms = []
    for cycle in range(1, MAX_CYCLES + 1):
        for term, cells in zip(terms, cells_by_term):
            histograms = _gradient_histograms(
                term, cells[train], labels[train], _sigmoid(log_odds[train])
            )
            step = LEARNING_RATE * _fit_tree(*histograms, TREE_DEPTH)
            term.table[...] += step
            log_odds += step.take(cells)
        if (loss := validation_loss()) < best_loss - MIN_IMPROVEMENT:
            best_loss, best_cycle = loss, cycle
            best_terms = [
                Term(term.features, term.edges, term.table.copy()) for term in terms
            ]
        elif cycle - best_cycle >= EARLY_STOPPING_ROUNDS:
            break
    return AdditiveModel(model.intercept, (*model.terms, *best_terms))


def _select_top_interactions(
    model: AdditiveModel, matrix: np.ndarray, labels: np.ndarray, top_k: int
) -> list[Term]:
    """Return the feature pairs whose best four-quadrant split of the residuals gains the most."""
    probabilities = model.probabilities(matrix)
    edges = [_quantile_bin_edges(column, PAIR_BINS) for column in matrix.T]
    bin_indices = [
        np.searchsorted(bin_edges, column) for bin_edges, column in zip(edges, matrix.T)
    ]

    def quadrant_sums(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(0).cumsum(1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return np.array(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    def interaction_strength(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bin_indices[feature] for feature in term.features], term.table.shape
        )
        gradients, hessians = _gradient_histograms(term, cells, labels, probabilities)
        return (
            (
                quadrant_sums(gradients) ** 2
                / (quadrant_sums(hessians) + L2_REGULARIZATION)
            )
            .sum(axis=0)
            .max()
        )

    candidates = (
        _init_term(pair, edges) for pair in combinations(range(len(edges)), 2)
    )
    return sorted(candidates, key=interaction_strength, reverse=True)[:top_k]


def fit_additive_model(
    matrix: np.ndarray, labels: np.ndarray, interactions: int
) -> AdditiveModel:
    """Fit the main effects, then the strongest pairwise interactions. Rows must be shuffled."""
    model = AdditiveModel(
        float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    )
    if not len(labels):
        return model
    edges = [_quantile_bin_edges(column, FEATURE_BINS) for column in matrix.T]
    main_effects = [_init_term((feature,), edges) for feature in range(len(edges))]
    model = _boost_terms(model, main_effects, matrix, labels)
    return _boost_terms(
        model,
        _select_top_interactions(model, matrix, labels, interactions),
        matrix,
        labels,
    )
