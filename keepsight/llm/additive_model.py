"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of terms, each a lookup table over the bins of one or two features.
Cyclic boosting fits a shallow tree to each term's binned gradients and adds the leaf values, scaled by
the learning rate, to its table. The trees are discarded, so scoring only sums table entries.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

_LEAF_PENALTY = 1.0


class Term(NamedTuple):
    """A lookup table with one axis per feature, and the upper bin edges for each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model. Each table can be inspected or plotted as that term's contribution to the log-odds."""

    intercept: float
    terms: list[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)


class BoostingConfig(NamedTuple):
    """Hyperparameters: `cycles` passes over the main effects, then `pair_cycles` over the top `pairs` interactions."""

    bins: int = 64
    cycles: int = 60
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 30
    learning_rate: float = 0.04
    depth: int = 2
    min_leaf_rows: int = 4


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> AdditiveModel:
    """Fit a model by minimising log loss on 0/1 labels. With no samples, the model always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(samples):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(samples), intercept)
    features = range(samples.shape[1])

    main_effects = [
        _init_term({feature: _compute_bin_edges(samples[:, feature], config.bins)})
        for feature in features
    ]
    _boost(main_effects, samples, labels, log_odds, config.cycles, config)

    # Rank candidate interactions using the residuals from the main effects.
    coarse_edges = {
        feature: _compute_bin_edges(samples[:, feature], config.pair_bins)
        for feature in features
    }
    candidates = [
        _init_term(dict(pair)) for pair in combinations(coarse_edges.items(), 2)
    ]
    derivatives = _compute_derivatives(labels, log_odds)
    candidates.sort(
        key=lambda term: -_interaction_strength(
            _build_histogram(term, term.cells(samples), derivatives)
        )
    )
    interactions = candidates[: config.pairs]
    _boost(interactions, samples, labels, log_odds, config.pair_cycles, config)
    return AdditiveModel(intercept, main_effects + interactions)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    lower_indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower"),
        )
    )
    lower_indices = (
        np.unique(np.minimum(lower_indices, len(distinct) - 2))
        if len(distinct) > 1
        else lower_indices[:0]
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(edges_by_feature: dict[int, np.ndarray]) -> Term:
    return Term(
        tuple(edges_by_feature),
        tuple(edges_by_feature.values()),
        np.zeros([len(edges) + 1 for edges in edges_by_feature.values()]),
    )


def _compute_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    term: Term, cell_indices: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return each cell's negative gradient sum, Hessian sum and sample count, stacked along the last axis."""
    sums = [
        np.bincount(cell_indices, weights, term.table.size)
        for weights in (*derivatives, None)
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 3)


def _gain(sums: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction from one Newton step, given a leaf's gradient and Hessian sums."""
    return sums[..., 0] ** 2 / (sums[..., 1] + _LEAF_PENALTY)


def _interaction_strength(histogram: np.ndarray) -> float:
    """Return the maximum gain from splitting a 2D histogram into four quadrants."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:, :]
    total = top_left[-1, -1]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    return float(sum(map(_gain, quadrants)).max())


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the term tables and `log_odds` in place."""
    cell_indices_by_term = [term.cells(samples) for term in terms]
    for _ in range(cycles):
        for term, cell_indices in zip(terms, cell_indices_by_term, strict=True):
            histogram = _build_histogram(
                term, cell_indices, _compute_derivatives(labels, log_odds)
            )
            step = config.learning_rate * _fit_tree(
                histogram, config.depth, config.min_leaf_rows
            )
            term.table[...] += step
            log_odds += step.take(cell_indices)


def _fit_tree(histogram: np.ndarray, depth: int, min_leaf_rows: int) -> np.ndarray:
    """Fit a greedy tree no deeper than `depth` and return the leaf value for each histogram cell."""
    axes = range(histogram.ndim - 1)
    total = histogram.sum(axis=tuple(axes))
    best_gain, best_split = _gain(total), None
    for axis in axes if depth else ():
        left = histogram.sum(
            axis=tuple(other for other in axes if other != axis)
        ).cumsum(axis=0)
        right = total - left
        gains = np.where(
            np.minimum(left[:, 2], right[:, 2]) >= max(min_leaf_rows, 1),
            _gain(left) + _gain(right),
            0,
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(histogram.shape[:-1], total[0] / (total[1] + _LEAF_PENALTY))
    axis, split_index = best_split
    return np.concatenate(
        [
            _fit_tree(child, depth - 1, min_leaf_rows)
            for child in np.split(histogram, [split_index], axis)
        ],
        axis,
    )
