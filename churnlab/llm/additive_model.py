"""A generalised additive model with pairwise interactions (Lou et al., KDD 2012 and 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected pair. Boosting
cycles through the tables, each time adding a shallow tree fitted only on that table's features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation, added to each leaf's Hessian sum to shrink the values of leaves with few rows.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for feature binning and boosting."""

    bins: int = 128
    cycles: int = 80
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 30
    learning_rate: float = 0.05


@dataclass(frozen=True, eq=False)
class Term:
    """A log-odds lookup table with one axis and one set of bin edges per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        bins = [np.searchsorted(edges, rows[:, feature]) for feature, edges in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose size is bounded by the config, regardless of the training set size."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute roughly equal-frequency bin edges, each midway between two observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.searchsorted(
        np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins
    )
    lower_idx = (
        np.unique(np.minimum(lower_idx, len(distinct) - 2))
        if len(distinct) > 1
        else lower_idx[:0]
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's loss reduction from its residual and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + L2_PENALTY)


def _fit_three_leaf_tree(sums: np.ndarray) -> list[slice]:
    """Greedily split one feature's bins twice and return the leaves as slices."""
    prefix_sums = np.pad(np.cumsum(sums, axis=1), [(0, 0), (1, 0)])
    splits = np.array([0, sums.shape[1]])
    candidates = np.arange(sums.shape[1])
    for _ in range(2):
        leaf = np.searchsorted(splits, candidates, side="right")
        low = prefix_sums[:, splits[leaf - 1]]
        mid = prefix_sums[:, candidates]
        high = prefix_sums[:, splits[leaf]]
        gain = _leaf_gain(mid - low) + _leaf_gain(high - mid) - _leaf_gain(high - low)
        splits = np.union1d(splits, [gain.argmax()])
    return list(map(slice, splits[:-1], splits[1:]))


def _pair_split_gains(sums: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting both features just after each cell of a pair's table."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _leaf_gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_four_leaf_tree(sums: np.ndarray) -> list[tuple[slice, slice]]:
    """Return the leaves of the best tree that splits each of two features once."""
    best_splits = np.unravel_index(_pair_split_gains(sums).argmax(), sums.shape[1:])
    rows, columns = (
        (slice(split + 1), slice(split + 1, None)) for split in best_splits
    )
    return [(row, column) for row in rows for column in columns]


class _BoostingState:
    """Labels and current log-odds of the training rows."""

    def __init__(self, labels: np.ndarray, intercept: float):
        self.labels = labels
        self.log_odds = np.full(len(labels), intercept)

    def sums(self, cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the residuals and Hessians in each cell of a table."""
        probs = _sigmoid(self.log_odds)
        weights = (self.labels - probs, probs * (1 - probs))
        return np.stack(
            [np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in weights]
        )

    def boost(
        self, rows: np.ndarray, terms: list[Term], cycles: int, learning_rate: float
    ) -> None:
        """Add one damped Newton tree to each term's table in turn, ``cycles`` times."""
        term_cells = [(term.table, term.cells(rows)) for term in terms]
        for table, cells in term_cells * cycles:
            sums = self.sums(cells, table.shape)
            tree = np.zeros(table.shape)
            for leaf in (
                _fit_three_leaf_tree(sums)
                if table.ndim == 1
                else _fit_four_leaf_tree(sums)
            ):
                tree[leaf] = (
                    learning_rate
                    * sums[0][leaf].sum()
                    / (sums[1][leaf].sum() + L2_PENALTY)
                )
            table += tree
            self.log_odds += tree.ravel()[cells]


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(features, term_edges, np.zeros([len(axis) + 1 for axis in term_edges]))


def _select_top_interactions(
    rows: np.ndarray, state: _BoostingState, config: BoostingConfig
) -> list[Term]:
    """Select the feature pairs with the highest four-leaf tree gain on the residuals."""
    edges = [_bin_edges(column, config.pair_bins) for column in rows.T]
    bins = [np.searchsorted(*column) for column in zip(edges, rows.T, strict=True)]
    shape = (config.pair_bins, config.pair_bins)

    def score_interaction(pair: tuple[int, int]) -> float:
        cells = bins[pair[0]] * config.pair_bins + bins[pair[1]]
        return _pair_split_gains(state.sums(cells, shape)).max()

    ranked = sorted(
        combinations(range(len(edges)), 2), key=score_interaction, reverse=True
    )
    return [_init_term(pair, edges) for pair in ranked[: config.pairs]]


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> AdditiveModel:
    """Fit main effects, then interactions on the residuals. With no rows, predict 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(rows):
        return AdditiveModel(intercept, ())
    state = _BoostingState(labels, intercept)
    edges = [_bin_edges(column, config.bins) for column in rows.T]
    main_effects = [_init_term((feature,), edges) for feature in range(len(edges))]
    state.boost(rows, main_effects, config.cycles, config.learning_rate)
    interactions = _select_top_interactions(rows, state, config)
    state.boost(rows, interactions, config.pair_cycles, config.learning_rate)
    return AdditiveModel(intercept, (*main_effects, *interactions))
