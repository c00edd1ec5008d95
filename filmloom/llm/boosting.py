"""Gradient-boosted trees with isotonic calibration, for a bounded-size dense feature matrix."""

from dataclasses import dataclass

import numpy as np

NUM_TREES = 50
TREE_DEPTH = 3
LEARNING_RATE = 0.2
NUM_BINS = 32
NUM_FOLDS = 3

# Added to each leaf's Hessian sum, which shrinks leaves with few rows towards zero.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A full binary tree. Node n splits on a feature threshold and has children 2n + 1, 2n + 2."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(len(rows), int)
        row_idx = np.arange(len(rows))
        for _ in range(TREE_DEPTH):
            nodes = (
                2 * nodes + 1 + (rows[row_idx, self.features[nodes]] > self.cuts[nodes])
            )
        return self.leaves[nodes - len(self.cuts)]


@dataclass(frozen=True)
class CalibratedTrees:
    """One boosted model per fold, plus an isotonic map from their mean margin to a probability."""

    models: list[list[Tree]]
    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> "CalibratedTrees":
        """Train one model per fold and fit the calibration curve on the out-of-fold margins.

        Unless both classes are present, the model is constant: it predicts 1 if there are only
        positive labels, and 0 otherwise.
        """
        num_positives = int(labels.sum())
        if num_positives in (0, len(labels)):
            return cls([[]], np.zeros(1), np.array([float(num_positives > 0)]))
        folds = np.empty(len(labels), int)
        oof_margins = np.empty(len(labels))
        models = []
        folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % NUM_FOLDS
        for fold in np.unique(folds):
            models.append(fit_boosted_trees(rows[folds != fold], labels[folds != fold]))
            oof_margins[folds == fold] = predict_margin(models[-1], rows[folds == fold])
        # Use Platt's smoothed targets so that no probability is exactly 0 or 1.
        pos_target = (num_positives + 1) / (num_positives + 2)
        neg_target = 1 / (len(labels) - num_positives + 2)
        return cls(
            models, *fit_isotonic(oof_margins, np.where(labels, pos_target, neg_target))
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        mean_margin = sum(predict_margin(trees, rows) for trees in self.models) / len(
            self.models
        )
        return np.interp(mean_margin, self.margins, self.probabilities)


def predict_margin(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Return the log odds for each row."""
    return sum((tree(rows) for tree in trees), np.zeros(len(rows)))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    bin_edges = np.array([_bin_edges(values) for values in rows.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T, strict=True)]
    )
    trees, margins = [], np.zeros(len(labels))
    for _ in range(NUM_TREES):
        probs = 1 / (1 + np.exp(-margins))
        trees.append(_grow_tree(bins, bin_edges, labels - probs, probs * (1 - probs)))
        margins += trees[-1](rows)
    return trees


def fit_isotonic(
    values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators. Return each pool's mean x and y."""
    unique_values, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.column_stack(
        [unique_values * counts, np.bincount(inverse, targets), counts]
    ):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    value_sums, target_sums, sizes = np.transpose(pools)
    return value_sums / sizes, target_sums / sizes


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantiles of the midpoints between distinct values, with infinity as the last edge."""
    unique_values = np.unique(values)
    midpoints = (
        (unique_values[:-1] + unique_values[1:]) / 2
        if len(unique_values) > 1
        else unique_values
    )
    return np.append(
        np.quantile(midpoints, np.linspace(0, 1, NUM_BINS - 1), method="nearest"),
        np.inf,
    )


def _grow_tree(
    bins: np.ndarray, bin_edges: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> Tree:
    nodes, row_idx = np.zeros(len(residuals), int), np.arange(len(residuals))
    features, thresholds = [], []
    for num_nodes in 2 ** np.arange(TREE_DEPTH):
        histogram_idx = bins + NUM_BINS * nodes
        residual_sum, hessian_sum = (
            np.array(
                [
                    np.bincount(feature_bins, weights, NUM_BINS * num_nodes)
                    for feature_bins in histogram_idx
                ]
            )
            .reshape(-1, num_nodes, NUM_BINS)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        right_residual_sum = residual_sum[:, :, -1:] - residual_sum
        right_hessian_sum = hessian_sum[:, :, -1:] - hessian_sum
        gains = residual_sum**2 / (
            hessian_sum + _L2_PENALTY
        ) + right_residual_sum**2 / (right_hessian_sum + _L2_PENALTY)
        split_feature, split_bin = np.divmod(
            gains.swapaxes(0, 1).reshape(num_nodes, -1).argmax(axis=1), NUM_BINS
        )
        features.append(split_feature)
        thresholds.append(bin_edges[split_feature, split_bin])
        nodes = 2 * nodes + (bins[split_feature[nodes], row_idx] > split_bin[nodes])
    residual_sum, hessian_sum = (
        np.bincount(nodes, weights, 2**TREE_DEPTH) for weights in (residuals, hessians)
    )
    leaf_values = LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaf_values)
