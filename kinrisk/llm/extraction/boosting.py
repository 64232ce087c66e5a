"""Gradient-boosted trees as plain arrays, so that a task can apply them while it holds a page.

MLlib's trees score rows of a table, which would mean shuffling every node of every page twice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
LEAF_PENALTY = 2.0


@dataclass(frozen=True)
class Tree:
    """A full binary tree. Node ``n``, from 1, has the children ``2n`` and ``2n + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The leaf value of each column of ``features``."""
        n = features.shape[1]
        flat = features.ravel()
        starts = self.feature * n
        columns = np.arange(n)
        node = np.ones(n, np.intp)
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + (
                flat.take(starts.take(node) + columns) > self.threshold.take(node)
            )
        return self.leaves.take(node - len(self.leaves))


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log odds are the sum of its trees."""

    trees: tuple[Tree, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """The log odds of each column of ``features``."""
        return sum(
            (tree.predict(features) for tree in self.trees), np.zeros(features.shape[1])
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.4,
    rows_per_tree: int = 8000,
) -> BoostedTrees:
    """Minimize the logistic loss by Newton steps, one tree each, on histograms of the features.

    Each tree sees a weighted sample of the rows that favours those with large errors.
    """
    generator = np.random.default_rng(0)
    edges = [_bin_edges(values) for values in features]
    bins = np.array(
        [cuts.searchsorted(values) for cuts, values in zip(edges, features)], np.uint8
    )
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        chance = (1 + np.tanh(log_odds / 2)) / 2
        error = labels - chance
        share = np.minimum(
            1, rows_per_tree * (np.abs(error) + 1e-9) / np.sum(np.abs(error) + 1e-9)
        )
        rows = np.flatnonzero(generator.random(len(labels)) < share)
        slopes = (error / share)[rows]
        curvatures = (chance * (1 - chance) / share)[rows]
        feature, cut, leaves = _grow_tree(bins[:, rows], slopes, curvatures, depth)
        threshold = np.array([edges[f][c] for f, c in zip(feature, cut)], np.float32)
        trees.append(Tree(feature, threshold, learning_rate * leaves))
        log_odds += trees[-1].predict(features)
    return BoostedTrees(tuple(trees))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """The upper edges of :data:`BINS` bins; unused bins end at infinity."""
    ordered = np.sort(values)
    cuts = np.unique(ordered)
    if len(cuts) >= NUM_BINS:
        cuts = np.unique(
            ordered[np.arange(NUM_BINS - 1) * len(ordered) // (NUM_BINS - 1)]
        )
    return np.pad(cuts, (0, NUM_BINS - len(cuts)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, slopes: np.ndarray, curvatures: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature and last left bin of each inner node, chosen level by level, and the leaves."""
    feature, cut = np.zeros((2, 1 << depth), np.intp)
    node, columns = np.zeros(bins.shape[1], np.intp), np.arange(bins.shape[1])
    for width in (1 << level for level in range(depth)):
        cells = node * NUM_BINS + bins
        slope, curvature = (
            np.array([np.bincount(row, weights, width * NUM_BINS) for row in cells])
            .reshape(-1, width, NUM_BINS)
            .cumsum(axis=2)
            for weights in (slopes, curvatures)
        )
        gain = slope**2 / (curvature + LEAF_PENALTY)
        gain += (slope[..., -1:] - slope) ** 2 / (
            curvature[..., -1:] - curvature + LEAF_PENALTY
        )
        best = gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
        feature[width : 2 * width], cut[width : 2 * width] = np.divmod(best, NUM_BINS)
        node = 2 * node + (bins[feature[width + node], columns] > cut[width + node])
    slope, curvature = (
        np.bincount(node, weights, 1 << depth) for weights in (slopes, curvatures)
    )
    return feature, cut, slope / (curvature + LEAF_PENALTY)
