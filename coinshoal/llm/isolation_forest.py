"""Isolation forest (Liu, Ting and Zhou, 2008): detect anomalies as points isolated by few random splits."""

import math
from dataclasses import dataclass

import numpy as np


def _average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / size for size in range(2, n_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees, one per row of each array. Node i has children 2i and 2i + 1.

    Thresholds below a leaf are infinite, so traversal follows left children to the bottom level, where
    ``path_length`` stores the leaf's value.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray
    typical_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int, sample_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on a random sample of up to ``sample_size`` points."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        max_depth = math.ceil(math.log2(max(sample_size, 2)))
        shape = n_trees, 1 << max_depth
        feature = np.zeros(shape, np.int64)
        threshold = np.full(shape, np.inf)
        path_length = np.zeros(shape)

        def build_subtree(
            tree: int, node: int, depth: int, node_points: np.ndarray
        ) -> None:
            splittable_features = np.flatnonzero(
                (node_points != node_points[:1]).any(axis=0)
            )
            if depth == max_depth or not len(splittable_features):
                path_length[tree, (node << (max_depth - depth)) - shape[1]] = (
                    depth + _average_path_length(len(node_points))
                )
                return
            feature[tree, node] = rng.choice(splittable_features)
            values = node_points[:, feature[tree, node]]
            threshold[tree, node] = rng.uniform(values.min(), values.max())
            right_mask = values > threshold[tree, node]
            build_subtree(tree, 2 * node, depth + 1, node_points[~right_mask])
            build_subtree(tree, 2 * node + 1, depth + 1, node_points[right_mask])

        for tree in range(n_trees):
            build_subtree(
                tree, 1, 0, points[rng.permutation(len(points))[:sample_size]]
            )
        return cls(feature, threshold, path_length, _average_path_length(sample_size))

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for easily isolated points, about 0.5 or less for inliers."""
        if not self.typical_length:
            return np.full(len(points), 0.5)
        n_trees, n_leaves = self.path_length.shape
        row_idx = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for feature, threshold, path_length in zip(
            self.feature, self.threshold, self.path_length
        ):
            node = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (points[row_idx, feature[node]] > threshold[node])
            total_path_length += path_length[node - n_leaves]
        return 2 ** (-total_path_length / n_trees / self.typical_length)
