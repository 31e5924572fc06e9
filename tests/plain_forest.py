"""A reference isolation forest in plain Python, used to validate the distributed implementation."""

import math
import random

import numpy as np


def average_path_length(n_samples: int) -> float:
    if n_samples <= 2:
        return max(n_samples - 1, 0)
    return (
        2 * (math.log(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
    )


def score_from_node_table(nodes: list[dict], rows: list[dict]) -> list[float]:
    """Compute each row's raw anomaly score by traversing every tree in the node table."""
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    roots = [node for node in nodes if node["node_no"] == 1]

    def path_length(node: dict, row: dict) -> float:
        while node["feature"] is not None:
            goes_right = row[node["feature"]] > node["threshold"]
            node = nodes_by_key[node["tree_no"], 2 * node["node_no"] + goes_right]
        return node["depth"] + average_path_length(node["row_count"])

    normalizer = len(roots) * average_path_length(roots[0]["row_count"])
    return [
        -(2 ** (-sum(path_length(root, row) for root in roots) / normalizer))
        for row in rows
    ]


def fit_and_score_reference_forest(
    x_train: np.ndarray, x_test: np.ndarray, n_trees: int = 200
) -> np.ndarray:
    """Fit a forest on `x_train` with an independent RNG and return raw scores for `x_test`."""
    rng = random.Random(0)
    sample_size = min(256, len(x_train))
    path_lengths = np.zeros(len(x_test))

    def grow_tree(sample: np.ndarray, test_indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[test_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(
            sample[:, feature].min(), np.nextafter(sample[:, feature].max(), -np.inf)
        )
        for compare in (np.less_equal, np.greater):
            grow_tree(
                sample[compare(sample[:, feature], threshold)],
                test_indices[compare(x_test[test_indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(n_trees):
        grow_tree(
            x_train[rng.sample(range(len(x_train)), sample_size)],
            np.arange(len(x_test)),
            0,
        )
    return -(2 ** (-path_lengths / n_trees / average_path_length(sample_size)))
