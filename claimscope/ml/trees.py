"""NumPy routines that run on executors: isolation tree training and batch leaf lookup.

Implements Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Nodes use heap numbering: the root
is node 1 and node k has children 2k and 2k + 1. This module imports nothing else from the package
because it is serialized to the executors by value.
"""

import math
from collections.abc import Iterator
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np

EULER_GAMMA = 0.5772156649
LEAF = -1

WORD_BITS = 64
# Trees are indexed in blocks of this many words, limiting a block's lookup tables to about 32 MB.
BLOCK_WORDS = 256
# Rows are processed in chunks small enough for their bitmasks to fit in the CPU cache.
CHUNK_ROWS = 128
PERMUTATION_CHUNK_ROWS = 32


class Nodes(NamedTuple):
    """A forest as parallel arrays, sorted by tree and node. `feature` is an index or `LEAF`."""

    tree_no: np.ndarray
    node_no: np.ndarray
    depth: np.ndarray
    row_count: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray


def expected_path_length(row_count: np.ndarray) -> np.ndarray:
    """Return the mean number of random splits needed to isolate one of `row_count` rows."""
    n = np.maximum(row_count, 2)
    path_length = 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(row_count > 2, path_length, np.maximum(row_count - 1, 0))


def grow_tree(sample: np.ndarray, rng: np.random.Generator) -> Iterator[tuple]:
    """Grow an isolation tree, yielding (node_no, depth, row_count, feature, threshold) per node.

    The result is independent of the row order in `sample`.
    """
    max_depth = math.ceil(math.log2(len(sample)))
    stack = [(1, sample)]
    while stack:
        node_no, rows = stack.pop()
        depth = node_no.bit_length() - 1
        mins, maxs = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or len(splittable_features) == 0:
            yield node_no, depth, len(rows), None, None
            continue
        feature = int(splittable_features[rng.integers(len(splittable_features))])
        low = mins[feature]
        high = maxs[feature]
        weight = rng.random()
        # Clamp the threshold below the maximum so rounding cannot leave the right child empty.
        threshold = min(
            max(low * (1 - weight) + high * weight, low), math.nextafter(high, low)
        )
        yield node_no, depth, len(rows), feature, float(threshold)
        left_mask = rows[:, feature] <= threshold
        stack += [(2 * node_no + 1, rows[~left_mask]), (2 * node_no, rows[left_mask])]


def compute_leaf_bounds(
    nodes: Nodes, feature_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (lower, upper] bounds and path length reduction for each leaf and feature.

    Each split's reduction in expected path length is attributed to its feature. A leaf's
    reductions sum to the root's expected path length minus the leaf's.
    """
    lower = np.full((len(nodes.depth), feature_count), -np.inf)
    upper, reduction = -lower, np.zeros_like(lower)
    expected_length = expected_path_length(nodes.row_count)
    tree_offset = nodes.tree_no.astype(np.int64) << 32
    parents = np.searchsorted(
        tree_offset + nodes.node_no, tree_offset + nodes.node_no // 2
    )

    for depth in range(1, nodes.depth.max() + 1):
        child = np.flatnonzero(nodes.depth == depth)
        parent = parents[child]
        feature = nodes.feature[parent]
        threshold = nodes.threshold[parent]
        lower[child], upper[child], reduction[child] = (
            lower[parent],
            upper[parent],
            reduction[parent],
        )
        is_right = (nodes.node_no[child] & 1).astype(bool)
        lower[child[is_right], feature[is_right]] = threshold[is_right]
        upper[child[~is_right], feature[~is_right]] = threshold[~is_right]
        reduction[child, feature] += (
            expected_length[parent] - 1 - expected_length[child]
        )

    is_leaf = nodes.feature == LEAF
    return lower[is_leaf], upper[is_leaf], reduction[is_leaf]


class LeafIndex:
    """Bitmask index that finds a row's leaf in every tree without traversing the trees.

    Each leaf is a bounding box, assigned one bit in one of its tree's words. For each feature, a
    lookup table maps every bin between thresholds to the leaves that cover it. ANDing one bitmask
    per feature leaves one bit set per tree. This adapts QuickScorer (Lucchese et al., SIGIR 2015)
    and is five times faster in NumPy than level-by-level traversal.
    """

    def __init__(self, nodes: Nodes, feature_count: int):
        lower, upper, reduction = compute_leaf_bounds(nodes, feature_count)
        tree_ids = nodes.tree_no[nodes.feature == LEAF]
        bit = (
            np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids)
        ) % WORD_BITS
        word = np.cumsum(bit == 0) - 1
        self.tree_of_word = tree_ids[bit == 0]

        # Each word has one slot per bit, plus a zero-valued sentinel slot for when no bit is set.
        self.saved = np.zeros(((word[-1] + 1) * (WORD_BITS + 1), feature_count))
        sample_sizes = nodes.row_count[nodes.depth == 0]
        self.saved[word * (WORD_BITS + 1) + bit] = reduction / max(
            expected_path_length(sample_sizes).sum(), 1
        )
        self.blocks = []
        for first_word in range(0, word[-1] + 1, BLOCK_WORDS):
            in_block = (word >= first_word) & (word < first_word + BLOCK_WORDS)
            tables = [
                _build_leaf_bitmasks(
                    low, high, word[in_block] - first_word, bit[in_block]
                )
                for low, high in zip(lower[in_block].T, upper[in_block].T)
            ]
            self.blocks.append((np.unique(word[in_block]) * (WORD_BITS + 1), tables))

    def raw_scores(self, columns: list[np.ndarray]) -> np.ndarray:
        """Score rows as -(2 ^ -(mean path / expected path)): near -1 is anomalous, -0.5 normal."""
        return -np.exp2(self._sum_over_trees(columns, self.saved.sum(axis=1)) - 1)

    def swapped_scores(self, samples: np.ndarray) -> np.ndarray:
        """Return each row's baseline `raw_scores`, then its scores with each feature permuted.

        `samples` is indexed by row, donor (0 is the row itself) and feature. Each feature is
        replaced in turn with each donor's value. The other features are matched once for all
        donors, and a swap that crosses no threshold reuses the baseline.
        """
        row_count, samples_per_row, feature_count = samples.shape
        slot_values = self.saved.sum(axis=1)
        baseline = np.zeros(row_count)
        permuted = np.zeros((row_count, feature_count, samples_per_row - 1))

        def sum_path_reductions(
            mask: np.ndarray, slot_offsets: np.ndarray
        ) -> np.ndarray:
            mask -= np.uint64(1)
            return slot_values.take(slot_offsets + np.bitwise_count(mask)).sum(axis=1)

        for slot_offsets, tables in self.blocks:
            feature_bins = [
                np.searchsorted(edges, samples[:, :, i])
                for i, (edges, _) in enumerate(tables)
            ]
            for start in range(0, row_count, PERMUTATION_CHUNK_ROWS):
                chunk = slice(start, start + PERMUTATION_CHUNK_ROWS)
                feature_masks = [
                    bitmasks[bins[chunk, 0]]
                    for (_, bitmasks), bins in zip(tables, feature_bins)
                ]
                prefix_mask = ~np.zeros_like(feature_masks[0])
                *suffix_masks, baseline_mask = accumulate(
                    feature_masks[::-1], np.bitwise_and, initial=prefix_mask
                )
                chunk_baseline = sum_path_reductions(baseline_mask, slot_offsets)
                chunk_permuted = np.broadcast_to(
                    chunk_baseline[:, None, None], permuted[chunk].shape
                ).copy()
                for i, ((_, bitmasks), bins) in enumerate(zip(tables, feature_bins)):
                    row, donor = np.nonzero(bins[chunk, 1:] != bins[chunk, :1])
                    mask = bitmasks.take(bins[chunk, 1:][row, donor], axis=0)
                    mask &= (prefix_mask & suffix_masks.pop()).take(row, axis=0)
                    chunk_permuted[row, i, donor] = sum_path_reductions(
                        mask, slot_offsets
                    )
                    prefix_mask = prefix_mask & feature_masks[i]
                baseline[chunk] += chunk_baseline
                permuted[chunk] += chunk_permuted
        permuted_flat = permuted.reshape(
            row_count, feature_count * (samples_per_row - 1)
        )
        return -np.exp2(np.column_stack([baseline, permuted_flat]) - 1)

    def contributions(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return path length reduction per row and feature as a fraction of the expected length."""
        return self._sum_over_trees(columns, self.saved)

    def saved_by_tree(self, columns: list[np.ndarray]) -> np.ndarray:
        """Sum path length reductions by `tree_no`, as integers scaled by 1e9 so sums are exact."""
        visit_counts = np.zeros(len(self.saved), np.int64)
        for _, slots in self._slots(columns):
            np.add.at(visit_counts, slots.ravel(), 1)
        slot_totals = visit_counts * np.rint(1e9 * self.saved.sum(axis=1)).astype(
            np.int64
        )
        totals = np.zeros(self.tree_of_word.max() + 1, np.int64)
        np.add.at(totals, self.tree_of_word.repeat(WORD_BITS + 1), slot_totals)
        return totals

    def _sum_over_trees(
        self, columns: list[np.ndarray], slot_values: np.ndarray
    ) -> np.ndarray:
        totals = np.zeros((len(columns[0]), *slot_values.shape[1:]))
        for chunk, slots in self._slots(columns):
            totals[chunk] += slot_values.take(slots, axis=0).sum(axis=1)
        return totals

    def _slots(self, columns: list[np.ndarray]) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, slot index per row and word) for each block and chunk of rows."""
        for slot_offsets, tables in self.blocks:
            feature_bins = [
                np.searchsorted(edges, values)
                for (edges, _), values in zip(tables, columns)
            ]
            for start in range(0, len(columns[0]), CHUNK_ROWS):
                chunk = slice(start, start + CHUNK_ROWS)
                feature_masks = (
                    bitmasks.take(bins[chunk], axis=0)
                    for (_, bitmasks), bins in zip(tables, feature_bins)
                )
                mask = next(feature_masks)
                for feature_mask in feature_masks:
                    mask &= feature_mask
                mask -= np.uint64(1)
                yield chunk, slot_offsets + np.bitwise_count(mask)


def _build_leaf_bitmasks(
    lower: np.ndarray, upper: np.ndarray, word: np.ndarray, bit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature's sorted bin edges and a bitmask of the leaves covering each bin."""
    edges = np.unique(np.concatenate([lower, upper]))
    toggles = np.zeros((len(edges) + 1, word[-1] + 1), np.uint64)
    masks = np.uint64(1) << bit.astype(np.uint64)
    for bound in (lower, upper):
        np.bitwise_xor.at(
            toggles, (np.searchsorted(edges, bound, side="right"), word), masks
        )
    return edges, np.bitwise_xor.accumulate(toggles, axis=0, out=toggles)
