"""MinHash signatures encoded as paths in an LSH forest (Bawa, Condie and Ganesan, 2005).

A path is a tree index followed by one label per level, each from a separate MinHash function.
Two texts with Jaccard similarity J share the first d labels of a path with probability J^d. Trees
are implicit: sorting the paths puts every subtree, called a region here, into consecutive rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike

from claimscope.llm.arrays import mix, group_offsets, run_offsets
from claimscope.llm.words import Words

LABEL_BYTES = 2

# Maximum false negative rate that `Forest.for_threshold` allows for pairs at the threshold.
MAX_MISS_PROBABILITY = 1e-5


@dataclass(frozen=True)
class Forest:
    """Similarity criteria and LSH search parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their `shingle`-word shingle sets is at least
    `threshold`. Words are runs of non-whitespace characters with A-Z lowercased; a text with fewer
    than `shingle` words forms a single shingle. Each tree is searched from `min_depth` down until
    the text's region has at most `region_size` texts. The defaults miss 3 in a million pairs at
    similarity 0.8 and almost none above 0.85; use `for_threshold` to maintain that recall at a
    lower threshold.
    """

    shingle: int = 5
    threshold: float = 0.8
    trees: int = 32
    min_depth: int = 5
    depth: int = 8
    region_size: int = 4

    def __post_init__(self):
        counts = (self.shingle, self.trees, self.min_depth, self.region_size - 1)
        if (
            min(counts) < 1
            or self.depth < self.min_depth
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"{self} is not a usable forest")

    @classmethod
    def for_threshold(cls, threshold: float, shingle: int = 5) -> "Forest":
        """Create a forest with `min_depth` low enough to stay within `MAX_MISS_PROBABILITY`."""
        for min_depth in range(cls.min_depth, 0, -1):
            forest = cls(shingle, threshold, min_depth=min_depth)
            if forest.miss_chance <= MAX_MISS_PROBABILITY:
                return forest
        raise ValueError(
            f"{cls.trees} trees cannot find links of similarity {threshold} reliably"
        )

    @property
    def miss_chance(self) -> float:
        """The probability that two texts at exactly the similarity threshold share no region."""
        return (1 - self.threshold**self.min_depth) ** self.trees

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words(texts, lower=True)
        starts, widths = words.shingles(self.shingle)
        hashes = words.phrase_hashes(starts, widths)
        text_hashes = map(
            np.sort, np.split(hashes, np.searchsorted(starts, words.bounds[1:-1]))
        )
        return [shingles[run_offsets(shingles)[:-1]] for shingles in text_hashes]

    def is_link(
        self, overlap: ArrayLike, size: ArrayLike, other_size: ArrayLike
    ) -> ArrayLike:
        """Check the Jaccard threshold from set sizes and overlap, using integer arithmetic."""
        scaled_threshold = round(self.threshold * 10**6)
        scale = 10**6
        return (overlap > 0) & (
            scale * overlap >= scaled_threshold * (size + other_size - overlap)
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two full shingle sets meet the Jaccard threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return self.is_link(overlap, len(left), len(right))

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> list[bytes | None]:
        """Return each set's paths concatenated across all trees, or None for an empty set."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = group_offsets(sizes)[:-1][sizes > 0]
        hashes = mix(np.concatenate(shingle_sets)).astype(np.uint32)
        multipliers = mix(np.arange(self.trees * self.depth)).astype(np.uint32) | 1
        minhashes = np.array(
            [np.minimum.reduceat(hashes * mult, starts) for mult in multipliers]
        )

        paths = np.empty((len(starts), self.trees, 1 + self.depth), np.uint16)
        paths[:, :, 0] = np.arange(self.trees)
        paths[:, :, 1:] = mix(minhashes.T).reshape(len(starts), self.trees, self.depth)
        path_iter = iter(paths)
        return [next(path_iter).tobytes() if size else None for size in sizes]

    def paths(self, encoded: Sequence[bytes]) -> np.ndarray:
        """Decode paths or signatures into an array indexed by row, tree and level."""
        return np.frombuffer(b"".join(encoded), np.uint16).reshape(
            len(encoded), -1, 1 + self.depth
        )

    def neighbours(
        self, prefix_lens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield candidate pairs as (row indices, offset to the paired row, common prefix lengths).

        `prefix_lens` is the result of `common_prefix_lengths` on the sorted paths. Each row is
        paired with its adjacent rows and with all other rows in its shallowest region that does
        not exceed `region_size`.
        """
        padded = np.pad(prefix_lens, self.region_size, constant_values=-1)
        overfull_depths = sliding_window_view(padded, self.region_size).min(axis=1)
        max_overfull_depth = sliding_window_view(
            overfull_depths, self.region_size + 1
        ).max(axis=1)
        region_depth = np.maximum(max_overfull_depth + 1, self.min_depth)

        depths = prefix_lens
        for offset in range(1, self.region_size):
            required_depth = (
                self.min_depth if offset == 1 else region_depth[: len(depths)]
            )
            rows = np.flatnonzero(depths >= required_depth)
            yield rows, offset, depths[rows]
            depths = np.minimum(depths[:-1], prefix_lens[offset:])

    def crowded(self, prefix_lens: np.ndarray) -> np.ndarray:
        """Return the rows of `min_depth` regions that `neighbours` may not pair exhaustively.

        These regions exceed `region_size`, or touch a batch boundary and may continue past it.
        """
        region_ids = group_offsets(prefix_lens < self.min_depth)
        is_overfull = np.bincount(region_ids)[region_ids] > self.region_size
        return np.flatnonzero(
            is_overfull | (region_ids == 0) | (region_ids == region_ids[-1])
        )


def common_prefix_lengths(paths: np.ndarray) -> np.ndarray:
    """Return the number of leading labels each path shares with the next, or -1 across trees."""
    return np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
