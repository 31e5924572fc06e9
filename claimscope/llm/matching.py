"""Match criteria for benchmark passages and exact verification of candidate matches."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from claimscope.llm.arrays import concat_ranges
from claimscope.llm.words import ALPHANUMERIC, Words

CANDIDATES_PER_BATCH = 20_000


@dataclass(frozen=True)
class MatchConfig:
    """Window size, shingle size and containment threshold for matching benchmark items.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. A
    document matches if it contains at least a `containment` fraction of the window's
    `shingle`-word shingles at the same relative positions; 1 requires an exact match. Words are
    runs of letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    window: int = 10
    shingle: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if not (1 <= self.shingle <= self.window and 0 < self.containment <= 1):
            raise ValueError("need 1 <= shingle <= window and 0 < containment <= 1")

    @staticmethod
    def words(texts: Sequence[bytes]) -> Words:
        """Tokenize benchmark items or documents into words."""
        return Words(texts, ALPHANUMERIC, lower=True)

    def widths(self, lengths: np.ndarray) -> np.ndarray:
        """Return the shingle width in words for each window length."""
        return np.minimum(lengths, self.shingle)

    def set_sizes(self, lengths: np.ndarray) -> np.ndarray:
        """Return the number of shingles for each window length."""
        return lengths - self.widths(lengths) + 1

    def prefix_sizes(self, lengths: np.ndarray) -> np.ndarray:
        """Return prefix filter sizes: enough shingles that every match contains at least one."""
        return self.set_sizes(lengths) - self._required(lengths) + 1

    def occurs(
        self,
        items: Words,
        item_starts: np.ndarray,
        docs: Words,
        doc_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return whether each window of `items` matches `docs` at its word offset in `doc_starts`.

        Words are compared byte for byte.
        """
        offsets = np.arange(self.window)
        item_words = items.spelling(concat_ranges(item_starts, lengths))
        matches = np.zeros((len(lengths), self.window), bool)
        matches[offsets < lengths[:, None]] = pc.equal(
            item_words, docs.spelling(concat_ranges(doc_starts, lengths))
        )
        last_mismatch = np.maximum.accumulate(np.where(matches, -1, offsets), axis=1)
        overlaps = (offsets - last_mismatch >= self.widths(lengths)[:, None]).sum(
            axis=1
        )
        return overlaps >= self._required(lengths)

    def _required(self, lengths: np.ndarray) -> np.ndarray:
        return np.ceil(self.containment * self.set_sizes(lengths) - 1e-9).astype(
            np.int64
        )
