"""A size-bounded Bloom filter for dropping non-matching rows before a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from claimscope.llm.arrays import mix
from claimscope.llm.batches import map_partitions

MAX_BLOOM_FILTER_BYTES = 32 << 20
BYTES_PER_KEY = 4

# Each key sets four bits in one 64-bit word, indexed by the 6-bit hash fields at these offsets.
_HASH_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter with no false negatives, and few false positives unless saturated."""

    words: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, key_col: str, max_bytes: int = MAX_BLOOM_FILTER_BYTES
    ) -> "Sieve":
        """Build a filter from a non-null long column. Only non-zero words are collected."""
        n_words = max(1, min(df.count() * BYTES_PER_KEY, max_bytes) // 8)

        def compute_masks(batches):
            return (
                _compute_bloom_masks(batch[key_col].to_numpy(), n_words)
                for batch in batches
            )

        masks_df = map_partitions(
            df.select(key_col), compute_masks, "word int, bits long"
        )
        merged_masks = (
            masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the 64-bit `keys` that the filter might contain."""
        word_indices, masks = _compute_bloom_masks(keys, len(self.words))
        return self.words.take(word_indices) & masks == masks


def _compute_bloom_masks(
    keys: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(keys)
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in _HASH_BIT_SHIFTS]
    )
    return (hashes.astype(np.uint32) % n_words).astype(np.int32), masks.view(np.int64)
