"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Each word has a fixed sparse index vector with a few +1 and -1 entries determined by its hash. Its
context vector is the sum of its neighbours' index vectors across the corpus. Words are hashed into
a fixed number of buckets, so the table size is independent of the corpus. Most words are too rare
to dominate their bucket, so each also updates and uses a vector for its word shape.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.arrays import hash_rows, group_sums
from claimscope.llm.batches import map_partitions, rebatch, text_bytes
from claimscope.llm.words import Words

DIMENSIONS = 32
NUM_NONZEROS = 2
NUM_WORD_VECTORS = 1 << 16
NUM_SHAPE_VECTORS = 1 << 12

# Word shape classes: lowercase and non-ASCII bytes map to "a", uppercase to "A", digits to "0".
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint32)
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[128:] = ord("a")
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class WordVectors:
    """L2-normalised context vectors, stored as the columns of `table`. Unused vectors are zero."""

    table: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "WordVectors":
        """Accumulate and normalise context vectors over the whole corpus."""
        n_vectors = NUM_WORD_VECTORS + NUM_SHAPE_VECTORS
        dim_cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]

        def aggregate_partition(batches):
            sums = np.zeros((n_vectors, DIMENSIONS), np.int64)
            for (texts,) in rebatch(batches):
                _add_contexts(sums.reshape(-1), Words(texts))
            nonzero_ids = np.flatnonzero(sums.any(axis=1))
            yield nonzero_ids, *sums[nonzero_ids].T

        schema = ", ".join(f"{name} long" for name in ["vector", *dim_cols])
        partial_df = map_partitions(
            docs.select(text_bytes()), aggregate_partition, schema
        )
        sums = (
            partial_df.groupBy("vector")
            .agg(*(F.sum(name).alias(name) for name in dim_cols))
            .toArrow()
        )
        table = np.zeros((DIMENSIONS, n_vectors), np.float32)
        table[:, sums["vector"].to_numpy()] = [
            sums[name].to_numpy() for name in dim_cols
        ]
        return cls(table / np.maximum(np.linalg.norm(table, axis=0), 1))

    @property
    def pooled_width(self) -> int:
        """The number of features returned by `pool`."""
        return 2 * len(self.table) + 4

    def pool(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return one feature vector per text, all zeros if the text has no words.

        Features start with the mean word and shape vectors. Mean pooling hides repetition, so four
        more are appended: the mean cosine similarity of adjacent words, the duplicate rates of
        hashed unigrams and bigrams, and log1p of the word count.
        """
        words = Words(texts)
        word_ids, shape_ids = _vector_indices(words)
        has_previous = np.diff(words.owner, prepend=-1) == 0

        def mean_pool(values: np.ndarray) -> np.ndarray:
            return group_sums(values, words.bounds, np.float32) / np.maximum(
                words.counts, 1
            )

        def duplicate_rate(*columns: np.ndarray) -> np.ndarray:
            return mean_pool(pd.Index(hash_rows([words.owner, *columns])).duplicated())

        means = []
        cosines = np.zeros(len(words), np.float32)
        for dimension in self.table:
            values = dimension.take(word_ids)
            cosines[1:] += values[1:] * values[:-1]
            means += [mean_pool(values), mean_pool(dimension.take(shape_ids))]
        prev_ids = np.where(has_previous, np.roll(word_ids, 1), -1)
        repetition = [
            mean_pool(cosines * has_previous),
            duplicate_rate(word_ids),
            duplicate_rate(word_ids, prev_ids),
        ]
        return np.column_stack([*means, *repetition, np.log1p(words.counts)]).astype(
            np.float32
        )


def _vector_indices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word and shape vector indices. Shapes use the first byte and the last two bytes."""
    data = np.frombuffer(words.data, np.uint8)
    positions = words.starts, np.maximum(words.ends - 2, words.starts), words.ends - 1
    first, second_last, last = (_SHAPE_OF_BYTE[data[pos]] for pos in positions)
    shape_ids = (
        hash_rows([first << 16 | second_last << 8 | last]) % NUM_SHAPE_VECTORS
        + NUM_WORD_VECTORS
    )
    return (words.hashes % NUM_WORD_VECTORS).astype(np.int64), shape_ids.astype(
        np.int64
    )


def _add_contexts(sums: np.ndarray, words: Words) -> None:
    """Add each word's index vector to the context vectors of its left and right neighbours."""
    left = np.flatnonzero(words.owner[1:] == words.owner[:-1])
    row_offsets = [DIMENSIONS * indices for indices in _vector_indices(words)]
    for i in range(NUM_NONZEROS):
        hash_bits = (words.hashes >> (52 - 12 * i) & 0xFFF).astype(np.int64)
        dimension = (hash_bits >> 1) % DIMENSIONS
        sign = 2 * (hash_bits & 1) - 1
        for source, target in ((left, left + 1), (left + 1, left)):
            for offsets in row_offsets:
                np.add.at(sums, offsets[target] + dimension[source], sign[source])
