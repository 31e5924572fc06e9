"""Pack tokenised documents into training sequences with best-fit decreasing (Ding et al., 2024).

Unlike concatenate-and-chunk packing, this only splits documents that exceed the sequence length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimscope.llm.arrays import (
    group_sums,
    group_offsets,
    group_indices,
    concat_ranges,
    slice_by_weight,
)
from claimscope.llm.batches import (
    document_id,
    to_list_array,
    map_partitions,
    rebatch,
    text_bytes,
)
from claimscope.llm.tokenization import Vocabulary
from claimscope.sources.files import write_json
from claimscope.sources.scratch import write_and_reload

SEQUENCE_LENGTH = 2048
# Bytes of text per packing pool. With thousands of documents, padding stays well under 1%.
POOL_BYTES = 16 << 20

_SEQUENCE_SCHEMA = (
    "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)
_TOKENS_PER_BATCH = 1 << 19


class CapacityTree:
    """Segment tree that indexes open bins by remaining capacity for best-fit lookups.

    Leaf `i` tracks the bins with `i` free slots. Each node stores the maximum in its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        """Insert a bin, keyed by its remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._update(remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` as (id, remaining capacity), or None if no bin fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most[2 * node] >= size else 2 * node + 1
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin id. Sizes must be in [1, capacity]; ties keep input order."""
    tree = CapacityTree(capacity)
    bin_ids = np.empty(len(sizes), np.int64)
    n_bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        bin_id, remaining = tree.take(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        tree.add(bin_id, remaining - size)
        bin_ids[item] = bin_id
    return bin_ids


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    *,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise each text, append the EOS token, and return one row per packed sequence.

    - `input_ids`: `sequence_length` ids of `vocabulary.dtype`, padded with EOS after `n_tokens`
    - `position_ids`: same length, of `position_dtype`; reset to 0 per segment, and 0 for padding
    - `cu_seqlens`: the start offset of each segment, followed by `n_tokens`
    - `doc_ids`, `doc_offsets`: each segment's document id and token offset within that document

    Long documents are split into full sequences plus a remainder, so nothing is truncated. Null or
    empty text yields only the EOS token. Rows with null or duplicate ids are packed too, and other
    columns are ignored. Each partition is packed independently, one pool at a time, to avoid a
    shuffle, so which documents share a sequence depends on input order.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")

    def pack_partition(batches):
        encode = None
        for doc_ids, texts in rebatch(batches, pool_bytes):
            encode = encode or vocabulary.encoder()
            tokens, lengths = encode(texts)
            tokens = np.insert(tokens, group_offsets(lengths)[1:], vocabulary.end_id)
            ids = pa.array(doc_ids, pa.int64())
            yield from _pack_pool(
                ids, tokens, lengths + 1, sequence_length, vocabulary.end_id
            )

    input_df = docs.select(document_id(), text_bytes())
    return map_partitions(input_df, pack_partition, _SEQUENCE_SCHEMA)


def write_packed(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write the output of `pack_documents` as Parquet to a new `path` and read it back.

    A `_layout.json` sidecar file tells data loaders how to decode the binary columns.
    """
    packed_df = write_and_reload(
        pack_documents(docs, vocabulary, sequence_length), path
    )
    layout = {
        "sequence_length": sequence_length,
        "end_id": vocabulary.end_id,
        "input_ids": vocabulary.dtype.str,
        "position_ids": position_dtype(sequence_length).str,
    }
    write_json(docs.sparkSession, f"{path}/_layout.json", layout)
    return packed_df


def as_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str, layout: dict
) -> np.ndarray:
    """Decode `input_ids` or `position_ids` for a data loader, with one row per sequence."""
    values = np.frombuffer(b"".join(sequences[column].to_pylist()), layout[column])
    return values.reshape(-1, layout["sequence_length"])


def position_dtype(sequence_length: int) -> np.dtype:
    """Return the little-endian dtype used to store position ids."""
    return np.dtype("<u2" if sequence_length <= 1 << 16 else "<u4")


def _pack_pool(
    doc_ids: pa.Array,
    tokens: np.ndarray,
    lengths: np.ndarray,
    capacity: int,
    pad_id: int,
) -> Iterator[tuple]:
    n_segments = -(-lengths // capacity)
    doc_indices = group_indices(n_segments)
    doc_offsets = capacity * concat_ranges(0, n_segments)
    sizes = np.minimum(lengths[doc_indices] - doc_offsets, capacity)
    starts = group_offsets(lengths)[doc_indices] + doc_offsets

    bin_ids = best_fit_decreasing(sizes, capacity)
    order = np.argsort(bin_ids, kind="stable")
    bin_counts = np.bincount(bin_ids)
    bin_bounds = group_offsets(bin_counts)
    for batch in slice_by_weight(np.full(len(bin_counts), capacity), _TOKENS_PER_BATCH):
        segments = order[bin_bounds[batch.start] : bin_bounds[batch.stop]]
        counts = bin_counts[batch]
        offsets = group_offsets(counts)
        cu_tokens = group_offsets(sizes[segments])
        n_tokens = group_sums(sizes[segments], offsets)
        token_mask = np.arange(capacity) < n_tokens[:, None]
        input_ids = np.full(token_mask.shape, pad_id, tokens.dtype)
        input_ids[token_mask] = tokens[concat_ranges(starts[segments], sizes[segments])]
        position_ids = np.zeros(token_mask.shape, position_dtype(capacity))
        position_ids[token_mask] = concat_ranges(0, sizes[segments])
        cu_seqlens = cu_tokens[concat_ranges(offsets[:-1], counts + 1)] - cu_tokens[
            offsets[:-1]
        ].repeat(counts + 1)
        yield (
            n_tokens,
            [row.tobytes() for row in input_ids],
            [row.tobytes() for row in position_ids],
            to_list_array(cu_seqlens, counts + 1),
            to_list_array(doc_ids.take(doc_indices[segments]), counts),
            to_list_array(doc_offsets[segments], counts),
        )
