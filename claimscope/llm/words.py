"""Vectorized word tokenization and hashing for batches of UTF-8 texts."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from claimscope.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    group_sums,
    mix,
    group_offsets,
    group_indices,
    concat_ranges,
    find_true_runs,
)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a `bytes.translate` table that maps `members` to 1 and all other bytes to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


NON_SPACE = byte_class(byte for byte in range(256) if byte not in b" \t\n\v\f\r")
ALPHANUMERIC = byte_class(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words (maximal runs of `word_bytes`) in a batch of texts, indexed across the batch.

    `data` holds the newline-terminated texts, and `text_bounds` holds their start offsets.
    Text `t` has `counts[t]` words starting at index `bounds[t]`. Word `w` belongs to text
    `owner[w]`, spans `data[starts[w]:ends[w]]` and has the 64-bit hash `hashes[w]`. `lower`
    lowercases A-Z only.
    """

    def __init__(
        self, texts: Sequence[bytes], word_bytes: bytes = NON_SPACE, lower: bool = False
    ):
        data = b"\n".join([*texts, b"\n" * 8])
        self.data = data.lower() if lower else data
        self.text_bounds = group_offsets([len(text) + 1 for text in texts])
        self.starts, self.ends = find_true_runs(self.bytes_in(word_bytes))
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owner = group_indices(self.counts)
        self.hashes = hash_spans(self.data, self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_in(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` that belong to a `byte_class`."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def spelling(self, positions: np.ndarray) -> pa.Array:
        """Return the given words' bytes, for exact comparisons that cannot rely on hashes."""
        lengths = self.ends[positions] - self.starts[positions]
        content = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[positions], lengths)
        ]
        buffers = [None, pa.py_buffer(group_offsets(lengths)), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.large_binary(), len(positions), buffers)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and rolling hash of every `width`-word n-gram in each text."""
        positions = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        rolling_hashes = self.hashes
        for step in range(1, width):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + self.hashes[step:]
        return positions, rolling_hashes[positions]

    def phrase_hashes(self, positions: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Return the same hashes as `ngrams` at the given positions, each with its own width."""
        hashes = np.zeros(len(positions), np.uint64)
        for step in range(widths.max(initial=0)):
            extended_hashes = hashes * GOLDEN_RATIO_64 + self.hashes.take(
                positions + step, mode="clip"
            )
            hashes = np.where(step < widths, extended_hashes, hashes)
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and width of each shingle.

        A text with fewer than `width` words yields one shingle, or none if it has no words.
        """
        widths = np.minimum(self.counts, width)
        shingle_counts = np.where(widths > 0, self.counts - widths + 1, 0)
        return concat_ranges(self.bounds[:-1], shingle_counts), np.repeat(
            widths, shingle_counts
        )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each `data[start:end]`. Needs 8 padding bytes after the last span."""
    chunks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        chunks[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += group_sums(
        mix(tail_chunks ^ mix(offsets)), group_offsets(n_tail_chunks), np.uint64
    )
    return mix(hashes)
