"""NumPy helpers for hashing and for ragged arrays, stored as a flat array plus group sizes."""

from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

CACHE_CHUNK_ROWS = 1 << 13


def mix(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with SplitMix64. Distinct integers never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    hashes ^= hashes >> 30
    hashes *= _HASH_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _HASH_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), CACHE_CHUNK_ROWS):
        chunk = slice(start, start + CACHE_CHUNK_ROWS)
        for column in columns:
            hashes[chunk] = mix(hashes[chunk] ^ column[chunk].astype(np.uint64))
    return hashes


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort 64-bit hashes and return the sort indices and the sorted hashes.

    Sorting values is several times faster than `argsort`, so indices are packed into the low bits.
    A second sort fixes the order in the rare case that hashes differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint32)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        correction = np.argsort(hashes, kind="stable")
        return order.take(correction), hashes.take(correction)
    return order, hashes


def group_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)`."""
    offsets = group_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each group, given offsets from `group_offsets`. Empty groups sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=dtype
    )
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal consecutive rows, in `group_offsets` format."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def slice_by_weight(weights: Sequence[int], max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `max_weight`; an oversized element gets its own."""
    offsets = group_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
