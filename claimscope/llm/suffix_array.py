"""Suffix arrays via SA-IS (Nong, Zhang and Chan, 2009) and longest common prefix (LCP) arrays."""

import numpy as np

from claimscope.llm.arrays import (
    sliding_uint64_view,
    group_sums,
    group_offsets,
    concat_ranges,
    run_offsets,
)

_PENDING = -1
# Below this many slots, a scalar loop is faster than vectorized induction.
_SMALL_SLOT_COUNT = 24
# Target number of 8-byte comparisons per iteration of the LCP computation.
_COMPARISON_BATCH_SIZE = 1 << 15


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a non-negative integer array in lexicographic order.

    A suffix is S-type if it sorts before the next suffix, and L-type otherwise. Once the leftmost
    S-type (LMS) suffixes of each run are sorted, two linear scans induce the order of the rest. The
    same scans sort the LMS substrings. Ties are resolved by recursing on their ranks, which form a
    text at most half as long.
    """
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    sorter = _InducedSorter(text, is_s_type)
    if len(lms_positions) > 1:
        ranks = _rank_lms_substrings(text, lms_positions, sorter.induce(lms_positions))
        all_unique = ranks.max() + 1 == len(ranks)
        lms_positions = lms_positions[
            _invert_permutation(ranks) if all_unique else suffix_array(ranks)
        ]
    return sorter.induce(lms_positions)


def permuted_lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `order`, indexed by byte position.

    If both suffixes follow the same byte, the value is the previous position's minus one. Only the
    irreducible values need comparing, O(n log n) bytes in total (Karkkainen, Manzini and Puglisi,
    2009).
    """
    size = len(text)
    positions = np.arange(size, dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    is_reducible = (
        (text[predecessors - 1] == np.roll(text, 1))
        & (positions > 0)
        & (predecessors > 0)
        & (predecessors < size)
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the S-type suffixes. The empty suffix sorts first."""
    bounds = run_offsets(text)
    symbols = text[bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(bounds))


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return dense ranks of the substrings from each LMS position to the next, inclusive."""
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    sorted_indices = lms_indices[order]
    sorted_indices = sorted_indices[sorted_indices >= 0]
    # The last substring extends to the end of the text, so it is always unique.
    starts = lms_positions[sorted_indices]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[sorted_indices]

    is_equal = lengths[1:] == lengths[:-1]
    pairs = np.flatnonzero(is_equal)
    positions = concat_ranges(starts[pairs], lengths[pairs])
    shifts = np.repeat(starts[pairs + 1] - starts[pairs], lengths[pairs])
    is_equal[pairs] = (
        group_sums(
            text[positions] != text[positions + shifts], group_offsets(lengths[pairs])
        )
        == 0
    )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[sorted_indices] = group_offsets(~is_equal)
    return ranks


class _InducedSorter:
    """Buckets for induced sorting. Each symbol's L-type suffixes precede its S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(text)
        bounds = group_offsets(sizes)
        self.text = text.astype(np.int16 if len(sizes) < 1 << 15 else np.int32)
        self.heads = bounds[:-1]
        self.mirrored_tails = len(text) - bounds[1:]
        s_type_counts = np.bincount(text[is_s_type], minlength=len(sizes))
        sub_bucket_sizes = np.column_stack(
            [sizes - s_type_counts, s_type_counts]
        ).ravel()
        self.slot_is_smaller = np.repeat(
            np.tile([False, True], len(sizes)), sub_bucket_sizes
        )
        # For suffix i, the bucket of suffix i - 1, or -1 if that suffix is of the other type.
        self.larger_before = np.insert(np.where(is_s_type, -1, self.text)[:-1], 0, -1)
        self.smaller_before = np.insert(np.where(is_s_type, self.text, -1)[:-1], 0, -1)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of LMS suffixes."""
        # Suffix 0 induces nothing, so it is a safe placeholder for slots unused by the first scan.
        order = np.where(self.slot_is_smaller, np.int32(0), np.int32(_PENDING))
        _append_to_buckets(
            order[::-1],
            self.mirrored_tails.copy(),
            lms_positions[::-1],
            self.text[lms_positions[::-1]],
        )
        heads = self.heads.copy()
        _append_to_buckets(order, heads, np.array([len(order) - 1]), self.text[-1:])
        _scan(order, heads, self.larger_before)

        reversed_order = np.where(self.slot_is_smaller, np.int32(_PENDING), order)[
            ::-1
        ].copy()
        _scan(reversed_order, self.mirrored_tails.copy(), self.smaller_before)
        return reversed_order[::-1]


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
):
    """Write suffixes to the next free slots of their buckets, preserving their order."""
    by_bucket = buckets.argsort(kind="stable")
    buckets = buckets[by_bucket]
    slots = heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
    order[slots] = suffixes[by_bucket]
    heads[buckets] = slots + 1


def _scan(order: np.ndarray, heads: np.ndarray, preceding_buckets: np.ndarray) -> None:
    """Run one induction scan: for each suffix i, append suffix i - 1 to its bucket.

    All slots before the next pending slot are already filled, so they are processed as one batch.
    """
    slots = memoryview(order)
    next_free = memoryview(heads)
    targets = memoryview(preceding_buckets)
    cursor, lookahead = 0, _SMALL_SLOT_COUNT
    while cursor < len(order):
        batch = order[cursor : cursor + lookahead]
        min_index = batch.argmin()
        if batch[min_index] == _PENDING:
            batch = batch[:min_index]
        if len(batch) < _SMALL_SLOT_COUNT:
            for suffix in slots[cursor : cursor + _SMALL_SLOT_COUNT]:
                if (bucket := targets[suffix]) >= 0:
                    slots[next_free[bucket]] = suffix - 1
                    next_free[bucket] += 1
            cursor += _SMALL_SLOT_COUNT
        else:
            buckets = preceding_buckets.take(batch)
            inducing = (buckets >= 0).nonzero()[0]
            _append_to_buckets(order, heads, batch[inducing] - 1, buckets[inducing])
            cursor += len(batch)
        lookahead = 4 * len(batch) + 1024


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes."""
    chunks = sliding_uint64_view(np.pad(text, (0, 8))).copy()
    limits = len(text) - np.maximum(left, right)
    lengths = limits.copy()
    active = np.arange(len(left))
    bytes_compared = 0
    while len(active):
        offsets = bytes_compared + 8 * np.arange(
            min(_COMPARISON_BATCH_SIZE // len(active), len(text) // 8) + 1
        )
        differences = chunks.take(left[active, None] + offsets, mode="clip")
        differences ^= chunks.take(right[active, None] + offsets, mode="clip")
        first_mismatch = (differences != 0).argmax(axis=1)
        difference = differences[np.arange(len(active)), first_mismatch]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        has_mismatch = difference != 0
        lengths[active[has_mismatch]] = (offsets[first_mismatch] + equal_bytes)[
            has_mismatch
        ]
        bytes_compared = offsets[-1] + 8
        active = active[~has_mismatch & (limits[active] > bytes_compared)]
    return np.minimum(lengths, limits)
