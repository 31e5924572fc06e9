"""Exact substring deduplication with suffix arrays, keeping the first occurrence in the corpus.

A window is a substring of the minimum match length. A suffix array over the whole corpus would not
fit in one task, so the corpus is sharded such that identical windows are co-located:

1. A window's anchor (minimizer) is its substring with the lowest hash, so identical windows have
   identical anchors. A window whose anchor occurs once in the corpus cannot be a duplicate.
2. The other windows are partitioned by `home`, the id of one text chunk containing the anchor.
   The windows of a copied passage mostly share this key, so the passage is shuffled as one row.
3. In a shard's suffix array, identical windows are adjacent and share a long common prefix. All but
   the earliest are duplicates. Hashes are only used for partitioning; matching compares bytes.

A skewed key with more than one shard of data is salted. The first occurrences from each salt bucket
are compared in another pass, whose longer anchors separate windows that only share a common phrase.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    xxhash64,
)

from claimscope.llm.arrays import (
    GOLDEN_RATIO_64,
    interval_mask,
    sliding_uint64_view,
    mix,
    group_offsets,
    group_indices,
    concat_ranges,
    run_offsets,
    slice_by_weight,
    find_true_runs,
)
from claimscope.llm.batches import document_id, map_partitions, rebatch, text_bytes
from claimscope.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    KeyIndex,
    aggregate_over_keys,
    make_blocks,
    compute_shard_count,
    map_with_responses,
)
from claimscope.llm.suffix_array import permuted_lcp_array, suffix_array
from claimscope.operators.joins import lookup
from claimscope.sources.scratch import materialize, workspace

RESULT_SCHEMA = "doc_id long, n_bytes long, removed_spans array<struct<start:long,end:long>>, kept_bytes binary"
SHARD_BYTES = 1 << 19

# Documents are keyed by id sort order (`place`), with a text hash (`version`) as the tiebreaker.
_DOCUMENT_KEY = ["place", "version"]
_PASSAGE_SCHEMA = "place long, version long, start long, text binary, home long"
# A row with null text is a span to remove; any other row is a passage for the next pass.
_MATCH_SCHEMA = "place long, version long, start long, end long, text binary"

_MAX_POSITION = 2**63 - 1
_HASH_CHUNK_BYTES = 1 << 15
_POSITION_MASK = np.uint64(2**24 - 1)


def remove_duplicate_substrings(
    docs_df: DataFrame,
    window: int = 100,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove all bytes covered by a `window`-byte substring that has an earlier occurrence.

    Earlier means in a document with a smaller id, or in the same document at a smaller offset.
    Matches are found in the original input and never span documents. Returns `RESULT_SCHEMA` for
    each row: the maximal removed spans and the remaining bytes, which may end mid-character.

    Null text is treated as empty and null ids sort last. Duplicate rows count as one document and
    each get its result; different texts with one id are ordered by hash. Other columns are ignored.
    """
    if window < 8 or shard_bytes < 8 * window:
        raise ValueError(
            "a window needs at least 8 bytes, and a shard room for 8 windows"
        )
    texts_df = docs_df.select(document_id(), text_bytes()).withColumns(
        {"place": coalesce("doc_id", lit(_MAX_POSITION)), "version": xxhash64("text")}
    )
    passages_df = texts_df.select(*_DOCUMENT_KEY, lit(0).alias("start"), "text")
    duplicate_dfs = []
    for pass_number in count(1):
        anchor_bytes = max(8, window - 2 * window // 3**pass_number)
        matches_df = _find_duplicate_spans(
            passages_df, window, anchor_bytes, shard_bytes, block_bytes
        )
        duplicate_dfs.append(matches_df.filter(isnull("text")))
        passages_df = matches_df.filter(isnotnull("text")).drop("end")
        if passages_df.isEmpty():
            break

    spans_df = reduce(DataFrame.union, duplicate_dfs).groupBy(*_DOCUMENT_KEY)
    spans_df = spans_df.agg(collect_set(array("start", "end")).alias("spans"))
    joined_df = texts_df.join(spans_df.hint("shuffle_hash"), _DOCUMENT_KEY, "left")
    return map_partitions(
        joined_df.select("doc_id", "text", "spans"),
        _remove_spans_from_batches,
        RESULT_SCHEMA,
    )


def _find_duplicate_spans(
    passages_df: DataFrame,
    window: int,
    anchor_bytes: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Run one pass: partition candidate windows by `home` and search each shard for duplicates."""
    # Once anchors span whole windows, a `home` key has no more distinct windows than one chunk,
    # which is at most half a shard. Each further pass therefore shrinks, so the loop terminates.
    windows_per_chunk = shard_bytes // window // 2
    with workspace(passages_df.sparkSession) as persist_result:
        chunks_df = make_blocks(
            passages_df,
            lambda *columns: _split_into_chunks(*columns, window, windows_per_chunk),
            block_bytes,
        )
        chunks_df = materialize(chunks_df, "pieces")
        n_shards = compute_shard_count(chunks_df)
        keyed_df = materialize(
            _partition_passages(chunks_df, window, anchor_bytes, n_shards), "passages"
        )

        n_salts = ceil(F.sum(length("text")) / shard_bytes).alias("parts")
        skewed_keys_df = materialize(
            keyed_df.groupBy("home").agg(n_salts).filter("parts > 1"), "crowded"
        )
        # Salt 0 is reserved for keys that are not skewed.
        salt = coalesce(
            pmod(xxhash64(*_DOCUMENT_KEY, "start"), col("parts")) + 1, lit(0)
        )
        partitioned_df = (
            lookup(keyed_df, skewed_keys_df, ["home"])
            .select("home", salt.alias("part"), *_DOCUMENT_KEY, "start", "text")
            .repartition(n_shards, "home", "part")
            .sortWithinPartitions("home", "part", *_DOCUMENT_KEY, "start")
        )

        def search_shards(batches):
            for shard in _group_into_shards(batches, shard_bytes):
                yield from _search_shard(*zip(*shard), window)

        return persist_result(
            map_partitions(partitioned_df, search_shards, _MATCH_SCHEMA), "findings"
        )


def _split_into_chunks(
    sort_keys, versions, starts, texts, window: int, max_windows: int
) -> tuple[Columns, int]:
    """Build a block of overlapping chunks such that each window falls in exactly one chunk."""
    distinct_rows = dict(zip(zip(sort_keys, versions, starts, texts), count()))
    split_points = [
        (row, offset)
        for row in distinct_rows.values()
        for offset in range(0, len(texts[row]) - window + 1, max_windows)
    ]
    chunks = [
        texts[row][offset : offset + max_windows + window - 1]
        for row, offset in split_points
    ]
    rows, offsets = np.array(split_points, np.int64).reshape(-1, 2).T
    data = np.frombuffer(b"".join(chunks), np.uint8)
    lengths = np.array([len(chunk) for chunk in chunks], np.int64)
    sort_keys, versions, starts = np.array([sort_keys, versions, starts], np.int64)[
        :, rows
    ]
    return [data, lengths, sort_keys, versions, starts + offsets], len(data)


def _partition_passages(
    chunks_df: DataFrame, window: int, anchor_bytes: int, n_shards: int
) -> DataFrame:
    """Return the maximal passages whose windows all have repeated anchors and the same `home`."""

    def emit_anchors(block_address, block):
        hashes, chunk_indices, _, _ = _anchor_runs(*block[:2], window, anchor_bytes)
        return [hashes], [
            np.ones(len(chunk_indices), np.int64),
            (np.int64(block_address) << 22) + chunk_indices,
        ]

    def build_passages(_, block, response):
        data, lengths, sort_keys, versions, starts = block
        if len(data) == 0:
            return None
        hashes, chunk_indices, first_starts, last_starts = _anchor_runs(
            data, lengths, window, anchor_bytes
        )
        occurrences, partition_keys = KeyIndex([hashes], n_shards).spread(response)
        bounds = run_offsets(chunk_indices, partition_keys, occurrences > 1)
        is_repeated = occurrences[bounds[:-1]] > 1
        first_runs = bounds[:-1][is_repeated]
        last_runs = bounds[1:][is_repeated] - 1
        chunk_indices = chunk_indices[first_runs]
        begins = first_starts[first_runs]
        ends = last_starts[last_runs] + window
        texts = [data[begin:end].tobytes() for begin, end in zip(begins, ends)]
        doc_offsets = (
            starts[chunk_indices] + begins - group_offsets(lengths)[chunk_indices]
        )
        return (
            sort_keys[chunk_indices],
            versions[chunk_indices],
            doc_offsets,
            texts,
            partition_keys[first_runs],
        )

    responses = aggregate_over_keys(
        chunks_df, emit_anchors, [np.add, np.minimum], n_shards
    )
    return map_with_responses(chunks_df, [responses], build_passages, _PASSAGE_SCHEMA)


def _anchor_runs(
    data: np.ndarray, lengths: np.ndarray, window: int, anchor_bytes: int
) -> Columns:
    """Return the hash, chunk index, and first and last window start of each same-anchor run."""
    bounds, runs = group_offsets(lengths), []
    for batch_slice in slice_by_weight(lengths, _HASH_CHUNK_BYTES):
        base = bounds[batch_slice.start]
        hashes = mix(sliding_uint64_view(data[base : bounds[batch_slice.stop]]))
        for step in _doubling_steps(8, anchor_bytes):
            hashes = (hashes[:-step] ^ hashes[:-step] >> 29) * GOLDEN_RATIO_64 + hashes[
                step:
            ]
        # Pack the position into the low bits so the minimum also locates the leftmost lowest hash.
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, window - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts = concat_ranges(
            bounds[batch_slice] - base, lengths[batch_slice] - window + 1
        )
        minimizers = minimizers[starts]
        run_bounds = run_offsets(minimizers)
        first_starts = starts[run_bounds[:-1]] + base
        last_starts = starts[run_bounds[1:] - 1] + base
        chunk_indices = np.searchsorted(bounds, first_starts, "right") - 1
        runs.append(
            (
                hashes[minimizers[run_bounds[:-1]] & _POSITION_MASK],
                chunk_indices,
                first_starts,
                last_starts,
            )
        )
    return [np.concatenate(column) for column in zip(*runs)]


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from `width` to `target_width` by doubling."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[tuple]]:
    """Deduplicate sorted passages and pack them into shards without splitting a salt bucket."""
    rows = (row for columns in rebatch(batches) for row in zip(*columns))
    shard, size = [], 0
    for _, bucket_rows in groupby(rows, key=lambda row: row[:2]):
        for row, _ in groupby(bucket_rows):
            shard.append(row[1:])
            size += len(row[-1])
        if 2 * size >= shard_bytes:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _search_shard(
    salts, sort_keys, versions, starts, texts, window: int
) -> Iterator[tuple]:
    """Yield a shard's duplicate spans, then salted keys' first occurrences for the next pass."""
    salts, sort_keys, versions, starts = np.array(
        [salts, sort_keys, versions, starts], np.int64
    )
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    passage_indices = group_indices(lengths)
    doc_offsets = concat_ranges(starts, lengths)
    _, doc_ranks = np.unique(
        np.column_stack([sort_keys, versions]), axis=0, return_inverse=True
    )

    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    group_ids = np.cumsum(permuted_lcp_array(text, order)[order] < window)
    is_window = (doc_offsets + window <= (starts + lengths)[passage_indices])[order]
    order = order[is_window]
    bounds = run_offsets(group_ids[is_window])
    corpus_positions = (doc_ranks[passage_indices] << 32 | doc_offsets)[order]
    is_duplicate = corpus_positions > np.repeat(
        np.minimum.reduceat(corpus_positions, bounds[:-1]), np.diff(bounds)
    )
    first_occurrences = np.minimum.reduceat(
        np.where(is_duplicate, len(text), order), bounds[:-1]
    )

    def build_spans(window_starts: np.ndarray, with_text: bool) -> tuple:
        begins, ends = find_true_runs(
            np.bincount(window_starts, minlength=len(text)) > 0
        )
        sizes = ends - begins + window - 1
        rows = passage_indices[begins]
        content = [
            data[begin : begin + size] if with_text else None
            for begin, size in zip(begins, sizes)
        ]
        return (
            sort_keys[rows],
            versions[rows],
            doc_offsets[begins],
            doc_offsets[begins] + sizes,
            content,
        )

    yield build_spans(order[is_duplicate], with_text=False)
    yield build_spans(
        first_occurrences[salts[passage_indices[first_occurrences]] > 0], with_text=True
    )


def _remove_spans_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for doc_ids, texts, spans in rebatch(batches):
        removed_spans, kept_bytes = zip(*map(_remove_spans_from_text, texts, spans))
        yield doc_ids, [len(text) for text in texts], removed_spans, kept_bytes


def _remove_spans_from_text(
    text: bytes, spans: list[list[int]] | None
) -> tuple[list[tuple], bytes]:
    if not spans:
        return [], text
    is_removed = interval_mask(len(text), *np.array(spans).T)
    return (
        list(zip(*find_true_runs(is_removed))),
        np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
    )
