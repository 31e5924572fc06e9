"""Aggregations and lookups for key sets too large to store as one Spark row per key.

A corpus has about as many n-grams as words, and shuffling a row costs far more than the few bytes
an n-gram needs. Keys are therefore stored in blocks: single Spark rows of compressed NumPy columns.
Each block pre-aggregates by key and sends one message to each shard, where a shard owns one hash
range. This map-side combine means even a hot key reaches its shard only once per block.

Messages shrink as the corpus grows. Small ones are encoded as plain rows, so the worst case costs
the same as an ordinary shuffle with one row per key. Scaling the block size with the square root
of the corpus size avoids that case.
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from claimscope.llm.arrays import (
    CACHE_CHUNK_ROWS,
    hash_rows,
    mix,
    group_offsets,
    run_offsets,
    sort_hashes,
)
from claimscope.llm.batches import map_groups, map_partitions, rebatch
from claimscope.session import shuffle_partitions
from claimscope.sources.scratch import materialize

# Default bytes of text per block; can be overridden per operator.
BLOCK_BYTES = 8 << 20

# The hash space is split into equal key partitions. Keys with the same first value share a
# partition and are spread across its shards, so prefixes can be processed one partition at a time.
_PARTITION_BITS = 2
NUM_KEY_PARTITIONS = 1 << _PARTITION_BITS

# `tally` holds per-block counts that can be summed without decoding the payload.
BLOCK_SCHEMA = "address long, payload binary, tally array<long>"
_MESSAGE_SCHEMA = "address long, sender long, payload binary"
# Sentinel sender for messages that need no response; no block has this address.
_NO_SENDER = -1

Columns = list[np.ndarray]
# Maps a block's address and columns to the key columns and value columns of its rows.
KeyedRows = Callable[..., tuple[Columns, Columns]]

# Header of each packed column: NumPy type code, sparse flag, bytes stored per value, value count,
# compressed size in bytes.
_HEADER_FORMAT = "<c?BII"

# Messages with fewer rows are not worth compressing. They use a plain encoding: the marker, the
# column type codes, the marker again, and the raw rows.
_SMALL_PAYLOAD_ROWS = 64
_PLAIN_ENCODING_MARKER = b"|"


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress columns one byte plane at a time, so small values are stored compactly.

    Columns that are mostly zeros are stored as the nonzero values plus a bitmap of their positions.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    encoded_parts = []
    for column in map(np.ascontiguousarray, columns):
        values, buffers = column.view(f"<u{column.itemsize}"), []
        if is_sparse := 2 * np.count_nonzero(values) < len(values):
            is_nonzero = values != 0
            values, buffers = values.compress(is_nonzero), [np.packbits(is_nonzero)]
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        buffers += [
            (values >> 8 * byte_index).astype(np.uint8)
            for byte_index in range(byte_width)
        ]

        stream = compressor.compressobj(sum(map(len, buffers)))
        flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
        body = b"".join(
            stream.compress(buffer) + stream.flush(flush_mode) for buffer in buffers
        )
        body += stream.flush()
        type_code = column.dtype.char.encode()
        encoded_parts += [
            struct.pack(
                _HEADER_FORMAT, type_code, is_sparse, byte_width, len(column), len(body)
            ),
            body,
        ]
    return b"".join(encoded_parts)


def unpack(payload: bytes) -> Columns:
    """Decode a payload produced by `pack` into its original columns."""
    decompressor = zstandard.ZstdDecompressor()
    columns = []
    end = 0
    while end < len(payload):
        type_code, is_sparse, byte_width, length, body_size = struct.unpack_from(
            _HEADER_FORMAT, payload, end
        )
        end += struct.calcsize(_HEADER_FORMAT) + body_size
        content = np.frombuffer(
            decompressor.decompress(payload[end - body_size : end]), np.uint8
        )
        column = values = np.zeros(length, type_code.decode())
        if is_sparse:
            nonzero_indices = np.flatnonzero(
                np.unpackbits(content, count=length).view(bool)
            )
            content = content[(length + 7) // 8 :]
            values = np.zeros(len(nonzero_indices), column.dtype)
        for byte_index, plane in enumerate(content.reshape(byte_width, len(values))):
            values.view(np.uint8)[byte_index :: column.itemsize] = plane
        if is_sparse:
            column[nonzero_indices] = values
        columns.append(column)
    return columns


def make_blocks(
    df: DataFrame, build_block: Callable[..., tuple[Columns, int]], block_bytes: int
) -> DataFrame:
    """Pack rows with a `text` column into blocks; `build_block` returns columns and a key count.

    Block assignment depends on row order, so materialize the blocks before using them.
    """

    def encode_blocks(batches):
        for block_index, columns in enumerate(rebatch(batches, block_bytes)):
            block_columns, key_count = build_block(*columns)
            yield [TaskContext.get().partitionId() << 20 | block_index], [
                pack(block_columns)
            ], [[key_count]]

    return map_partitions(df, encode_blocks, BLOCK_SCHEMA)


def compute_shard_count(blocks: DataFrame) -> int:
    """Choose a shard count that keeps keys per shard within the largest `make_blocks` block."""
    key_count = col("tally")[0]
    required_shards = blocks.agg(
        ceil(try_divide(F.sum(key_count), F.max(key_count)))
    ).first()[0]
    return max(required_shards or 0, shuffle_partitions(blocks.sparkSession))


def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Columns]]:
    """Yield the address and decoded columns of each block in a partition."""
    for batch in batches:
        for address, payload in zip(batch["address"], batch["payload"]):
            yield address.as_py(), unpack(payload.as_py())


def get_key_partition(first_column: np.ndarray) -> np.ndarray:
    """Return the key partition of each key, determined by its first value."""
    return mix(first_column) >> 64 - _PARTITION_BITS


def filter_key_partition(blocks: DataFrame, part: int, shards: int) -> DataFrame:
    """Select one key partition's blocks. `shards` must be a multiple of `NUM_KEY_PARTITIONS`."""
    shards_per_partition = shards // NUM_KEY_PARTITIONS
    return blocks.where(
        col("address").between(
            part * shards_per_partition, (part + 1) * shards_per_partition - 1
        )
    )


def _partition_prefixed_hashes(columns: Columns) -> np.ndarray:
    """Hash each row, storing its key partition in the highest bits."""
    hashes = hash_rows(columns)
    if len(columns) > 1:
        for start in range(0, len(hashes), CACHE_CHUNK_ROWS):
            chunk = slice(start, start + CACHE_CHUNK_ROWS)
            hashes[chunk] >>= _PARTITION_BITS
            hashes[chunk] |= (
                get_key_partition(columns[0][chunk]) << 64 - _PARTITION_BITS
            )
    return hashes


@cache
def _shard_starts(shards: int) -> np.ndarray:
    return np.array([(shard << 64) // shards for shard in range(shards)], np.uint64)


class KeyIndex:
    """An index of the distinct rows of integer columns, compared by 64-bit hash, in shard order."""

    def __init__(self, columns: Columns, shards: int = 1):
        self._order, hashes = sort_hashes(_partition_prefixed_hashes(columns))
        self._bounds = run_offsets(hashes)
        shard_offsets = np.searchsorted(
            self._bounds, np.searchsorted(hashes, _shard_starts(shards))
        )
        self.shard_sizes = np.diff(shard_offsets, append=len(self._bounds) - 1)

    def pick(self, columns: Columns) -> Columns:
        """Deduplicate by key, keeping the first row for each."""
        row_indices = self._order.take(self._bounds[:-1])
        return [column.take(row_indices) for column in columns]

    def combine(self, columns: Columns, reducers: Sequence[np.ufunc]) -> Columns:
        """Aggregate each column by key with its reducer (sum, minimum or maximum)."""
        return [
            reducer.reduceat(column.take(self._order), self._bounds[:-1])
            for column, reducer in zip(columns, reducers, strict=True)
        ]

    def spread(self, columns: Columns) -> Columns:
        """Map per-key values back to the original rows."""
        inverse_indices = np.zeros(len(self._order), np.int32)
        inverse_indices[self._bounds[1:-1]] = 1
        inverse_indices[self._order] = np.cumsum(inverse_indices, dtype=np.int32)
        return [column.take(inverse_indices) for column in columns]


@dataclass(frozen=True)
class ShardedTable:
    """A table with one block per shard: key columns followed by `n_values` value columns."""

    blocks: DataFrame
    n_values: int


def aggregate(
    blocks: DataFrame,
    extract_rows: KeyedRows,
    reducers: Sequence[np.ufunc],
    shards: int,
    finalize: Callable[[int, Columns, Columns], tuple[Columns, Sequence[int]]],
    response_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Group and reduce the keys and values that `extract_rows` returns for each block.

    `finalize` maps a shard's index, keys and aggregates to the columns and `tally` of its block.
    Responses in `response_dfs` are passed to `extract_rows` as in `map_with_responses`.
    """

    def reduce_shard(shard, buffers):
        keys, values = _split_keys_and_values(buffers[0].columns, len(reducers))
        key_index = KeyIndex(keys)
        columns, counts = finalize(
            shard, key_index.pick(keys), key_index.combine(values, reducers)
        )
        return [shard], [pack(columns)], [list(counts)]

    messages_df = _route_to_shards(blocks, extract_rows, reducers, shards, response_dfs)
    return _deliver([messages_df], reduce_shard, BLOCK_SCHEMA)


def aggregate_over_keys(
    blocks: DataFrame,
    extract_rows: KeyedRows,
    reducers: Sequence[np.ufunc],
    shards: int,
) -> DataFrame:
    """Respond to each block with the aggregates for its keys, like a window partitioned by key."""

    def build_responses(shard, buffers):
        keys, values = _split_keys_and_values(buffers[0].columns, len(reducers))
        key_index = KeyIndex(keys)
        return buffers[0].replies(
            shard, key_index.spread(key_index.combine(values, reducers))
        )

    return _deliver(
        [_route_to_shards(blocks, extract_rows, reducers, shards)],
        build_responses,
        _MESSAGE_SCHEMA,
    )


def aggregate_and_lookup(
    blocks: DataFrame,
    extract_rows: KeyedRows,
    reducers: Sequence[np.ufunc],
    shards: int,
    finalize: Callable[[int, Columns, Columns], tuple[Columns, Sequence[int], Columns]],
    extra_inputs: Sequence[tuple[DataFrame, KeyedRows]] = (),
) -> tuple[DataFrame, DataFrame]:
    """Compute the `aggregate` table and `lookup_keys` responses for the same keys in one shuffle.

    `finalize` returns a shard's columns, its `tally` and the response values for each key. Blocks
    in `extra_inputs` are also aggregated but get no responses. Both results are scratch tables.
    """

    def reduce_shard(shard, buffers):
        keys, values = _split_keys_and_values(buffers[0].columns, len(reducers))
        key_index = KeyIndex(keys)
        aggregates = key_index.combine(values, reducers)
        columns, counts, response_values = finalize(
            shard, key_index.pick(keys), aggregates
        )
        responses = zip(*buffers[0].replies(shard, key_index.spread(response_values)))
        rows = [(shard, None, None, pack(columns), list(counts))]
        rows += [
            (address, sender, payload, None, None)
            for address, sender, payload in responses
            if address != _NO_SENDER
        ]
        return list(zip(*rows))

    messages_df = _route_to_shards(blocks, extract_rows, reducers, shards)
    for extra_input in extra_inputs:
        extra_messages_df = _route_to_shards(*extra_input, reducers, shards).withColumn(
            "sender", lit(_NO_SENDER)
        )
        messages_df = messages_df.union(extra_messages_df)
    schema = f"{_MESSAGE_SCHEMA}, block binary, tally array<long>"
    combined_df = materialize(
        _deliver([messages_df], reduce_shard, schema), "aggregated"
    )
    return (
        combined_df.where("sender IS NULL").select(
            "address", col("block").alias("payload"), "tally"
        ),
        combined_df.where("sender IS NOT NULL").select("address", "sender", "payload"),
    )


def lookup_keys(
    blocks: DataFrame,
    extract_keys: Callable[[Columns], Columns],
    tables: Sequence[ShardedTable],
    shards: int,
    copies: int = 1,
    last_on_request: bool = False,
) -> DataFrame:
    """Left join each block's keys to all `tables`, responding with their values, or 0 if missing.

    `copies` replicates each shard to spread the load when requests would overwhelm the shards.
    With `last_on_request`, a flag column follows the keys, and the last value is 0 for any key
    that is never flagged in its block, which keeps the responses small.
    """
    value_column_counts = [table.n_values for table in tables]

    def build_responses(address, buffers):
        request_columns = buffers[0].columns
        request_hashes = hash_rows(
            request_columns[:-1] if last_on_request else request_columns
        )
        results = []
        for table_buffer, n_values in zip(buffers[1:], value_column_counts):
            if not table_buffer.columns:
                results += [np.zeros(len(request_hashes), np.uint8)] * n_values
                continue
            keys, values = _split_keys_and_values(table_buffer.columns, n_values)
            hashes = pd.Index(hash_rows(keys))
            first_occurrences = (
                slice(None) if hashes.is_unique else ~hashes.duplicated()
            )
            row_indices = hashes[first_occurrences].get_indexer(request_hashes)
            results += [
                np.pad(column[first_occurrences], (0, 1))[row_indices]
                for column in values
            ]
        if last_on_request:
            results[-1] = np.where(request_columns[-1], results[-1], 0)
        return buffers[0].replies(address // copies, results)

    def extract_keys_and_flags(_, columns):
        return (
            _split_keys_and_values(extract_keys(columns), 1)
            if last_on_request
            else (extract_keys(columns), [])
        )

    requests_df = _route_to_shards(
        blocks, extract_keys_and_flags, [np.maximum] if last_on_request else [], shards
    )
    base_address = col("address") * copies
    salted_address = base_address + pmod(xxhash64("sender"), lit(copies))
    replica_addresses = explode(sequence(base_address, base_address + copies - 1))
    input_dfs = [
        requests_df.withColumn("address", salted_address),
        *(table.blocks.withColumn("address", replica_addresses) for table in tables),
    ]
    return _deliver(input_dfs, build_responses, _MESSAGE_SCHEMA)


def map_with_responses(
    blocks: DataFrame,
    response_dfs: Sequence[DataFrame],
    kernel: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Apply `kernel(address, columns, *responses)` to each block and return the resulting rows.

    Each DataFrame in `response_dfs` supplies one response, with a row per distinct key sent.
    Use `KeyIndex.spread` to map it back to the original rows.
    """

    def apply_kernel(address, buffers):
        return kernel(address, *(buffer.columns for buffer in buffers))

    return _deliver([blocks, *response_dfs], apply_kernel, schema)


class _MessageBuffer:
    """One table's messages for one address, decoded and concatenated in sender order."""

    def __init__(self, messages: pa.Table):
        chunks, sizes = [], []
        for header, payloads in groupby(messages["payload"].to_pylist(), _plain_header):
            if header:
                row_dtype, bodies = _parse_row_dtype(header), [
                    payload[len(header) :] for payload in payloads
                ]
                rows = np.frombuffer(b"".join(bodies), row_dtype)
                chunks.append([rows[name] for name in row_dtype.names])
                sizes += [len(body) // row_dtype.itemsize for body in bodies]
            else:
                decoded = list(map(unpack, payloads))
                chunks += decoded
                sizes += [len(columns[0]) for columns in decoded]
        self._senders = messages["sender"].to_numpy()
        self._sizes = np.array(sizes, np.int64)
        self.columns = [np.concatenate(column_chunks) for column_chunks in zip(*chunks)]

    def replies(self, shard: int, values: Columns) -> tuple:
        """Build response messages with one row of `values` for each row received."""
        return _build_messages(shard, self._senders, self._sizes, values)


def _split_keys_and_values(columns: Columns, n_values: int) -> tuple[Columns, Columns]:
    return columns[:-n_values], columns[-n_values:]


def _build_messages(
    sender: int, addresses: np.ndarray, sizes: np.ndarray, columns: Columns
) -> tuple:
    nonempty_indices = np.flatnonzero(sizes)
    spans = pairwise(group_offsets(sizes[nonempty_indices]).tolist())
    if len(columns[0]) >= _SMALL_PAYLOAD_ROWS * len(nonempty_indices):
        payloads = [
            pack([column[start:end] for column in columns]) for start, end in spans
        ]
    else:
        header = (
            _PLAIN_ENCODING_MARKER
            + "".join(column.dtype.char for column in columns).encode()
            + _PLAIN_ENCODING_MARKER
        )
        rows = np.asarray(np.rec.fromarrays(columns, _parse_row_dtype(header)))
        payloads = [header + rows[start:end].tobytes() for start, end in spans]
    return addresses[nonempty_indices], np.full(len(nonempty_indices), sender), payloads


def _plain_header(payload: bytes) -> bytes:
    return (
        payload[: payload.index(_PLAIN_ENCODING_MARKER, 1) + 1]
        if payload.startswith(_PLAIN_ENCODING_MARKER)
        else b""
    )


def _parse_row_dtype(header: bytes) -> np.dtype:
    return np.dtype(
        [("", type_code) for type_code in header.strip(_PLAIN_ENCODING_MARKER).decode()]
    )


def _route_to_shards(
    blocks: DataFrame,
    extract_rows: KeyedRows,
    reducers: Sequence[np.ufunc],
    shards: int,
    response_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    def route_block(address, columns, *responses):
        if len(columns[0]) == 0:
            return [], [], []
        keys, values = extract_rows(address, columns, *responses)
        key_index = KeyIndex(keys, shards)
        aggregated_columns = key_index.pick(keys) + key_index.combine(values, reducers)
        return _build_messages(
            address, np.arange(shards), key_index.shard_sizes, aggregated_columns
        )

    def route_partition(batches):
        return (route_block(*block) for block in decode_blocks(batches))

    if response_dfs:
        return map_with_responses(blocks, response_dfs, route_block, _MESSAGE_SCHEMA)
    return map_partitions(
        blocks.select("address", "payload"), route_partition, _MESSAGE_SCHEMA
    )


def _deliver(tables: Sequence[DataFrame], handle: Callable, schema: str) -> DataFrame:
    """Cogroup blocks or messages by address and call `handle` for each address in the first table."""
    source_ids = range(len(tables))
    tagged_dfs = [
        table.select(
            "address",
            lit(source_id).alias("source"),
            col("sender" if "sender" in table.columns else "address").alias("sender"),
            "payload",
        )
        for source_id, table in zip(source_ids, tables)
    ]

    def process_group(group):
        group = group.sort_by([("source", "ascending"), ("sender", "ascending")])
        offsets = group_offsets(np.bincount(group["source"], minlength=len(source_ids)))
        if offsets[1] == 0:
            return None
        buffers = [
            _MessageBuffer(group[offsets[source_id] : offsets[source_id + 1]])
            for source_id in source_ids
        ]
        return handle(group["address"][0].as_py(), buffers)

    # Compressed size understates the work, so fix the partition count to prevent AQE coalescing.
    num_partitions = shuffle_partitions(tables[0].sparkSession)
    shuffled_df = reduce(DataFrame.union, tagged_dfs).repartition(
        num_partitions, "address"
    )
    return map_groups(shuffled_df, ["address"], process_group, schema)
