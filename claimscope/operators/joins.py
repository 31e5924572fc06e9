"""Joins of a large DataFrame to a table with few rows per key, handling hot and null key skew.

A side is broadcast only if it fits within `spark.sql.autoBroadcastJoinThreshold`. Otherwise the
join shuffles, and each hot key is salted across tasks in proportion to its row count.
One-to-one joins need no skew handling and are left to Spark.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from claimscope.functions.columns import quoted
from claimscope.session import get_conf_bytes, partitions_for, shuffle_partitions
from claimscope.sources.scratch import materialize

# Name of the row count column in a group statistics table.
GROUP_ROWS = "_group_rows"

# A salted slice of a hot key holds about a quarter of an average task's rows.
SLICES_PER_TASK = 4

# Predicate pushdown limits: the maximum number of key ranges, and the gap below which they merge.
KEY_RANGES = 512
MIN_RANGE_GAP = 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the file-based size estimate of `df` is within the broadcast threshold."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table of any size; `how` is left, inner, left_semi or left_anti.

    A table too large to broadcast is first filtered to the join keys in `df` if there are few of
    them, as in a micro-batch. Counting the keys costs an extra scan of the key columns of `df`.
    """
    if fits_broadcast(lookup_df):
        return _equi_join(df, broadcast(lookup_df), on, how)
    if df.isStreaming:
        return _equi_join(df, lookup_df, on, how)
    key_counts_df = materialize(group_stats(df, on), "key-usage")
    if fits_broadcast(key_counts_df):
        lookup_df = materialize(
            lookup_df.join(broadcast(key_counts_df), list(on), "left_semi"), "lookup"
        )
        if fits_broadcast(lookup_df):
            return _equi_join(df, broadcast(lookup_df), on, how)
    return _salted_join(df, lookup_df, on, how, key_counts_df)


def semi_join_on_key(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Semi join on an integer key, using predicate pushdown for data skipping in sorted files.

    The pushed-down filter covers the keys in `filter_df` with at most `KEY_RANGES` ranges.
    """
    keys_df = filter_df.select(key).dropna()
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return df.limit(0)
    bucket_width = max(MIN_RANGE_GAP, (max_key - min_key) // (KEY_RANGES - 1) + 1)
    buckets_df = keys_df.groupBy(expr(f"{quoted(key)} DIV {bucket_width}")).agg(
        F.min(key), F.max(key)
    )
    ranges: list[list[int]] = []
    for _, start, end in sorted(buckets_df.collect()):
        if ranges and start - ranges[-1][1] < MIN_RANGE_GAP:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return df.filter(_build_range_predicate(quoted(key), ranges)).join(
        keys_df, key, "left_semi"
    )


def _build_range_predicate(key: str, ranges: Sequence[Sequence[int]]) -> str:
    """Build a SQL range predicate, nested like a binary search to reduce comparisons per row."""
    bounds_check = f"{key} >= {ranges[0][0]} AND {key} <= {ranges[-1][1]}"
    if len(ranges) == 1:
        return bounds_check
    mid = len(ranges) // 2
    return f"{bounds_check} AND ({_build_range_predicate(key, ranges[:mid])} OR {_build_range_predicate(key, ranges[mid:])})"


def group_stats(df: DataFrame, on: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate by key and add a `GROUP_ROWS` count. Rows with a null key are excluded."""
    non_null_df = df.dropna(subset=list(on))
    return non_null_df.groupBy(*on).agg(*aggregates, count("*").alias(GROUP_ROWS))


def join_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    recount: bool = False,
) -> DataFrame:
    """Join `group_stats` output back to `df`, replacing any columns with the same names.

    Unlike `lookup`, this needs no extra scan to detect hot keys, as `stats_df` has the row counts.
    Those exclude null keys; set `recount` to include such rows when sizing shuffle partitions.
    """
    if not fits_broadcast(stats_df):
        stats_df = materialize(stats_df, "group-stats")
    values_df = stats_df.drop(GROUP_ROWS)
    df = df.drop(*(name for name in values_df.columns if name not in on))
    if fits_broadcast(stats_df):
        return _equi_join(df, broadcast(values_df), on, how)
    return _salted_join(df, values_df, on, how, usage=stats_df, recount=recount)


def attach_group_stat(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add the named group aggregates to each row, filling nulls from `defaults`.

    Works like an unbounded window aggregate without shuffling a whole group into one task.
    """
    stats_df = group_stats(
        df, [key], *(agg.alias(name) for name, agg in aggregates.items())
    )
    joined_df = join_group_stats(df, stats_df, [key], recount=True)
    return joined_df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in (defaults or {}).items()}
    )


def _equi_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames, preserving the column order of `left_df`."""
    joined_df = left_df.join(right_df, list(on), how)
    return joined_df.select(
        *map(quoted, dict.fromkeys(left_df.columns + joined_df.columns))
    )


def _find_hot_keys(
    usage: DataFrame, on: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return keys with more than `rows_per_slice` rows, with their salt count in `_slices`.

    The total slice count bounds the number of hot keys at any scale, so broadcasting is safe.
    """
    hot_keys_df = usage.filter(col(GROUP_ROWS) > rows_per_slice)
    return broadcast(
        hot_keys_df.select(*on, ceil(col(GROUP_ROWS) / rows_per_slice).alias("_slices"))
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    usage: DataFrame,
    recount: bool = False,
) -> DataFrame:
    """Shuffle join with hot and null keys salted, replicating lookup rows only for hot keys."""
    total_rows = usage.agg(F.sum(GROUP_ROWS)).first()[0] or 0
    num_partitions = partitions_for(
        df.sparkSession, df.count() if recount else total_rows
    )
    hot_keys_df = _find_hot_keys(
        usage, on, total_rows // (SLICES_PER_TASK * num_partitions) + 1
    )
    num_salts = coalesce("_slices", lit(1))
    # Hash the row's values, plus its partition id to spread duplicates from different partitions.
    # Neither depends on row order, so the salt is deterministic across task retries.
    hashable_cols = (quoted(name) for name, dtype in df.dtypes if "map<" not in dtype)
    row_hash = xxhash64(spark_partition_id(), *hashable_cols)
    has_null_key = reduce(or_, map(isnull, on))
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    all_salts = explode(sequence(lit(0).cast("long"), num_salts - 1))

    left_df = (
        _equi_join(df, hot_keys_df, on, "left")
        .withColumn("_salt", salt)
        .drop("_slices")
    )
    right_df = (
        _equi_join(lookup_df, hot_keys_df, on, "left")
        .withColumn("_salt", all_salts)
        .drop("_slices")
    )
    if num_partitions > shuffle_partitions(df.sparkSession):
        # With fewer partitions the sorts would spill, writing the rows to disk a second time.
        left_df, right_df = (
            side.repartition(num_partitions, *on, "_salt")
            for side in (left_df, right_df)
        )
    return _equi_join(left_df, right_df, [*on, "_salt"], how).drop("_salt")
