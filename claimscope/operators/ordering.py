"""Row numbers, running totals and lag values, without shuffling a whole group into one task."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from claimscope.functions.columns import ColumnOrName, quoted
from claimscope.operators.joins import GROUP_ROWS, group_stats, join_group_stats
from claimscope.session import shuffle_partitions
from claimscope.sources.scratch import local_table, materialize

SLICE = "_slice"

# `monotonically_increasing_id` starts each partition's ids at a multiple of this value.
IDS_PER_PARTITION = 2**33

# Number of 64-bit words in the bitmap that tracks which ids in a range are present.
WORDS_PER_RANGE = 16


def add_ordered_window_columns(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
    *,
    number: str = "row_no",
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ordered window columns for groups of any size, up to the whole table.

    Adds `number`, the 1-based row number within the group; a running sum of a non-null column for
    each `totals` entry; and a one-row lag for each `previous` entry. Both map output names to
    source columns. `order_by` must be unique within a group.

    Rows are range partitioned into sorted slices of similar size, so a large group spans many
    tasks. Each slice is computed independently, then the group that continues from the previous
    slice is adjusted with its carried-over offsets and lag values.
    """
    totals, previous = dict(totals or {}), dict(previous or {})
    partitioned_df = df.repartitionByRange(*partition_by, *order_by)
    if partition_by or totals or previous:
        window = Window.partitionBy(SLICE, *partition_by).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_df = (
            partitioned_df.withColumn(SLICE, spark_partition_id())
            .repartitionById(shuffle_partitions(df.sparkSession), SLICE)
            .withColumns(
                {number: count("*").over(running_window)}
                | {
                    name: F.sum(source).over(running_window)
                    for name, source in totals.items()
                }
                | {name: lag(source).over(window) for name, source in previous.items()}
            )
        )
    else:
        # Global row numbering needs no window, which avoids an extra shuffle.
        local_row_number = monotonically_increasing_id() % IDS_PER_PARTITION + 1
        sorted_df = partitioned_df.sortWithinPartitions(*order_by)
        partial_df = sorted_df.withColumns(
            {SLICE: spark_partition_id(), number: local_row_number}
        )
    partial_df = materialize(partial_df, "sorted-slices")

    cumulative_cols = [number, *totals]
    offsets_df = _compute_slice_offsets(
        partial_df, partition_by, cumulative_cols, previous
    )
    join_conditions = [
        expr(f"{key} <=> _carried_{key}") for key in (SLICE, *partition_by)
    ]
    adjusted_df = partial_df.join(
        broadcast(offsets_df), join_conditions, "left"
    ).withColumns(
        {
            name: expr(f"{name} + coalesce(_carried_{name}, 0)")
            for name in cumulative_cols
        }
        | {
            name: expr(f"if({number} = 1, _carried_{name}, {name})")
            for name in previous
        }
    )
    return adjusted_df.select(*map(quoted, df.columns), *cumulative_cols, *previous)


def _compute_slice_offsets(
    partial_df: DataFrame,
    keys: Sequence[str],
    cumulative_cols: Sequence[str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Return, per slice, the previous slice's last group with its running totals and lag values."""
    last_values = [col(source).alias(name) for name, source in previous.items()]
    last_row = F.max(struct(*keys, *cumulative_cols, *last_values)).alias("last")
    boundaries_df = partial_df.groupBy(SLICE).agg(last_row).select(SLICE, "last.*")

    offsets: list[dict] = []
    for boundary, next_boundary in pairwise(
        boundaries_df.toArrow().sort_by(SLICE).to_pylist()
    ):
        offset = boundary | {SLICE: next_boundary[SLICE]}
        if offsets and all(offsets[-1][key] == boundary[key] for key in keys):
            offset |= {
                name: boundary[name] + offsets[-1][name] for name in cumulative_cols
            }
        offsets.append(offset)
    offsets_df = local_table(
        partial_df.sparkSession,
        [tuple(row.values()) for row in offsets],
        boundaries_df.schema,
    )
    return offsets_df.toDF(*(f"_carried_{name}" for name in offsets_df.columns))


def add_row_number_by_id(
    df: DataFrame, id_col: str, number: str = "row_no"
) -> DataFrame:
    """Add a 1-based row number, ordered by `id_col`, to a materialized DataFrame.

    Ids must be unique, non-negative and mostly contiguous. Instead of sorting the rows, this looks
    up each row's rank in a bitmap of about one bit per id.
    """
    row_id = quoted(id_col)
    word_indices = range(WORDS_PER_RANGE)
    word = f"({row_id} DIV 64 % {WORDS_PER_RANGE})"
    bit = f"int({row_id} % 64)"
    with_range_df = df.withColumn(
        "_range", expr(f"{row_id} DIV {64 * WORDS_PER_RANGE}")
    )
    bitmap_words = (
        expr(f"bit_or(if({word} = {i}, shiftleft(1L, {bit}), 0L))")
        for i in word_indices
    )
    bitmaps_df = group_stats(
        with_range_df, ["_range"], array(*bitmap_words).alias("_used")
    )
    bitmaps_df = add_ordered_window_columns(
        bitmaps_df, ["_range"], totals={"_last": GROUP_ROWS}
    ).drop("row_no")

    current_word_popcount = f"bit_count(shiftrightunsigned(_used[int({word})], {bit}))"
    later_words_popcount = " + ".join(
        f"if({word} < {i}, bit_count(_used[{i}]), 0)" for i in word_indices
    )
    row_number = expr(
        f"_last + 1 - ({current_word_popcount} + {later_words_popcount})"
    ).alias(number)
    return join_group_stats(with_range_df, bitmaps_df, ["_range"]).select(
        *map(quoted, df.columns), row_number
    )


def top_rows(
    df: DataFrame, n: int, order_by: Sequence[ColumnOrName], rank: str = "rank_no"
) -> DataFrame:
    """Return the top `n` rows, ranked from 1. Only those rows reach the single-partition window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank), "*")


def preview(df: DataFrame, n: int, order_by: str, last: bool = False) -> DataFrame:
    """Return the first or last `n` rows, ordered by a unique column."""
    return df.orderBy(desc(order_by) if last else asc(order_by)).limit(n)
