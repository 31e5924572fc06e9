"""Read CSV files as a *record table*: (line_id, file_name, line_text), one record per row.

Spark's multiline CSV reader processes each file in a single task. This module instead splits files
across tasks by physical line, then reassembles records whose quoted fields span multiple lines.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    rtrim,
    struct,
    when,
)

from claimscope.functions.text import CSV_FIELD_PATTERN, CSV_QUOTED_TEXT_PATTERN
from claimscope.operators.joins import GROUP_ROWS, attach_group_stat, join_group_stats
from claimscope.operators.ordering import add_ordered_window_columns
from claimscope.session import apply_runtime_defaults
from claimscope.sources.scratch import local_table, materialize

SPLIT_KEY = ("file_name", "file_block_start")

# Matches a line that begins and ends inside a quoted field.
QUOTE_CONTINUATION_PATTERN = rf'^{CSV_QUOTED_TEXT_PATTERN}(?:",(?:{CSV_FIELD_PATTERN},)*+"{CSV_QUOTED_TEXT_PATTERN})?\z'
# Matches a complete record followed by a carriage return and more text on the same line.
CR_SEPARATED_RECORDS_PATTERN = (
    rf"^{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\r++[^\r]"
)


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the `path`, `length` and `modified` time of each data file at or under `paths`."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr("path", "length", "modificationTime AS modified")


def read_csv_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    first_line_id: int = 1,
    field: str = CSV_FIELD_PATTERN,
) -> DataFrame:
    """Read the CSV files at or under `paths` as a record table; `file_name` is the full URI.

    A record's ID is its first line number, counted from `first_line_id` across all files in path
    order. IDs and records are independent of file splits, and record length is unlimited. An
    unterminated quote corrupts only its own line. Files with bare carriage return line endings
    raise `ValueError`. `field` is the regex for a valid field.
    """
    raw_lines = apply_runtime_defaults(spark).read.text(
        paths, lineSep="\n", recursiveFileLookup=True
    )
    text = col("value")
    # An edge is a possible record boundary: a line that cannot be entirely inside a quoted field.
    opens_quote = text.rlike(rf'^(?:{field},)*+"{CSV_QUOTED_TEXT_PATTERN}\z')
    closes_quote = text.rlike(rf'^{CSV_QUOTED_TEXT_PATTERN}"(?:,{field})*+\r?\z')
    edge = struct(opens_quote.alias("opens"), closes_quote.alias("closes"))
    lines = raw_lines.select(
        col("_metadata.file_path").alias("file_name"),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("scan_id"),
        text.alias("line_text"),
        when(text.contains('"') & ~text.rlike(QUOTE_CONTINUATION_PATTERN), edge).alias(
            "edge"
        ),
    )
    lines = materialize(
        lines.withColumn("after_opening", _follows_opening_quote()), "lines"
    )
    splits = _describe_splits(lines)
    lines = _add_line_ids(lines, splits, first_line_id)
    records = lines.select("line_id", "file_name", "line_text")
    if any(split.opens for split in splits):
        spans = _find_multiline_spans(lines)
        spans = (
            _resolve_chained_spans(spans)
            if any(split.closes_and_opens for split in splits)
            else spans
        )
        # All other lines are already complete records and need no shuffle.
        maybe_multiline = expr(
            "(edge.opens OR after_opening OR scan_id <= open_until) IS TRUE"
        )
        complete, candidates = (
            lines.filter(cond).select(records.columns)
            for cond in (~maybe_multiline, maybe_multiline)
        )
        records = complete.unionByName(_join_spans(candidates, spans))
    return records.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))


def _follows_opening_quote() -> Column:
    """Flag lines whose nearest preceding edge in the same partition opens a quote."""

    def forward_fill(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        is_open = False
        for opens_quote in batches:
            states = np.append(
                is_open, opens_quote.drop_null().to_numpy(zero_copy_only=False)
            )
            is_edge = opens_quote.is_valid().to_numpy(zero_copy_only=False)
            yield pa.array(states[np.cumsum(is_edge) - is_edge], pa.bool_())
            is_open = states[-1]

    return arrow_udf(forward_fill, "boolean").asNondeterministic()(col("edge.opens"))


def _describe_splits(lines: DataFrame) -> list[Row]:
    """Collect one summary row per file split, in order.

    This is safe to collect because the driver already tracks every split to plan the scan.
    """
    text = col("line_text")
    is_cr_separated = rtrim(text, lit("\r")).contains("\r") & text.rlike(
        CR_SEPARATED_RECORDS_PATTERN
    )
    splits = lines.groupBy(*SPLIT_KEY).agg(
        expr("count(*) AS n_lines"),
        expr("min(scan_id) AS first_scan_id"),
        expr(
            "coalesce(min(nvl2(edge, scan_id, NULL)), max(scan_id)) AS first_edge_or_end"
        ),
        expr("max(nvl2(edge, scan_id, NULL)) AS last_edge"),
        expr("max(if(edge.opens, scan_id, NULL)) AS last_opening"),
        expr("bool_or(edge.opens) AS opens"),
        expr("bool_or(edge.opens AND edge.closes) AS closes_and_opens"),
        F.min(when(is_cr_separated, col("scan_id"))).alias("first_unbroken"),
    )
    splits = sorted(splits.collect(), key=itemgetter(*SPLIT_KEY))
    for split in splits:
        if split.file_block_start == 0 and split.first_unbroken == split.first_scan_id:
            raise ValueError(
                f"the lines of {split.file_name} end in a bare carriage return"
            )
    return splits


def _add_line_ids(lines: DataFrame, splits: list[Row], first_line_id: int) -> DataFrame:
    """Add consecutive line IDs and the quote state carried over from earlier splits.

    `scan_id` only gives a line's position within its split. `open_since` is the ID of the line
    that left a quote open before the split, and `open_until` is the last `scan_id` that the quoted
    field can extend to.
    """
    split_offsets, line_id = [], first_line_id
    for _, file_splits in groupby(splits, itemgetter("file_name")):
        open_since = None
        for split in file_splits:
            offset = line_id - split.first_scan_id
            open_until = None if open_since is None else split.first_edge_or_end
            split_offsets.append(
                (
                    *itemgetter(*SPLIT_KEY)(split),
                    split.n_lines,
                    offset,
                    open_since,
                    open_until,
                )
            )
            line_id += split.n_lines
            if split.last_edge is not None:
                ends_in_quote = split.last_edge == split.last_opening
                open_since = split.last_edge + offset if ends_in_quote else None
    schema = f"""file_name string, file_block_start bigint, {GROUP_ROWS} bigint,
        shift bigint, open_since bigint, open_until bigint"""
    with_offsets = join_group_stats(
        lines,
        local_table(lines.sparkSession, split_offsets, schema),
        SPLIT_KEY,
        "inner",
    )
    return with_offsets.withColumn("line_id", col("scan_id") + col("shift"))


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the line range (`first_id`, `last_id`) of each multiline record.

    A multiline record opens a quote, continues for any number of lines, and closes it. Its first
    and last lines are therefore adjacent after filtering to edges.
    """
    edges = lines.filter("edge IS NOT NULL")
    opening_edge = struct(expr("if(edge.opens, line_id, NULL) AS id"))
    previous_edge = lag(opening_edge).over(
        Window.partitionBy(*SPLIT_KEY).orderBy("line_id")
    )
    first_id = coalesce(previous_edge, struct(col("open_since").alias("id")))["id"]
    spans = edges.withColumn("first_id", first_id).filter(
        "edge.closes AND first_id IS NOT NULL"
    )
    return spans.selectExpr("first_id", "line_id AS last_id")


def _resolve_chained_spans(spans: DataFrame) -> DataFrame:
    """Keep every other span in each chain of overlapping spans, matching a sequential parser.

    A line such as `",x` can both close and open a quote, so one span ends where another starts.
    """
    ordered = add_ordered_window_columns(
        spans, ["last_id"], previous={"end_before": "last_id"}
    ).selectExpr(
        "first_id", "last_id", "int(NOT first_id <=> end_before) AS starts_chain"
    )
    with_chain_id = add_ordered_window_columns(
        ordered, ["last_id"], totals={"chain": "starts_chain"}
    )
    with_chain_start = attach_group_stat(
        with_chain_id, "chain", {"chain_start": F.min("row_no")}
    )
    return with_chain_start.filter("(row_no - chain_start) & 1 = 0")


def _join_spans(lines: DataFrame, spans: DataFrame) -> DataFrame:
    span_lines = spans.selectExpr(
        "first_id", "explode(sequence(first_id, last_id)) AS line_id"
    )
    span_lines = materialize(span_lines, "record-lines")
    sorted_lines = array_sort(collect_list(struct("line_id", "line_text")))
    multiline_records = (
        lines.join(span_lines, "line_id")
        .groupBy(col("first_id"), "file_name")
        .agg(array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        .withColumnRenamed("first_id", "line_id")
    )
    return lines.join(span_lines, "line_id", "left_anti").unionByName(multiline_records)
