"""Equal-width histograms: one pass for the range, one for the counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from claimscope.functions.numeric import all_finite
from claimscope.operators.reshape import unpivot_columns
from claimscope.sources.scratch import pin


def _bin_counts(
    df: DataFrame, columns: Sequence[str], num_bins: int, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the value ranges (one row per column) and the counts of non-empty bins."""
    if num_bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {num_bins}")
    values_df = unpivot_columns(df, columns, keep=by).filter(all_finite(["value"]))
    # A constant column gets a range of width 1 centered on its value.
    margin = "if(min(value) = max(value), 0.5d, 0d)"
    ranges_df = pin(
        values_df.groupBy("column_name").agg(
            expr(f"min(value) - {margin} AS low"),
            expr(f"max(value) + {margin} AS high"),
        )
    )
    bin_position = f"try_divide((value - low) * {num_bins}, high - low)"
    counts_df = (
        values_df.join(broadcast(ranges_df), "column_name")
        .withColumn("bin_no", expr(f"int(least({bin_position}, {num_bins - 1})) + 1"))
        .groupBy("column_name", *by, "low", "high", "bin_no")
        .agg(count("*").alias("claim_count"))
    )
    return ranges_df, counts_df


def _add_bin_edges(
    counts_df: DataFrame, num_bins: int, keep: Sequence[str]
) -> DataFrame:
    return counts_df.selectExpr(
        *keep,
        "bin_no",
        f"low + (bin_no - 1) * (high - low) / {num_bins} AS lower_edge",
        f"low + bin_no * (high - low) / {num_bins} AS upper_edge",
        "claim_count",
    )


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Count a column's finite values in `num_bins` bins from min to max, including empty bins.

    Bins include their lower edge; the last bin also includes its upper edge. The result is empty
    if there are no finite values.
    """
    ranges_df, counts_df = _bin_counts(df, [column], num_bins, by=())
    all_bins_df = ranges_df.selectExpr(
        "low", "high", f"explode(sequence(1, {num_bins})) AS bin_no"
    )
    joined_df = all_bins_df.join(
        broadcast(counts_df.select("bin_no", "claim_count")), "bin_no", "left"
    )
    return _add_bin_edges(joined_df.fillna(0, ["claim_count"]), num_bins, keep=())


def grouped_histograms(
    df: DataFrame, columns: Sequence[str], by: str, num_bins: int
) -> DataFrame:
    """Return each column's non-empty bins per `by` group, with bin edges shared across groups."""
    _, counts_df = _bin_counts(df, columns, num_bins, by=[by])
    return _add_bin_edges(counts_df, num_bins, keep=["column_name", by])
