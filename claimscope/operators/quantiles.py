"""Exact quantiles for groups of any size, without sorting or collecting their values.

Spark's `percentile` and `median` hold all distinct values of a group in one task. Here each pass
is a plain aggregation instead: it counts values per bucket and keeps the bucket containing the
target rank, which the next pass subdivides. Two passes handle millions of values and three handle
a hundred billion, and no task sees more than `SORTABLE_VALUES` counts for one group.

Every pass scans the input, so `materialize` it first if it is expensive to compute.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lead,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    signum,
)

from claimscope.functions.columns import as_column
from claimscope.operators.joins import lookup
from claimscope.operators.reshape import unpivot_columns, fill_missing_column_rows
from claimscope.sources.scratch import materialize, pin

# The first pass uses this many log-scale buckets per power of two, so it needs no bounds.
BUCKETS_PER_DOUBLING = 16
# Later passes split a bucket into this many equal-width sub-buckets.
SUB_BUCKETS_PER_BUCKET = 16_384
# A bucket with at most this many values is split into its distinct values instead.
SORTABLE_VALUES = 250_000


def values_at_ranks(
    df: DataFrame, value_col: str, by: Sequence[str], ranks: Column
) -> DataFrame:
    """Return the values at the given ascending ranks within each group.

    `ranks` is an array of 0-based ranks; it may reference the `by` columns and `value_count`, the
    group size. The result has the `by` columns, `value_count`, `slot` (the index into `ranks`),
    `value`, and `next_value` (the value at the next rank). Nulls, NaN, rows with a null key and
    out-of-range ranks are skipped.
    """
    values_df = df.select(*by, as_column(value_col).alias("value")).dropna()
    log_bucket = expr(f"rint(log2(abs(double(value))) * {BUCKETS_PER_DOUBLING})")
    buckets_df = (
        _aggregate_buckets(values_df, *by, signum("value"), log_bucket)
        .withColumn("value_count", F.sum("size").over(Window.partitionBy(*by)))
        .select("*", posexplode(ranks).alias("slot", "place"), lit(None).alias("above"))
    )
    targets_df = pin(_find_rank_buckets(buckets_df, by))

    sub_bucket = expr(f"""if(size <= {SORTABLE_VALUES}, double(value - low),
               rint(try_divide(value - low, high - low) * {SUB_BUCKETS_PER_BUCKET}))""")
    while not targets_df.filter("low < high").isEmpty():
        if targets_df.isLocal():
            joined_df = values_df.join(broadcast(targets_df), list(by))
            materialize_fn = pin
        else:
            joined_df = lookup(values_df, targets_df, by, "inner")
            materialize_fn = materialize
        candidates_df = joined_df.filter("value BETWEEN low AND high")
        buckets_df = _aggregate_buckets(
            candidates_df, *by, "value_count", "slot", "place", "above", sub_bucket
        )
        targets_df = materialize_fn(_find_rank_buckets(buckets_df, by))
    return targets_df.selectExpr(
        *by,
        "value_count",
        "slot",
        "low AS value",
        "if(place + 1 < size, low, above) AS next_value",
    )


def _aggregate_buckets(values_df: DataFrame, *bucket_keys: Column | str) -> DataFrame:
    return values_df.groupBy(*bucket_keys).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_rank_buckets(buckets_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the bucket that contains each target rank.

    In the result, `place` is the rank within the bucket and `above` is the next value above it.
    """
    window = Window.partitionBy(*by, "slot").orderBy("low")
    preceding_count = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return buckets_df.select(
        *by,
        "value_count",
        "slot",
        "size",
        "low",
        "high",
        (col("place") - coalesce(preceding_count, lit(0))).alias("place"),
        coalesce(lead("low").over(window), "above").alias("above"),
    ).filter("place >= 0 AND place < size")


def exact_quantiles(
    df: DataFrame, value_col: str, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact quantiles per group, linearly interpolated at rank p * (n - 1).

    The result has the `by` columns, `probability`, `value_count`, `quantile`, and `ceiling`, the
    smallest value at or above the quantile. Ranks use integer arithmetic, so a probability such
    as 0.104 has no floating-point error.
    """
    fractions = [Fraction(str(probability)) for probability in probabilities]
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(
            f"probabilities must lie between 0 and 1, got {list(probabilities)}"
        )

    max_rank = "(CAST(value_count AS decimal(19,0)) - 1)"
    rank_fractions = [(f"{max_rank} * {p.numerator}", p.denominator) for p in fractions]
    ranks = ", ".join(f"{num} div {denom}" for num, denom in rank_fractions)
    weights = ", ".join(
        f"double({num} % {denom}) / {denom}" for num, denom in rank_fractions
    )

    rank_values_df = values_at_ranks(df, value_col, by, expr(f"array({ranks})")).select(
        "*",
        get(lit([float(p) for p in fractions]), "slot").alias("probability"),
        expr(f"array({weights})[slot] AS weight"),
    )
    return rank_values_df.selectExpr(
        *by,
        "probability",
        "value_count",
        """if(weight = 0 OR value = next_value, double(value),
              value * (1 - weight) + next_value * weight) AS quantile""",
        "if(weight = 0, value, next_value) AS ceiling",
    )


def column_quantile(
    df: DataFrame, columns: Sequence[str], probability: float
) -> dict[str, float | None]:
    """Return one exact quantile per column over the whole table, or None for an all-null column."""
    quantiles_df = exact_quantiles(
        unpivot_columns(df, columns), "value", ["column_name"], [probability]
    )
    return dict.fromkeys(columns) | dict(
        quantiles_df.select("column_name", "quantile").collect()
    )


def group_medians(df: DataFrame, value_col: str, key: str, name: str) -> DataFrame:
    """Return the exact median of `value_col` per `key` in a column called `name`."""
    return exact_quantiles(df, value_col, [key], [0.5]).select(
        key, col("quantile").alias(name)
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each column's nulls and NaN with its exact median over the whole table."""
    medians = column_quantile(df, columns, 0.5)
    return df.withColumns(
        {
            name: coalesce(
                nanvl(as_column(name).cast("double"), lit(None)), lit(median)
            )
            for name, median in medians.items()
        }
    )


def capped_quantile(
    df: DataFrame, column: str, probability: float = 0.99, cap: float = 500_000.0
) -> float | None:
    """Return a quantile capped at `cap`, for use as an axis limit that is robust to outliers."""
    quantile = column_quantile(df, [column], probability)[column]
    return None if quantile is None else min(quantile, cap)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each column's percentiles in one pass, with rank error at most n / `accuracy`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = (
        unpivot_columns(df, columns)
        .groupBy("column_name")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", probabilities, accuracy).alias("estimates"),
        )
    )
    return (
        fill_missing_column_rows(estimates_df, columns, zeros=["value_count"])
        .select("*", posexplode(lit(list(percentiles))).alias("slot", "pct"))
        .selectExpr("column_name", "pct", "value_count", "estimates[slot] AS estimate")
    )
