"""Data profiling and descriptive statistics, returned as DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nanvl,
    stddev_samp,
    struct,
)

from claimscope.functions.columns import as_column, quoted
from claimscope.functions.dates import utc_day
from claimscope.functions.numeric import all_finite, stable_mean
from claimscope.operators.ordering import top_rows
from claimscope.operators.quantiles import exact_quantiles
from claimscope.operators.reshape import unpivot_columns, fill_missing_column_rows

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
STATISTICS = ("value_count", "mean", "stddev", "minimum", *QUARTILES, "maximum")

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_BITS = 14


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, row count and non-null count."""
    column_profiles = [
        struct(
            lit(position).alias("column_no"),
            lit(name).alias("column_name"),
            lit(sql_type).alias("data_type"),
            expr("count(*) AS row_count"),
            expr(f"count({quoted(name)}) AS present_count"),
        )
        for position, (name, sql_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_profiles).alias("columns")).select(inline("columns"))


def null_profile(df: DataFrame) -> DataFrame:
    """Return the columns that contain nulls, ranked by descending null count."""
    null_counts_df = table_profile(df).selectExpr(
        "column_name", "row_count - present_count AS null_count"
    )
    order_by = [desc("null_count"), "column_name"]
    ranked_df = top_rows(
        null_counts_df.filter("null_count > 0"), len(df.columns), order_by
    )
    return ranked_df.select("column_name", "null_count", "rank_no")


def describe(
    df: DataFrame, columns: Sequence[str], counts: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each numeric column.

    `counts` adds columns that count the rows matching a SQL condition on `value`. The input is
    scanned several times, so `materialize` it first if it is expensive to compute.
    """
    counts = dict(counts or {})
    values_df = unpivot_columns(df, columns).withColumn(
        "value", nanvl("value", lit(None))
    )
    stats_df = values_df.groupBy("column_name").agg(
        count("value").alias("value_count"),
        stable_mean("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        *(count_if(expr(condition)).alias(name) for name, condition in counts.items()),
    )
    quartiles_df = (
        exact_quantiles(values_df, "value", ["column_name"], list(QUARTILES.values()))
        .groupBy("column_name")
        .agg(
            *(
                expr(
                    f"max(quantile) FILTER (WHERE probability = {probability}d) AS {name}"
                )
                for name, probability in QUARTILES.items()
            )
        )
    )
    return (
        fill_missing_column_rows(stats_df, columns, zeros=["value_count", *counts])
        .join(broadcast(quartiles_df), "column_name", "left")
        .select("column_name", *STATISTICS, *counts)
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value frequencies, including nulls, as (column_name, value, row_count)."""
    values_df = unpivot_columns(df, columns, sql_type="string")
    return values_df.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return a column's `n` most frequent non-null values, breaking ties by ascending value."""
    counts_df = value_counts(df, [column]).filter("value IS NOT NULL")
    return top_rows(counts_df, n, [desc("row_count"), "value"])


def cardinalities(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one row of exact distinct counts. `columns` maps output names to source columns."""
    return df.agg(
        *(count_distinct(source).alias(name) for name, source in columns.items())
    )


def approximate_cardinalities(
    df: DataFrame, columns: Mapping[str, str], by: str, total: str = "all"
) -> DataFrame:
    """Estimate distinct counts per non-null value of the string column `by`, plus a `total` row.

    The total merges the per-group sketches, which avoids a second scan and any large shuffle.
    """
    sketches_df = df.groupBy(by).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(source, SKETCH_BITS).alias(name)
            for name, source in columns.items()
        ),
    )
    return with_total_row(
        sketches_df,
        by,
        [
            expr("coalesce(sum(row_count), 0) AS row_count"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns),
        ],
        total,
    ).fillna(0, list(columns))


def with_total_row(
    grouped_df: DataFrame, by: str, merge_aggs: Sequence[Column], total: str
) -> DataFrame:
    """Add a grand total row labelled `total` to a table with one row per `by`, even if it is empty.

    `merge_aggs` combine the group rows. The null group contributes only to the total.
    """
    placeholder_df = grouped_df.sparkSession.range(1, numPartitions=1).select()
    labels = explode(array_compact(array(by, lit(total))))
    labelled_df = grouped_df.unionByName(
        placeholder_df, allowMissingColumns=True
    ).withColumn(by, labels)
    return labelled_df.groupBy(by).agg(*merge_aggs)


def date_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the earliest and latest UTC date of each timestamp column."""
    timestamps_df = unpivot_columns(df, columns, sql_type="timestamp")
    ranges_df = timestamps_df.groupBy("column_name").agg(
        utc_day(F.min("value")).alias("earliest"),
        utc_day(F.max("value")).alias("latest"),
    )
    return fill_missing_column_rows(ranges_df, columns, zeros=())


def column_agreement(
    df: DataFrame, pairs: Mapping[str, tuple[str, str]], stages: Mapping[str, Column]
) -> DataFrame:
    """Compute mismatch counts and rates for each named column pair within each named stage.

    A null on either side is a mismatch. All pairs and stages are computed in a single pass.
    """
    count_structs = [
        struct(
            lit(stage).alias("stage"),
            lit(pair).alias("column_pair"),
            count_if(in_stage).alias("row_count"),
            count_if(in_stage & (as_column(left) == as_column(right))).alias(
                "match_count"
            ),
        )
        for stage, in_stage in stages.items()
        for pair, (left, right) in pairs.items()
    ]
    counts_df = df.agg(array(*count_structs).alias("cells")).select(inline("cells"))
    return counts_df.selectExpr(
        "stage",
        "column_pair",
        "row_count",
        "row_count - match_count AS mismatch_count",
        "try_divide(row_count - match_count, row_count) AS mismatch_share",
        "row_count = match_count AS all_match",
    )


def correlations(df: DataFrame, columns: Sequence[str], target_col: str) -> DataFrame:
    """Compute each column's Pearson correlation with `target_col`, using finite values only.

    The correlation is null if either column is constant.
    """
    values_df = unpivot_columns(
        df.withColumn("target", as_column(target_col)), columns, keep=["target"]
    )
    pearson = (
        "try_divide(covar_pop(value, target), stddev_pop(value) * stddev_pop(target))"
    )
    is_defined = (
        f"min(value) < max(value) AND min(target) < max(target) AND abs({pearson}) < 2"
    )
    correlations_df = (
        values_df.filter(all_finite(["value", "target"]))
        .groupBy("column_name")
        .agg(
            count("*").alias("value_count"),
            expr(
                f"if({is_defined}, least(greatest({pearson}, -1), 1), NULL) AS correlation"
            ),
        )
    )
    return fill_missing_column_rows(correlations_df, columns, zeros=["value_count"])
