"""Rolling counts over a trailing window of calendar days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from claimscope.operators.joins import GROUP_ROWS, group_stats, join_group_stats


def trailing_sum(value_col: str, key: str, date_col: str, window_days: int) -> Column:
    """Sum `value_col` per key over the trailing `window_days` days, including the row's date.

    Expects one row per key and date, so the number of dates bounds each window partition's size.
    """
    if window_days < 1:
        raise ValueError(f"a period needs at least one day, got {window_days}")
    window = (
        Window.partitionBy(key)
        .orderBy(unix_date(date_col))
        .rangeBetween(1 - window_days, 0)
    )
    return F.sum(value_col).over(window)


def add_rolling_count(
    df: DataFrame, key: str, date_col: str, window_days: int, output_col: str
) -> DataFrame:
    """Add a per-key row count over the trailing window that ends on each row's date.

    Rows are pre-aggregated by day, so hot keys do not skew the window. Rows with a null key or
    date get a null count and are excluded from all other counts.
    """
    daily_counts_df = group_stats(df, [key, date_col])
    rolling_counts_df = daily_counts_df.withColumn(
        output_col, trailing_sum(GROUP_ROWS, key, date_col, window_days)
    )
    return join_group_stats(df, rolling_counts_df, [key, date_col])
