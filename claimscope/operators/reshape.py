"""DataFrame reshaping helpers shared across reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from claimscope.functions.columns import quoted
from claimscope.sources.scratch import local_table


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    sql_type: str = "double",
) -> DataFrame:
    """Unpivot to (`keep`..., column_name, value) rows so one small plan handles every column."""
    cast_exprs = [
        f"CAST({quoted(name)} AS {sql_type}) AS {quoted(name)}" for name in columns
    ]
    return df.selectExpr(*map(quoted, keep), *cast_exprs).unpivot(
        list(map(quoted, keep)), None, "column_name", "value"
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending `label_col` with each row's source."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def fill_missing_keys(
    report_df: DataFrame, keys: Sequence[tuple], schema: str, zeros: Sequence[str] = ()
) -> DataFrame:
    """Reindex a report to one row per key in `keys`, filling nulls in the `zeros` columns with 0.

    The report must have at most one row per key, which bounds the broadcast size.
    """
    keys_df = local_table(report_df.sparkSession, keys, schema).coalesce(1)
    joined_df = keys_df.join(broadcast(report_df), keys_df.columns, "left")
    return joined_df.fillna(0, list(zeros)) if zeros else joined_df


def fill_missing_column_rows(
    report_df: DataFrame, columns: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """Apply `fill_missing_keys` to a report grouped by `column_name` from `unpivot_columns`."""
    return fill_missing_keys(
        report_df, [(name,) for name in columns], "column_name string", zeros
    )
