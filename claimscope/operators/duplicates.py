"""Deduplication and duplicate key checks. All use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, max_by, struct

from claimscope.functions.columns import as_column, quoted
from claimscope.operators.joins import GROUP_ROWS, group_stats, join_group_stats
from claimscope.operators.reshape import unpivot_columns


def drop_exact_duplicates(
    df: DataFrame, id_col: str | None = None, copies: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except `id_col`, keeping the smallest id.

    Nulls compare equal. If set, `copies` names an output column with each group's row count.
    """
    id_aggs = [F.min(id_col).alias(id_col)] if id_col else []
    dedup_cols = [quoted(name) for name in df.columns if name != id_col]
    grouped_df = df.groupBy(*dedup_cols).agg(
        *id_aggs, count("*").alias(copies or GROUP_ROWS)
    )
    return grouped_df.select(*map(quoted, df.columns), *([copies] if copies else []))


def get_latest_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by `version_cols`, plus the aggregates in `extra_aggs`."""
    payload = struct(*(quoted(name) for name in df.columns if name not in key_cols))
    latest = max_by(payload, struct(*version_cols)).alias("_latest")
    grouped_df = df.groupBy(*key_cols).agg(latest, *extra_aggs)
    return grouped_df.select(
        *key_cols, "_latest.*", *grouped_df.columns[len(key_cols) + 1 :]
    )


def find_duplicate_key_rows(
    df: DataFrame, key: str, count_col: str = "rows_with_key"
) -> DataFrame:
    """Return rows with a duplicate key, along with the key's row count. Null keys compare equal."""
    # The prefix prevents non-null keys from colliding with the empty string used for null.
    null_safe_key = coalesce(concat(lit("="), as_column(key).cast("string")), lit(""))
    keyed_df = df.withColumn("_match", null_safe_key)
    duplicate_keys_df = group_stats(
        keyed_df, ["_match"], count("*").alias(count_col)
    ).filter(col(count_col) > 1)
    return join_group_stats(keyed_df, duplicate_keys_df, ["_match"], "inner").drop(
        "_match"
    )


def audit_duplicate_keys(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Count rows that share a key, duplicate keys, and keys with conflicting amounts.

    Null keys are treated as one key in the first metric and excluded from the other two.
    """
    key_stats_df = df.groupBy(as_column(key).alias("key")).agg(
        count("*").alias("uses"),
        (F.min(amount_col) < F.max(amount_col)).alias("differs"),
    )
    return key_stats_df.filter("uses > 1").selectExpr(
        "coalesce(sum(uses), 0) AS rows_sharing_number",
        "count(key) AS repeated_numbers",
        "count_if(key IS NOT NULL AND differs) AS numbers_with_differing_amounts",
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct (column_name, value) pairs, with values cast to string and nulls included."""
    return unpivot_columns(df, columns, sql_type="string").distinct()
