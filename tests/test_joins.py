"""Tests that lookups match a plain join under every strategy and mitigate key skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from support import assert_same_rows, column, get_physical_plan

from claimscope.operators.joins import attach_group_stat, lookup
from claimscope.operators.rolling import add_rolling_count


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have null keys."""
    return spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture(scope="module")
def names(spark):
    return spark.range(0, 6_000).selectExpr(
        "id div 2 AS key", "concat('name ', id) AS name"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 10**9])
def test_lookup_matches_plain_join(skewed, names, broadcast_limit, how, limit):
    broadcast_limit(limit)
    joined_df = lookup(skewed, names, ["key"], how)
    assert joined_df.columns[:2] == ["id", "key"]
    assert_same_rows(
        joined_df.toArrow(),
        skewed.join(names, "key", how).select(joined_df.columns).toArrow(),
    )


def test_large_lookup_table_is_prefiltered_for_small_key_set(
    spark, table, broadcast_limit
):
    broadcast_limit(50_000)
    large_df = spark.range(1_000_000).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = lookup(
        table("id int, key bigint", [(1, 5), (2, None), (3, -1)]), large_df, ["key"]
    )
    assert column(joined_df, "doubled", "id") == [10, None, None]
    assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)


def test_hot_and_null_keys_are_spread_across_partitions(
    skewed, broadcast_limit, all_partitions
):
    broadcast_limit(0)
    counts_df = attach_group_stat(
        skewed, "key", {"uses": count("*")}, defaults={"uses": 0}
    )
    partition_stats_df = counts_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("uses")
    )
    assert max(column(partition_stats_df, "rows")) < 9_000 / 4
    assert dict(counts_df.groupBy("uses").count().collect()) == {
        0: 3_000,
        1: 2_999,
        3_001: 3_001,
    }


@pytest.mark.parametrize("limit", [0, 10**9])
def test_rolling_counts_match_brute_force(spark, broadcast_limit, limit):
    broadcast_limit(limit)
    df = spark.range(400).selectExpr(
        "id",
        "nullif(least(id % 7, 3), 0) AS key",
        "date_add(date'2024-02-20', int(nullif(id * id % 41, 1))) AS day",
    )
    result_rows = add_rolling_count(df, "key", "day", 10, "recent").collect()
    valid_rows = [row for row in result_rows if row.key and row.day]
    for row in result_rows:
        if row in valid_rows:
            in_window = (
                other.key == row.key and 0 <= (row.day - other.day).days < 10
                for other in valid_rows
            )
            assert row.recent == sum(in_window)
        else:
            assert row.recent is None


def test_shuffle_join_partition_count_scales_with_row_count(
    skewed, broadcast_limit, monkeypatch
):
    broadcast_limit(0)
    monkeypatch.setattr("claimscope.session.ROWS_PER_TASK", 300)
    counts_df = attach_group_stat(
        skewed, "key", {"uses": count("*")}, defaults={"uses": 0}
    )
    partition_stats_df = counts_df.groupBy(spark_partition_id()).agg(
        F.sum("uses").alias("uses")
    )
    partition_totals = column(partition_stats_df, "uses")
    assert len(partition_totals) == 30 and sum(partition_totals) == 2_999 + 3_001**2
