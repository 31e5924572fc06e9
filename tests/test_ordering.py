"""Test ordered scans against Spark window functions, and exact-size samples and splits."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lit, row_number
from support import assert_same_rows, column, get_physical_plan

from claimscope.operators.ordering import (
    add_row_number_by_id,
    preview,
    add_ordered_window_columns,
    top_rows,
)
from claimscope.operators.sampling import plan_split, sample_rows, split


@pytest.mark.parametrize("groups", [[], ["key"]])
@pytest.mark.parametrize("size", [0, 3, 3_000])
def test_ordered_scan_matches_window_functions(spark, all_partitions, groups, size):
    df = spark.range(size).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 3 > 0 THEN id % 100 END AS key",
        "id * 31 % 17 AS weight",
        "if(id % 5 = 0, NULL, array(string(id))) AS tags",
    )
    order_by = [desc("weight"), "id"]
    window = Window.partitionBy(*groups).orderBy(*order_by)
    expected_df = df.withColumns(
        {
            "row_no": row_number().over(window),
            "so_far": F.sum("weight").over(window),
            "before": lag("tags").over(window),
        }
    )
    actual_df = add_ordered_window_columns(
        df, order_by, groups, totals={"so_far": "weight"}, previous={"before": "tags"}
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_single_group_is_scanned_in_parallel(spark, all_partitions):
    actual_df = add_ordered_window_columns(
        spark.range(8_000).withColumn("key", lit(1)), ["id"], ["key"]
    )
    assert len(actual_df.inputFiles()) == 8


def test_top_rows_and_previews(table):
    df = table("id int, x int", [(3, 5), (1, 5), (2, 9), (4, 0)])
    assert column(top_rows(df, 3, [desc("x"), "id"]), "id", "rank_no") == [2, 1, 3]
    assert column(preview(df, 2, "id"), "id") == [1, 2]
    assert column(preview(df, 9, "id", last=True), "id") == [4, 3, 2, 1]


def test_samples_are_exact_uniform_and_deterministic(spark):
    df = spark.range(50_000).toDF("row_id")
    sampled_ids = column(sample_rows(df, 4_000), "row_id", "row_id")
    assert len(set(sampled_ids)) == 4_000
    assert all(
        700 < count < 900
        for count in Counter(row_id // 10_000 for row_id in sampled_ids).values()
    )
    assert (
        column(sample_rows(df.repartition(5), 4_000), "row_id", "row_id") == sampled_ids
    )
    assert column(sample_rows(df, 4_000, seed=1), "row_id", "row_id") != sampled_ids
    assert sample_rows(df.limit(7), 4_000).count() == 7


@pytest.mark.parametrize(
    ("size", "positives", "test"),
    [
        (418_912, 43_625, {0: 75_058, 1: 8_725}),
        (1, 0, {0: 1}),
        (2, 1, {0: 1, 1: 0}),
        (12, 6, {0: 2, 1: 1}),
    ],
)
def test_stratified_split_allocates_test_rows_by_largest_remainder(
    spark, size, positives, test
):
    df = spark.range(size).selectExpr(f"int(id < {positives}) AS label")
    assert plan_split(df, stratify="label").test == test


def test_splits_are_exact_and_independent_of_partitioning(spark):
    df = spark.range(10_003).selectExpr("id AS row_id", "int(id % 10 = 0) AS label")
    split_df = split(df, stratify="label")
    sizes = Counter((row.side, row.label) for row in split_df.collect())
    assert sizes == {
        ("test", 0): 1_801,
        ("test", 1): 200,
        ("train", 0): 7_201,
        ("train", 1): 801,
    }
    assert_same_rows(
        split(df.repartition(3), stratify="label").toArrow(), split_df.toArrow()
    )


def test_unstratified_split(spark):
    split_df = split(spark.range(11).toDF("row_id"), test_size=0.3)
    assert Counter(column(split_df, "side")) == {"test": 4, "train": 7}
    assert split(spark.range(0).toDF("row_id")).count() == 0


def test_dense_ids_are_numbered_without_shuffle(spark):
    df = spark.range(9_000).filter("id * id % 7 != 2 AND id NOT BETWEEN 2000 AND 4500")
    numbered_df = add_row_number_by_id(df, "id")
    assert column(numbered_df, "row_no", "id") == list(range(1, df.count() + 1))
    plan = get_physical_plan(numbered_df)
    assert "Range (0, 9000" in plan and "partitioning" not in plan
