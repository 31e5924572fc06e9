"""Edge-case tests for summary statistics, histograms, deduplication and validation."""

import math

import pytest
from pyspark.sql.functions import lit
from support import column, records

from claimscope.operators import duplicates, profiling, validation
from claimscope.operators.histograms import grouped_histograms, histogram


def test_describe(table):
    df = table(
        "`a b` double, one int, none double",
        [(1.0, 7, None), *[(x, None, None) for x in (2, 3, 10)]],
    )
    multi_value_stats, all_null_stats, single_value_stats = records(
        profiling.describe(df, df.columns, {"large": "value > 2"}), "column_name"
    )
    assert list(multi_value_stats.values()) == [
        "a b",
        4,
        4,
        pytest.approx(math.sqrt(50 / 3)),
        1,
        1.75,
        2.5,
        4.75,
        10,
        2,
    ]
    assert list(single_value_stats.values()) == ["one", 1, 7, None, 7, 7, 7, 7, 7, 1]
    assert list(all_null_stats.values()) == ["none", 0, *[None] * 7, 0]


def test_reports_keep_summary_rows_for_empty_input(table):
    df = table("name string, x double, y double", [])
    assert column(profiling.describe(df, ["x"]), "value_count") == [0]
    assert column(profiling.table_profile(df), "row_count") == [0, 0, 0]
    assert column(profiling.correlations(df, ["x"], "y"), "correlation") == [None]
    cardinalities_df = profiling.approximate_cardinalities(
        df, {"names": "name"}, by="name"
    )
    assert records(cardinalities_df) == [{"name": "all", "row_count": 0, "names": 0}]
    assert histogram(df, "x", 5).isEmpty()


def test_table_and_null_profiles(table):
    df = table("id int, `b.c` string, a double", [(1, None, None), (2, "", 1.0)])
    profile = [
        tuple(row.values()) for row in records(profiling.table_profile(df), "column_no")
    ]
    assert profile == [
        (1, "id", "int", 2, 2),
        (2, "b.c", "string", 2, 1),
        (3, "a", "double", 2, 1),
    ]
    assert column(profiling.null_profile(df), "column_name", "rank_no") == ["a", "b.c"]


def test_histogram_bins_are_right_open_except_the_last(table):
    df = table("x double", [(0.0,), (2.0,), (8.0,), (None,), (math.inf,)])
    bins = records(histogram(df, "x", 4), "bin_no")
    assert [tuple(row.values()) for row in bins] == [
        (1, 0, 2, 1),
        (2, 2, 4, 1),
        (3, 4, 6, 0),
        (4, 6, 8, 1),
    ]


def test_histogram_of_constant_column_has_unit_range(table):
    counts_df = grouped_histograms(
        table("x double, label int", [(3.0, 0), (3.0, 1)]), ["x"], "label", 2
    )
    assert {
        (row.label, row.lower_edge, row.upper_edge) for row in counts_df.collect()
    } == {
        (0, 3, 3.5),
        (1, 3, 3.5),
    }


def test_correlation_handles_constant_columns_and_non_finite_values(table):
    df = table(
        "falls double, flat double, y int",
        [(9.0, 0.1, 0), (3.0, 0.1, 1), (-math.inf, 0.1, 1)],
    )
    actual = records(profiling.correlations(df, ["falls", "flat"], "y"), "column_name")
    assert [(row["value_count"], row["correlation"]) for row in actual] == [
        (2, -1),
        (3, None),
    ]


def test_column_agreement_counts_nulls_as_mismatches(table):
    df = table("a int, b int", [(1, 1), (1, 2), (None, 1), (None, None)])
    stages = {"all": lit(True), "none": lit(False)}
    actual = records(
        profiling.column_agreement(df, {"pair": ("a", "b")}, stages), "stage"
    )
    assert [(row["mismatch_share"], row["all_match"]) for row in actual] == [
        (0.75, False),
        (None, True),
    ]


def test_duplicates(table):
    data = [
        (3, "a", 1),
        (1, "a", 1),
        (2, "a", 2),
        (4, None, 1),
        (5, None, 2),
        (6, "", 1),
    ]
    df = table("id int, key string, amount int", data)
    deduplicated_df = duplicates.drop_exact_duplicates(df, "id", copies="copies")
    assert dict(deduplicated_df.select("id", "copies").collect()) == {
        1: 2,
        2: 1,
        4: 1,
        5: 1,
        6: 1,
    }
    actual = column(
        duplicates.find_duplicate_key_rows(df, "key"), "rows_with_key", "id"
    )
    assert actual == [3, 3, 3, 2, 2]
    assert tuple(duplicates.audit_duplicate_keys(df, "key", "amount").first()) == (
        5,
        1,
        1,
    )
    assert set(column(duplicates.distinct_values(df, ["key"]), "value")) == {
        "a",
        "",
        None,
    }
    assert column(
        duplicates.get_latest_rows(df, ["key"], ["amount", "id"]), "id", "id"
    ) == [2, 5, 6]


def test_validation_errors_report_offending_columns(table):
    df = table("a double, b double, c int", [(math.nan, -math.inf, 1), (None, 1.0, 2)])
    with pytest.raises(ValueError, match="missing required columns: x, y"):
        validation.require_columns(df, ["a", "x", "y"])
    with pytest.raises(validation.IncompleteFeaturesError) as exc_info:
        validation.assert_complete(df, ["a", "b", "c"])
    assert exc_info.value.counts == {"a": 2, "b": 1}
    validation.assert_complete(df, ["c"])
