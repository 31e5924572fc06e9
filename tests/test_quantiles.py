"""Check exact quantiles against NumPy on edge-case distributions."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, median
from support import column

from claimscope.operators import quantiles
from claimscope.sources import scratch

PROBABILITIES = [0, 0.01, 0.104, 0.25, 0.5, 0.99, 1]


def make_sample_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "wide": rng.normal(size=2_001) * 10.0 ** rng.integers(-30, 30, 2_001),
        "mostly one value": np.where(
            rng.random(3_000) < 0.8, 1.0, rng.uniform(0.99, 1.01, 3_000)
        ),
        "neighbouring doubles": 1 + np.arange(500) * 2.0**-52,
        "nested clusters": 1
        + np.concatenate([rng.random(200) * 10.0**-k for k in (2, 6, 10, 14)]),
        "two far values": np.array([-1e300, 1e300]),
        "one value": np.array([4.0]),
        "zeros": np.array([0.0, -0.0, 0.0, 5e-324]),
    }


@pytest.mark.parametrize("sortable", [quantiles.SORTABLE_VALUES, 20])
def test_quantiles_match_numpy_regardless_of_pass_count(table, monkeypatch, sortable):
    monkeypatch.setattr(quantiles, "SORTABLE_VALUES", sortable)
    distributions = make_sample_distributions()
    data = [
        (name, float(value))
        for name, values in distributions.items()
        for value in values
    ]
    data += [("wide", None), ("wide", math.nan), (None, 1.0), ("only nulls", None)]
    quantiles_df = quantiles.exact_quantiles(
        table("name string, x double", data), "x", ["name"], PROBABILITIES
    )

    results = quantiles_df.collect()
    assert len(results) == len(distributions) * len(PROBABILITIES)
    for row in results:
        values = distributions[row.name]
        assert row.value_count == len(values)
        assert row.quantile == pytest.approx(
            np.quantile(values, row.probability), rel=1e-12, abs=1e-320
        )
        assert row.ceiling == np.quantile(values, row.probability, method="higher")


def test_group_medians_above_pinned_row_and_broadcast_limits(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scratch, "MAX_PINNED_ROWS", 10)
    broadcast_limit(0)
    df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "sqrt(id * 7 % 1013) AS x"
    )
    medians_df = quantiles.group_medians(df, "x", "key", "median")
    assert dict(medians_df.collect()) == pytest.approx(
        dict(df.groupBy("key").agg(median("x")).collect())
    )


def test_large_integers_keep_full_precision(table):
    values = [2**62 + step for step in range(50)] + [-(2**63), 2**63 - 1]
    df = table("key int, x bigint", [(1, value) for value in values])
    actual_df = quantiles.values_at_ranks(df, "x", ["key"], lit([-1, 0, 20, 51, 52]))
    assert column(actual_df, "value", "slot") == [-(2**63), 2**62 + 19, 2**63 - 1]
    assert column(actual_df, "next_value", "slot") == [2**62, 2**62 + 20, None]


def test_quantiles_include_infinite_values(table):
    df = table(
        "a double, b double, c double",
        [(-math.inf, 1.0, None), (-math.inf, math.inf, None)],
    )
    medians = quantiles.column_quantile(df, ["a", "b", "c"], 0.5)
    assert medians == {"a": -math.inf, "b": math.inf, "c": None}


def test_median_imputation_averages_middle_values(table):
    df = table(
        "id int, x double", list(enumerate([1.0, 2.0, 3.0, 10.0, None, math.nan]))
    )
    assert column(quantiles.impute_median(df, ["x"]), "x", "id") == [
        1,
        2,
        3,
        10,
        2.5,
        2.5,
    ]


def test_capped_quantile(table):
    df = table("x double", [(0.0,), (100.0,)])
    assert quantiles.capped_quantile(df, "x") == pytest.approx(99)
    assert quantiles.capped_quantile(df, "x", cap=50) == 50


def test_rejects_out_of_range_probability(table):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.column_quantile(table("x double", []), ["x"], 1.5)
