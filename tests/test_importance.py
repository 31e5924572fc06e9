"""Tests comparing batched scoring of a row's feature swaps with scoring each swap separately."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from claimscope.ml.forest import Forest, draw_tree_samples

FEATURE_NAMES = ("a", "b", "c")


@pytest.mark.parametrize("tree_count", [3, 300])
def test_swapped_scores_exactly_match_individual_scores(table, tree_count):
    values = np.random.default_rng(4).integers(9, size=(100, 9)).astype(float).tolist()
    values[0][0], values[1][4], values[2][2] = None, math.inf, math.nan
    column_groups = [[f"{name}{i}" for name in FEATURE_NAMES] for i in range(3)]
    schema = ", ".join(
        [
            "row_id bigint",
            *(f"{name} double" for group in column_groups for name in group),
        ]
    )
    df = table(schema, [(row_id, *row) for row_id, row in enumerate(values)]).coalesce(
        1
    )
    base_cols = column_groups[0]
    forest = Forest.grow(
        draw_tree_samples(df.filter("row_id > 2"), base_cols, tree_count, 16),
        base_cols,
        1,
    )

    swaps = (
        [*base_cols[:i], group[i], *base_cols[i + 1 :]]
        for i, group in product(range(3), column_groups[1:])
    )
    individual_scores = array(
        *(forest.raw_score(list(map(col, names))) for names in (base_cols, *swaps))
    )
    batched_scores = forest.swapped_scores(
        [list(map(col, group)) for group in column_groups]
    )
    assert all(
        actual == expected
        for actual, expected in df.select(batched_scores, individual_scores).collect()
    )
