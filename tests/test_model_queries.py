"""Check the model-based named queries against a reference forest and each other."""

import math

import numpy as np
import pandas as pd
import plain_forest
import pytest
from support import connect_duckdb, run_queries
from claimscope.plans import cross_check
from claimscope.plans.catalog import named_queries
from claimscope.schemas import FEATURES

FEATURE_NAMES = list(FEATURES)
MODEL_QUERIES = [
    *(
        name
        for name, query in named_queries().items()
        if ".models." in query.__module__
    ),
    "audit_claims_end_to_end",
    "score_claim_saves",
    "stream_score_claims",
]


def index_by_first_column(arrow_table) -> pd.DataFrame:
    return arrow_table.to_pandas().set_index(arrow_table.column_names[0]).sort_index()


@pytest.fixture(scope="module")
def run(spark, odd_dir):
    futures = run_queries(spark, odd_dir, MODEL_QUERIES)
    return lambda name: index_by_first_column(futures[name].result())


@pytest.fixture(scope="module")
def stated(odd_dir):
    return lambda name: index_by_first_column(
        connect_duckdb(odd_dir).sql(cross_check.build_statement(name)).to_arrow_table()
    )


def assert_thresholded(scored_df: pd.DataFrame, threshold: float):
    assert scored_df.anomaly_score.to_numpy() == pytest.approx(
        scored_df.raw_score - threshold, abs=1e-14
    )
    assert scored_df.is_anomaly.equals(scored_df.anomaly_score < 0)


def expected_risk_levels(rule_flags: pd.Series, model_flags: pd.Series) -> list[str]:
    return [
        ("LOW", "MEDIUM", "HIGH")[int(rule) + int(model)]
        for rule, model in zip(rule_flags, model_flags)
    ]


def test_trees_are_well_formed(run):
    nodes_df = run("grow_isolation_trees").set_index("node_no", append=True)
    assert nodes_df.xs(1, level="node_no").row_count.to_dict() == dict.fromkeys(
        range(1, 201), 256
    )
    assert nodes_df.depth.max() == 8 and nodes_df.row_count.min() >= 1
    assert nodes_df.feature.isna().equals(nodes_df.threshold.isna())
    assert set(nodes_df.feature.dropna()) == set(FEATURES)
    row_counts = nodes_df.row_count.to_dict()
    split_nodes = nodes_df.dropna().index
    assert len(nodes_df) == 200 + 2 * len(split_nodes)
    assert all(
        row_counts[tree, node]
        == row_counts[tree, 2 * node] + row_counts[tree, 2 * node + 1]
        for tree, node in split_nodes
    )
