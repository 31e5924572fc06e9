"""Tests for the scaler, the isolation forest and the fitted anomaly model."""

import json
import math
from collections import Counter

import numpy as np
import plain_forest
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import avg, col, lit, when
from support import column, get_physical_plan, records

from claimscope.ml import trees
from claimscope.ml.explanation import explain_anomalies
from claimscope.ml.feedback import evaluate_feedback, learn_from_feedback
from claimscope.ml.forest import NODE_SCHEMA, Forest, draw_tree_samples
from claimscope.ml.importance import (
    build_permutation_pairs,
    permutation_importance,
    rank_features,
)
from claimscope.ml.model import AnomalyModel, IsolationForest
from claimscope.ml.scaler import Scaler

FEATURE_NAMES = ("size", "delay", "noise", "constant")
FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURE_NAMES)
SCHEMA = f"row_id bigint, label int, {FEATURE_SCHEMA}"


@pytest.fixture(scope="module")
def points():
    """Return 2,000 points: the first 50 are outliers in size and the next 50 in delay."""
    matrix = np.random.default_rng(2).uniform(size=(2_000, 4))
    matrix[:50, 0] = np.linspace(8, 30, 50)
    matrix[50:100, 1] = np.linspace(8, 30, 50)
    matrix[:, 3] = 0.1
    return matrix


@pytest.fixture(scope="module")
def rows(table, points):
    return table(
        SCHEMA, [(n, int(n < 100), *point) for n, point in enumerate(points.tolist())]
    )


@pytest.fixture(scope="module")
def fitted(rows):
    return IsolationForest(0.05, FEATURE_NAMES).fit_and_score(rows)


@pytest.mark.parametrize(("offset", "unit"), [(0, 1), (1e9, 1), (0, 1e200)])
def test_scaler_uses_population_stddev(table, offset, unit):
    values = [offset + unit * x for x in (2, 4, 4, 4, 5, 5, 7, 9)]
    df = table("x double, flat double", [(float(x), 0.1) for x in values])
    scaler = Scaler.fit(df, ["x", "flat"])
    assert scaler.deviations == pytest.approx((2 * unit, 1), rel=1e-13)
    scaled = records(scaler.transform(df), "x")
    assert scaled[0] == {"x": pytest.approx(-1.5), "flat": 0}


def test_raw_scores_for_manually_built_tree(table):
    nodes = [(1, 1, 0, 4, "x", 5.0), (1, 2, 1, 3, None, None), (1, 3, 1, 1, None, None)]
    forest = Forest.of(table(NODE_SCHEMA, nodes), ["x"])
    df = table(
        "id int, x double", list(enumerate([5.0, 5.1, None, math.nan, math.inf]))
    )
    c3 = plain_forest.average_path_length(3)
    c4 = plain_forest.average_path_length(4)
    scores = column(df.withColumn("score", forest.raw_score([col("x")])), "score", "id")
    assert scores == [
        pytest.approx(-(2 ** (-(1 + c3) / c4))),
        pytest.approx(-(2 ** (-1 / c4))),
        None,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="takes 1 features, got 2"):
        forest.raw_score([col("x"), col("x")])


def test_scores_match_reference_tree_traversal(fitted):
    model, scored_df = fitted
    nodes = model.forest.nodes.to_pylist()
    leaf_counts = Counter(node["tree_no"] for node in nodes if node["feature"] is None)
    assert max(leaf_counts.values()) > trees.WORD_BITS
    sample = records(
        model.scaler.transform(scored_df.filter("row_id BETWEEN 30 AND 180"))
    )
    assert [row["raw_score"] for row in sample] == pytest.approx(
        plain_forest.score_from_node_table(nodes, sample), rel=1e-12
    )


def test_forest_can_span_multiple_index_blocks(rows):
    forest = Forest.grow(
        draw_tree_samples(rows, FEATURE_NAMES, 2 * trees.BLOCK_WORDS + 1, 8),
        FEATURE_NAMES,
        seed=1,
    )
    sample = records(
        rows.limit(20).withColumn(
            "score", forest.raw_score(list(map(col, FEATURE_NAMES)))
        )
    )
    assert [row["score"] for row in sample] == pytest.approx(
        plain_forest.score_from_node_table(forest.nodes.to_pylist(), sample)
    )


def test_scores_agree_with_reference_forest(fitted, points):
    actual = np.array(column(fitted.scored, "raw_score", "row_id"))
    expected = plain_forest.fit_and_score_reference_forest(points, points)
    assert (
        np.abs(actual - expected).mean() < 0.015
        and np.corrcoef(actual, expected)[0, 1] > 0.97
    )


def test_flags_outliers_at_exact_contamination_rate(fitted):
    flagged_labels = column(fitted.scored.filter("is_anomaly"), "label")
    assert len(flagged_labels) == 100 and sum(flagged_labels) >= 95


def test_tree_samples_are_independent_and_uniform(rows):
    samples = draw_tree_samples(rows.withColumn("x", col("row_id")), ["x"]).collect()
    assert len(set(samples)) == 200 * 256
    assert set(Counter(row.tree_no for row in samples).values()) == {256}
    draw_counts = np.bincount([int(row.x) for row in samples], minlength=2_000)
    assert draw_counts.var() == pytest.approx(200 * 0.128 * 0.872, rel=0.15)


def test_same_seed_gives_same_model_regardless_of_partitioning(rows, fitted, tmp_path):
    pipeline = Pipeline(stages=[IsolationForest(0.05, FEATURE_NAMES)])
    pipeline.fit(rows.orderBy("noise").repartition(3)).save(str(tmp_path / "pipeline"))
    reloaded = PipelineModel.load(str(tmp_path / "pipeline")).stages[0]
    assert (reloaded.scaler, reloaded.threshold) == (
        fitted.model.scaler,
        fitted.model.threshold,
    )
    assert reloaded.forest.nodes.equals(fitted.model.forest.nodes)


@pytest.mark.parametrize("size", [0, 1])
def test_model_trained_on_too_few_rows_flags_no_anomalies(rows, size):
    model = IsolationForest(0.1, FEATURE_NAMES, trees=3).fit(
        rows.filter(col("row_id") < size)
    )
    assert set(model.transform(rows).select("raw_score", "is_anomaly").collect()) == {
        (-0.5, False)
    }


def test_reloaded_model_gives_same_scores_without_shuffle(
    spark, rows, fitted, tmp_path
):
    fitted.model.save(str(tmp_path))
    scored_df = AnomalyModel.load(str(tmp_path)).transform(
        rows.select(*reversed(rows.columns))
    )
    assert column(scored_df, "anomaly_score", "row_id") == column(
        fitted.scored, "anomaly_score", "row_id"
    )
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    )


def test_rejects_missing_features_and_mismatched_scaler(spark, rows, fitted, tmp_path):
    with pytest.raises(ValueError, match="missing required columns: delay"):
        fitted.model.transform(rows.drop("delay"))
    fitted.model.save(str(tmp_path))
    assert json.loads((tmp_path / "scaler.json").read_text())["features"] == list(
        FEATURE_NAMES
    )
    fitted.model.scaler.only(FEATURE_NAMES[::-1]).save(
        spark, str(tmp_path / "scaler.json")
    )
    with pytest.raises(ValueError, match="not the forest's"):
        AnomalyModel.load(str(tmp_path))


def test_every_repeat_is_a_permutation_of_all_rows(rows, all_partitions):
    permutations = np.array(
        column(
            build_permutation_pairs(rows, ["row_id"], 3, seed=1).selectExpr(
                "dealt.row_id"
            ),
            "row_id",
        )
    )
    assert all(sorted(repeat) == list(range(2_000)) for repeat in permutations.T)
    assert np.abs(np.corrcoef(permutations.T) - np.eye(4)).max() < 0.08


def test_importances_match_manual_permutation(table, rows, points, fitted):
    importances_df = rank_features(
        permutation_importance({"m": fitted.model}, rows, label="label", repeats=2)
    )
    by_feature = {row.feature: row for row in importances_df.collect()}
    assert (
        by_feature["constant"].importance == 0
        and abs(by_feature["noise"].importance) < 0.05
    )
    assert {by_feature["size"].rank_no, by_feature["delay"].rank_no} == {3, 4}

    permutations = np.array(
        column(
            build_permutation_pairs(rows, ["row_id"], 2, seed=42).selectExpr(
                "dealt.row_id"
            ),
            "row_id",
        )
    )
    permuted_rows = [
        (row_id, int(row_id < 100), points[permuted_id, 0], *points[row_id, 1:])
        for row_id, _, permuted_id in permutations.tolist()
    ]
    confusion = Counter(
        fitted.model.transform(table(SCHEMA, permuted_rows))
        .select("label", "is_anomaly")
        .collect()
    )
    f1 = (
        2
        * confusion[1, True]
        / (2 * confusion[1, True] + confusion[0, True] + confusion[1, False])
    )
    assert by_feature["size"].shuffled[1] == pytest.approx(f1)


def test_importance_accepts_custom_aggregate_metric(rows, fitted):
    recall = avg(when(col("label") == 1, col("is_anomaly").cast("int")))
    importances_df = permutation_importance(
        {"m": fitted.model}, rows, label="label", repeats=1, metric=recall
    )
    assert importances_df.filter(
        "feature = 'size'"
    ).first().importance == pytest.approx(0.5, abs=0.06)


def test_explanations_identify_outlier_feature_and_are_additive(fitted):
    explanations = explain_anomalies(*fitted).filter("label = 1").collect()
    assert len(explanations) >= 95
    for row in explanations:
        assert row.main_feature == ("size" if row.row_id < 50 else "delay")
        assert row.explanation.startswith(
            f"{row.main_feature} is {row[row.main_feature]:.2f} against"
        )
        assert sum(entry.contribution for entry in row.contributions) == pytest.approx(
            1 + math.log2(-row.raw_score)
        )
        assert sum(entry.share for entry in row.contributions) == pytest.approx(1)


def test_feedback_reduces_false_positives_and_retains_true_positives(
    table, rows, fitted
):
    rng = np.random.default_rng(4)
    approved = [
        (n, False, True, rng.uniform(14, 16), *rng.random(2), 0.1) for n in range(300)
    ]
    rejected = [
        (-n, True, True, rng.random(), rng.uniform(8, 30), 0.5, 0.1)
        for n in range(1, 301)
    ]
    schema = f"claim_id bigint, is_fraud boolean, was_alarm boolean, {FEATURE_SCHEMA}"
    model, rescored_df = learn_from_feedback(
        fitted.model, rows, table(schema, approved + rejected)
    )

    holdout_metrics = evaluate_feedback(rescored_df).filter("side = 'test'").first()
    assert (
        holdout_metrics.false_alarms_before > 50
        and holdout_metrics.false_alarms_after < 10
    )
    assert holdout_metrics.caught_after >= 0.8 * holdout_metrics.caught_before > 40
    assert model.transform(rows).filter("is_anomaly").count() <= 100


def test_scores_only_calibration_gives_same_threshold(rows, fitted):
    forests = {"again": fitted.model.forest}
    model, scored_df = IsolationForest(0.05, FEATURE_NAMES).calibrate(
        rows, lit(True), fitted.model.scaler, forests, scores_only=True
    )["again"]
    assert model.threshold == fitted.model.threshold
    assert scored_df.columns == ["raw_score", "anomaly_score", "is_anomaly"]
    assert scored_df.count() == 2_000
