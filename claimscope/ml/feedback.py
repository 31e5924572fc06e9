"""Retrain the model with claim review feedback to reduce false positives.

An isolation forest is unsupervised, but scores frequent patterns as normal. False positives
(claims that were flagged, then approved) are therefore given a fixed fraction of each tree's
sample, which increases path lengths for similar claims. Extra candidate trees are trained, and
those that isolate rejected claims earliest relative to false positives are selected. Finally, the
threshold is tightened where doing so removes more false positives than true positives.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    expr,
    least,
    lit,
    max_by,
    struct,
)

from claimscope.ml.forest import (
    DEFAULT_SAMPLE_SIZE,
    DEFAULT_TREES,
    Forest,
    draw_tree_samples,
)
from claimscope.ml.metrics import roc_points
from claimscope.ml.model import AnomalyModel, FitResult, IsolationForest
from claimscope.operators.ordering import add_ordered_window_columns
from claimscope.operators.quantiles import column_quantile
from claimscope.operators.sampling import DEFAULT_SEED, split
from claimscope.sources.scratch import materialize

# Number of candidate trees trained for each tree in the final forest.
CANDIDATES_PER_TREE = 4


def learn_from_feedback(
    base_model: AnomalyModel,
    history_df: DataFrame,
    reviewed_df: DataFrame,
    *,
    feedback_share: float = 0.125,
    recall_retention: float = 0.9,
    test_size: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> FitResult:
    """Retrain `base_model` with feedback and score the reviewed claims with both models.

    `history_df` contains complete feature rows with a `row_id`. `reviewed_df` contains features, a
    unique `claim_id`, `is_fraud` (rejected rather than approved) and `was_alarm` (originally
    flagged for review). Its 'test' split is held out to measure the effect of the feedback.

    The new model flags historical rows at 50-100% of the base model's contamination rate. Within
    that range, it aims to retain at least `recall_retention` of the base model's true positives.
    """
    baseline_df = base_model.transform(reviewed_df).drop("raw_score")
    baseline_df = baseline_df.withColumnsRenamed(
        {"anomaly_score": "previous_score", "is_anomaly": "was_anomaly"}
    )
    split_df = split(
        materialize(baseline_df, "reviewed"), test_size, seed, "is_fraud", "claim_id"
    )
    fp_df = split_df.filter(
        "side = 'train' AND NOT is_fraud AND (was_alarm OR was_anomaly)"
    )

    candidates = _grow_candidate_trees(
        base_model, history_df, fp_df, feedback_share, seed
    )
    fraud_df = split_df.filter("side = 'train' AND is_fraud")
    forest = _select_best_trees(candidates, base_model.scaler.scaled(), fraud_df, fp_df)
    estimator = IsolationForest(base_model.contamination, base_model.features)
    calibrated = estimator.calibrate(
        history_df,
        lit(True),
        base_model.scaler,
        {"successor": forest},
        scores_only=True,
    )
    model, scored_df = calibrated["successor"]

    min_threshold = column_quantile(scored_df, ["raw_score"], model.contamination / 2)[
        "raw_score"
    ]
    rescored_df = materialize(model.transform(split_df), "rescored")
    threshold = _find_best_threshold(
        rescored_df.filter("side = 'train'"),
        min_threshold,
        model.threshold,
        recall_retention,
    )
    anomaly_rate = scored_df.agg(
        avg((col("raw_score") < threshold).cast("int"))
    ).first()[0]
    model = AnomalyModel(
        model.scaler, forest, threshold, anomaly_rate or model.contamination
    )
    return FitResult(model, model.decide(rescored_df))


def _find_best_threshold(
    df: DataFrame,
    min_threshold: float | None,
    max_threshold: float,
    recall_retention: float,
) -> float:
    """Tune the threshold on review labels, or return `max_threshold` if no score is in range."""
    baseline_tp, baseline_fp = df.selectExpr(
        "count_if(was_anomaly AND is_fraud)", "count_if(was_anomaly AND NOT is_fraud)"
    ).first()
    score, tp, fp = map(col, ("raw_score", "positives_so_far", "negatives_so_far"))
    ranking_keys = (
        fp < baseline_fp,
        least(tp, lit(math.ceil(baseline_tp * recall_retention))),
        tp - fp,
        score,
    )
    roc_df = roc_points(df, "is_fraud", "raw_score")
    in_range_df = roc_df.filter((score >= lit(min_threshold)) & (score < max_threshold))
    cutoff_score = in_range_df.agg(max_by(score, struct(*ranking_keys))).first()[0]
    return max_threshold if cutoff_score is None else math.nextafter(cutoff_score, 0)


def _grow_candidate_trees(
    base_model: AnomalyModel,
    history_df: DataFrame,
    fp_df: DataFrame,
    fraction: float,
    seed: int,
) -> Forest:
    """Train candidate trees, drawing `fraction` of each sample from the false positives.

    The rest of each sample comes from `history_df`.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"feedback_share must lie strictly between 0 and 1, got {fraction}"
        )
    features = base_model.features
    n_trees = CANDIDATES_PER_TREE * (base_model.forest.tree_count or DEFAULT_TREES)
    fp_count = math.ceil(DEFAULT_SAMPLE_SIZE * fraction)
    base_df = draw_tree_samples(
        history_df, features, n_trees, DEFAULT_SAMPLE_SIZE - fp_count, seed
    )
    feedback_df = draw_tree_samples(
        fp_df, features, n_trees, fp_count, seed, "claim_id"
    )
    return Forest.grow(
        base_model.scaler.transform(base_df.unionByName(feedback_df)), features, seed
    )


def _select_best_trees(
    candidates: Forest,
    feature_cols: list[Column],
    fraud_df: DataFrame,
    fp_df: DataFrame,
) -> Forest:
    """Select the candidate trees that best separate fraud from false positives."""
    fraud_isolation = candidates.isolation_by_tree(fraud_df, feature_cols)
    fp_isolation = candidates.isolation_by_tree(fp_df, feature_cols)
    tree_numbers = candidates.nodes["tree_no"].unique().to_pylist()
    tree_numbers.sort(
        key=lambda tree: fp_isolation.get(tree, 0) - fraud_isolation.get(tree, 0)
    )
    return candidates.only(tree_numbers[: len(tree_numbers) // CANDIDATES_PER_TREE])


def evaluate_feedback(df: DataFrame) -> DataFrame:
    """Count false and true positives per split, before and after `learn_from_feedback`.

    A stricter threshold alone reduces alerts, so 'control' limits the base model to the same alert
    count as the retrained model. Only gains over that control are attributable to the feedback.
    """
    alert_counts_df = df.groupBy("side").agg(count_if("is_anomaly").alias("alarms"))
    ranked_df = add_ordered_window_columns(
        df, ["previous_score", "claim_id"], ["side"], number="place"
    )
    flags = {
        "before": "was_anomaly",
        "after": "is_anomaly",
        "control": "place <= alarms",
    }

    def count_flagged(prefix: str, condition: str) -> list[Column]:
        return [
            expr(f"count_if({condition} AND {v}) AS {prefix}_{k}")
            for k, v in flags.items()
        ]

    return (
        ranked_df.join(broadcast(alert_counts_df), "side")
        .groupBy("side")
        .agg(
            expr("count_if(NOT is_fraud) AS approved_count"),
            *count_flagged("false_alarms", "NOT is_fraud"),
            expr("count_if(is_fraud) AS rejected_count"),
            *count_flagged("caught", "is_fraud"),
        )
    )
