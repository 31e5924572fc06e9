"""Permutation importance: measure how much model performance depends on each feature."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
)

from claimscope.functions.columns import quoted
from claimscope.functions.numeric import round_half_even
from claimscope.ml.metrics import f1_of
from claimscope.ml.model import AnomalyModel
from claimscope.operators.ordering import add_ordered_window_columns
from claimscope.operators.reshape import union_labelled, fill_missing_keys
from claimscope.operators.sampling import DEFAULT_SEED, sampling_hash
from claimscope.schemas import LABEL
from claimscope.session import shuffle_partitions

# Repeat index of the unpermuted baseline.
BASELINE = 0


def build_permutation_pairs(
    df: DataFrame,
    columns: Sequence[str],
    repeats: int,
    seed: int,
    id_col: str = "row_id",
) -> DataFrame:
    """Pair each row with one donor row per repeat, using uniform random permutations.

    Generates `repeats` + 1 random orderings of the input and groups rows by position. The `dealt`
    array in the result contains the baseline row's `columns`, followed by those of its donor rows.
    """
    replicated_df = df.select(
        struct(*map(quoted, columns)).alias("row"),
        explode(sequence(lit(BASELINE), lit(repeats))).alias("repeat"),
        id_col,
    ).withColumn("ticket", sampling_hash(seed, "shuffle", "repeat", id_col))
    ordered_df = add_ordered_window_columns(replicated_df, ["repeat", "ticket", id_col])
    ordered_df = ordered_df.withColumn("position", col("row_no") % max(df.count(), 1))
    # Repartition explicitly to preserve parallelism: rows are small but scored dozens of times.
    return (
        ordered_df.repartition(shuffle_partitions(df.sparkSession), "position")
        .groupBy("position")
        .agg(expr("sort_array(collect_list(struct(repeat, row))).row AS dealt"))
    )


def _score_permutations(
    pairs_df: DataFrame,
    model: AnomalyModel,
    indices: Mapping[str, int],
    label: str,
    repeats: int,
) -> DataFrame:
    """Score each baseline row, then rescore it with each feature swapped in from each donor row.

    A row and its donors are passed to the forest once, which returns the scores for all swaps.
    """
    vectors = [
        model.scaler.scaled(
            [f"dealt[{repeat}].vector[{index}]" for index in indices.values()]
        )
        for repeat in range(repeats + 1)
    ]
    scored_df = pairs_df.select(
        "dealt",
        expr(f"dealt[{BASELINE}].label").alias(label),
        model.forest.swapped_scores(vectors).alias("_scores"),
    ).select("dealt", quoted(label), posexplode("_scores").alias("_trial", "raw_score"))
    feature_ids, repeat_ids = zip(
        (-1, BASELINE), *product(indices.values(), range(1, repeats + 1))
    )
    trial_df = scored_df.withColumns(
        {
            "place": get(lit(list(feature_ids)), "_trial"),
            "repeat": get(lit(list(repeat_ids)), "_trial"),
        }
    )
    values = (
        f"dealt[if(place = {index}, repeat, {BASELINE})].vector[{index}] AS {quoted(name)}"
        for name, index in indices.items()
    )
    return model.decide(
        trial_df.selectExpr("place", "repeat", quoted(label), *values, "raw_score")
    )


def permutation_importance(
    models: Mapping[str, AnomalyModel],
    test_df: DataFrame,
    *,
    label: str = LABEL,
    repeats: int = 5,
    seed: int = DEFAULT_SEED,
    metric: Column | None = None,
    id_col: str = "row_id",
) -> DataFrame:
    """Compute each model's mean decrease in `metric` when each feature is permuted in `test_df`.

    `metric` is an aggregate over scored rows; by default the F1 of `is_anomaly` against `label`.
    All models, features and repeats share one set of permutations and are scored in one job.
    The columns are variant, feature, baseline, shuffled (one value per repeat) and importance.
    """
    features = list(
        dict.fromkeys(name for model in models.values() for name in model.features)
    )
    vector = array(*map(quoted, features)).cast("array<double>").alias("vector")
    vectors_df = test_df.select(id_col, col(label).alias("label"), vector)
    pairs_df = build_permutation_pairs(
        vectors_df, ["label", "vector"], repeats, seed, id_col
    )
    metric = f1_of(label, "is_anomaly") if metric is None else metric

    def evaluate(model: AnomalyModel) -> DataFrame:
        feature_indices = {name: features.index(name) for name in model.features}
        return (
            _score_permutations(pairs_df, model, feature_indices, label, repeats)
            .groupBy("place", "repeat")
            .agg(metric.alias("metric"))
            .withColumn("feature", get(lit(features), "place"))
        )

    trial_df = union_labelled(
        {name: evaluate(model) for name, model in models.items()}, "variant"
    )
    baseline_metric = expr(f"max(if(repeat = {BASELINE}, metric, NULL))")
    metrics_df = (
        trial_df.withColumn(
            "baseline", baseline_metric.over(Window.partitionBy("variant"))
        )
        .groupBy("variant", "feature", "baseline")
        .agg(
            expr("sort_array(collect_list(struct(repeat, metric))).metric AS shuffled")
        )
    )
    keys = [
        (name, feature) for name, model in models.items() for feature in model.features
    ]
    mean_drop = expr(
        f"aggregate(shuffled, 0d, (total, x) -> total + (baseline - x)) / {repeats}"
    )
    return (
        fill_missing_keys(
            metrics_df, keys, "variant string, feature string", zeros=["baseline"]
        )
        .withColumn(
            "shuffled", expr(f"coalesce(shuffled, array_repeat(0d, {repeats}))")
        )
        .withColumn("importance", round_half_even(mean_drop, 4))
    )


def rank_features(importance_df: DataFrame) -> DataFrame:
    """Add `rank_no`, ranking each variant's features by ascending importance."""
    window = Window.partitionBy("variant").orderBy("importance", "feature")
    return importance_df.withColumn("rank_no", row_number().over(window))
