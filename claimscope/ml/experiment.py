"""Train and evaluate anomaly models on a train/test split of the claims.

The proxy label is never used as a feature. It is used to stratify the split, estimate the
contamination rate, and evaluate predictions on the test set.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from claimscope.functions.numeric import all_finite, round_half_even
from claimscope.ml.contamination import estimate_contamination
from claimscope.ml.forest import DEFAULT_TREES
from claimscope.ml.importance import permutation_importance, rank_features
from claimscope.ml.metrics import CELLS, METRICS, binary_metrics, score_metrics
from claimscope.ml.model import AnomalyModel, FitResult, IsolationForest
from claimscope.operators.quantiles import column_quantile
from claimscope.operators.reshape import union_labelled
from claimscope.operators.sampling import DEFAULT_SEED, plan_split, split
from claimscope.operators.validation import require_columns
from claimscope.schemas import FEATURES, LABEL, to_ddl
from claimscope.sources.scratch import local_table, pin

# These features are near-proxies for the label, so including them inflates evaluation metrics.
LEAKAGE_PRONE_FEATURES = ("invoice_inflation_ratio", "had_pre_audit_adjustment")
VARIANTS = {
    "full": FEATURES,
    "conservative": tuple(
        name for name in FEATURES if name not in LEAKAGE_PRONE_FEATURES
    ),
}

# Clear-cut claims for sanity checks, in feature order. None is imputed with the training median.
PROBES = {
    "fraudulent": (8.0, 240.0, 1.0, 5.0, None, None, 6.0, 1.0, 0.0),
    "clean": (1.0, 2.0, 0.0, 1.02, None, None, None, 0.0, 0.0),
}


def select_features(features: DataFrame, variant: str) -> DataFrame:
    """Select a variant's feature columns in the order defined in `VARIANTS`."""
    return require_columns(features, VARIANTS[variant]).select(*VARIANTS[variant])


def complete_rows(features: DataFrame) -> DataFrame:
    """Filter to rows where all nine features are finite."""
    return require_columns(features, FEATURES).filter(all_finite(FEATURES))


def train_variants(
    features: DataFrame,
    variants: Mapping[str, Sequence[str]] = VARIANTS,
    *,
    test_size: float = 0.2,
    trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    score_test: bool = True,
) -> dict[str, FitResult]:
    """Fit each variant on the same training split and score the train and test sets.

    If `score_test` is False, the scored DataFrames contain only the training set's score columns.
    """
    complete_df = complete_rows(require_columns(features, [LABEL]))
    plan = plan_split(complete_df, test_size, stratify=LABEL)
    contamination = estimate_contamination(
        plan.train.get(1, 0), sum(plan.train.values())
    )
    estimator = IsolationForest(contamination, trees=trees, seed=seed)
    split_df = split(complete_df, plan, seed, LABEL)
    is_training = col("side") == "train"
    return estimator.fit_variants(
        split_df, variants, is_training, scores_only=not score_test
    )


def train_model(features: DataFrame, variant: str = "full", **kwargs) -> FitResult:
    """Run `train_variants` for a single variant from `VARIANTS`."""
    if variant not in VARIANTS:
        raise ValueError(
            f"variant must be one of {', '.join(VARIANTS)}, got {variant!r}"
        )
    return train_variants(features, {variant: VARIANTS[variant]}, **kwargs)[variant]


def fit_model(features: DataFrame, **kwargs) -> AnomalyModel:
    """Run `train_model` without scoring the test set and return only the model."""
    return train_model(features, score_test=False, **kwargs).model


def held_out(result: FitResult) -> DataFrame:
    """Return the scored rows of the held-out test set."""
    return result.scored.filter("side = 'test'")


def evaluate_variants(variants: Mapping[str, FitResult]) -> DataFrame:
    """Return one row per variant: settings, test confusion matrix and metrics to four decimals."""
    test_df = union_labelled(
        {name: held_out(fit) for name, fit in variants.items()}, "variant"
    )
    metrics_df = score_metrics(test_df, LABEL, "anomaly_score", by=["variant"])
    metrics_by_variant = {row.variant: row[1:] for row in metrics_df.collect()}

    def build_summary_row(name: str, model: AnomalyModel) -> tuple:
        settings = (
            name,
            model.features,
            model.scaler.row_count or 0,
            model.contamination,
        )
        return settings + metrics_by_variant.get(name, (0, 0, 0, 0, None))

    summary_df = local_table(
        test_df.sparkSession,
        [build_summary_row(name, fit.model) for name, fit in variants.items()],
        """variant string, feature_cols array<string>, train_rows bigint, contamination double,
           tn bigint, fp bigint, fn bigint, tp bigint, roc_auc double""",
    )
    return binary_metrics(summary_df).select(
        "variant",
        "feature_cols",
        "train_rows",
        expr("tn + fp + fn + tp AS test_rows"),
        expr("fn + tp AS test_positives"),
        "contamination",
        *CELLS,
        *(round_half_even(name, 4).alias(name) for name in (*METRICS, "roc_auc")),
    )


def variant_importances(
    variants: Mapping[str, FitResult], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank features by test set permutation importance. All variants must share the same split."""
    models = {name: fit.model for name, fit in variants.items()}
    test_df = held_out(next(iter(variants.values())))
    importance_df = rank_features(permutation_importance(models, test_df, seed=seed))
    return importance_df.withColumnsRenamed(
        {"baseline": "baseline_f1", "shuffled": "shuffled_f1"}
    )


def evaluation_report(evaluation_df: DataFrame, importance_df: DataFrame) -> DataFrame:
    """Format `evaluate_variants` output with a nested confusion matrix and an importance map."""
    entries = sort_array(collect_list(struct("feature", "importance")))
    importance_map_df = importance_df.groupBy("variant").agg(
        map_from_entries(entries).alias("permutation_importance")
    )
    return evaluation_df.join(broadcast(importance_map_df), "variant").selectExpr(
        "variant",
        "feature_cols",
        "contamination",
        *METRICS,
        "roc_auc",
        "array(array(tn, fp), array(fn, tp)) AS confusion_matrix",
        "permutation_importance",
    )


def check_probes(model: AnomalyModel, features: DataFrame) -> DataFrame:
    """Score `PROBES`. `passed` is true if the fraudulent probe is the only one flagged."""
    impute_cols = [
        name for name, *values in zip(FEATURES, *PROBES.values()) if None in values
    ]
    medians = column_quantile(features, impute_cols, 0.5)
    rows = [
        (
            probe,
            *(
                medians[name] if value is None else value
                for name, value in zip(FEATURES, values)
            ),
        )
        for probe, values in PROBES.items()
    ]
    schema = to_ddl({"probe": "string", **dict.fromkeys(FEATURES, "double")})
    scored_df = pin(
        model.transform(local_table(features.sparkSession, rows, schema).coalesce(1))
    )
    passed = scored_df.filter("is_anomaly != (probe = 'fraudulent')").isEmpty()
    return scored_df.select(
        "probe",
        array(*FEATURES).alias("features"),
        "anomaly_score",
        "is_anomaly",
        lit(passed).alias("passed"),
    )
