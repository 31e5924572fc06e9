"""Backtest flags and rules against the proxy label (claims settled well below the billed amount)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from claimscope.claims.cleaning import underpaid_flag
from claimscope.detection.events import (
    SAVE_VERSION_COLUMNS,
    get_latest_saves,
    paid_claims_to_events,
)
from claimscope.detection.rules import Rule, apply_rules, get_builtin_rules
from claimscope.functions.numeric import ratio_or_zero
from claimscope.ml.metrics import binary_metrics, compare_detectors
from claimscope.schemas import LABEL


def label_settled_flags(flags: DataFrame, saves: DataFrame) -> DataFrame:
    """Join the proxy label onto flags, keeping only claims whose latest save has both amounts."""
    is_settled = isnotnull("claimed") & isnotnull("approved")
    label = when(is_settled, underpaid_flag("claimed", "approved")).alias(LABEL)
    outcomes = get_latest_saves(saves.select("claim_id", *SAVE_VERSION_COLUMNS, label))
    return outcomes.select("claim_id", LABEL).dropna().join(flags, "claim_id")


def compute_detector_metrics(labeled_flags: DataFrame) -> DataFrame:
    """Compute the confusion matrix and metrics per detector from `label_settled_flags` output."""
    rule_flag = col("is_rule_flagged")
    model_flag = col("is_ml_anomaly")
    detectors = {
        "rules": rule_flag,
        "model": model_flag,
        "either": rule_flag | model_flag,
        "both": rule_flag & model_flag,
    }
    return binary_metrics(compare_detectors(labeled_flags, LABEL, detectors))


def backtest_rules(claims: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Compute match counts, precision and recall on cleaned claims, per rule and for 'Any rule'.

    `sole_count` is the number of claims flagged by that rule and no other.
    """
    rules = get_builtin_rules() if rules is None else rules
    is_suspicious = col("is_suspicious") == 1
    is_single_match = size("rule_names") == 1

    def build_rule_metrics(name: str, fired: Column) -> Column:
        true_positives = count_if(fired & is_suspicious)
        return struct(
            lit(name).alias("rule_name"),
            count_if(fired).alias("fired_count"),
            true_positives.alias("suspicious_count"),
            count_if(fired & is_single_match).alias("sole_count"),
            ratio_or_zero(true_positives, count_if(fired)).alias("precision_score"),
            ratio_or_zero(true_positives, count_if(is_suspicious)).alias(
                "recall_score"
            ),
        )

    metrics = [
        build_rule_metrics(name, array_contains("rule_names", name))
        for name, _, _ in rules
    ]
    metrics.append(build_rule_metrics("Any rule", col("is_rule_flagged")))
    evaluated = apply_rules(paid_claims_to_events(claims), rules)
    return evaluated.agg(array(*metrics).alias("tallies")).select(inline("tallies"))
