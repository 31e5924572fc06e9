"""Explain flagged claims using per-feature contributions."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    expr,
    format_string,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
)

from claimscope.functions.columns import as_column
from claimscope.functions.numeric import ratio_or_zero
from claimscope.ml.model import AnomalyModel

EXPLANATION_TEMPLATE = "%s is %.2f against a typical %.2f (%.0f%% of the evidence)"


def explain_anomalies(
    model: AnomalyModel, scored_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return rows flagged as `is_anomaly` with feature contributions and a text explanation.

    At each split on a row's path, the reduction in path length relative to a typical row is
    attributed to the split feature. `contributions` lists all features by descending contribution,
    with their value, training mean and `share` of the total positive contribution. `main_feature`
    is the top contributor, and `explanation` describes up to `top_n` of the largest contributors.
    """
    evidence = expr(
        "aggregate(credits, 0d, (total, credit) -> total + greatest(credit, 0))"
    )
    entries = map(_contribution_struct, count(), model.features, model.scaler.means)
    top_entries = F.slice("contributions", 1, top_n)
    reasons = F.filter(
        top_entries, lambda entry, place: (place == 0) | (entry.share > 0)
    )
    return (
        scored_df.filter("is_anomaly")
        .withColumn("credits", model.forest.contributions(model.scaler.scaled()))
        .withColumn("evidence", evidence)
        .withColumn("contributions", sort_array(array(*entries), asc=False))
        .withColumn("main_feature", expr("contributions[0].feature"))
        .withColumn(
            "explanation", array_join(transform(reasons, _format_explanation), "; ")
        )
        .drop("credits", "evidence")
    )


def _contribution_struct(place: int, feature: str, training_mean: float) -> Column:
    contribution = get("credits", place)
    return struct(
        contribution.alias("contribution"),
        lit(feature).alias("feature"),
        as_column(feature).cast("double").alias("value"),
        lit(training_mean).alias("typical_value"),
        ratio_or_zero(greatest(contribution, lit(0)), "evidence").alias("share"),
    )


def _format_explanation(entry: Column) -> Column:
    percent = entry.share * 100
    return format_string(
        EXPLANATION_TEMPLATE, entry.feature, entry.value, entry.typical_value, percent
    )
