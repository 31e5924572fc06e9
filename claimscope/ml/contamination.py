"""Contamination rate: the fraction of claims that a model is configured to flag."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, rint, struct

from claimscope.functions.numeric import all_finite, clip, safe_ratio
from claimscope.operators.quantiles import exact_quantiles
from claimscope.operators.reshape import unpivot_columns

MIN_CONTAMINATION, MAX_CONTAMINATION = 0.01, 0.5


def contamination_expr(suspicious_count: Column, claim_count: Column) -> Column:
    """Return the suspicious rate, rounded half-even to three decimals and clipped to its bounds."""
    per_mille = rint(safe_ratio(suspicious_count * 1000, claim_count))
    return clip(per_mille / 1000, MIN_CONTAMINATION, MAX_CONTAMINATION)


def estimate_contamination(suspicious_count: int, claim_count: int) -> float:
    """Compute `contamination_expr` for scalar counts. With no claims, return the minimum."""
    rate = round(Fraction(suspicious_count, max(claim_count, 1)), 3)
    return min(max(float(rate), MIN_CONTAMINATION), MAX_CONTAMINATION)


def contamination_thresholds(
    flags_df: DataFrame, per_milles: Sequence[int]
) -> DataFrame:
    """Return each contamination rate's threshold on stored scores and the claim count below it."""
    scored_df = flags_df.filter(all_finite(["anomaly_score"]))
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    quantiles_df = exact_quantiles(
        unpivot_columns(scored_df, ["anomaly_score"]),
        "value",
        ["column_name"],
        probabilities,
    )
    cutoffs = {
        row.probability: (row.quantile, row.ceiling) for row in quantiles_df.collect()
    }

    def build_summary(per_mille: int) -> Column:
        threshold, ceiling = cutoffs.get(per_mille / 1000, (None, None))
        # Compare with the ceiling: unlike the threshold it is not rounded, and no score lies
        # between the two.
        is_flagged = col("anomaly_score") < lit(ceiling)
        return struct(
            lit(per_mille).alias("per_mille"),
            count("*").alias("scored_count"),
            lit(threshold).cast("double").alias("threshold"),
            count_if(is_flagged).alias("flagged_count"),
            count_if(is_flagged & col("is_rule_flagged")).alias(
                "also_rule_flagged_count"
            ),
        )

    return scored_df.agg(array(*map(build_summary, per_milles)).alias("rows")).select(
        inline("rows")
    )
