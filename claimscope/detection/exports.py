"""Format claim assessments for downstream systems and human reviewers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    format_string,
    lit,
    size,
    struct,
    when,
)

from claimscope.functions.numeric import finite_or_null, round_half_even

DEFAULT_EXTENSION_BASE = "https://claims.example/fhir/StructureDefinition/"


def _fired_rule_names() -> Column:
    """Return the fired rule names as a semicolon-separated string, or null if none fired."""
    rule_names = array_compact(col("rule_flag_reasons.name"))
    return when(size(rule_names) > 0, array_join(rule_names, "; "))


def build_fraud_extensions(base_url: str = DEFAULT_EXTENSION_BASE) -> Column:
    """Build an array of FHIR extensions for a flag's score, risk level and fired rules."""

    def build_extension(
        name: str,
        decimal_value: Column | None = None,
        string_value: Column | None = None,
    ) -> Column:
        return struct(
            lit(base_url + name).alias("url"),
            lit(decimal_value).cast("double").alias("valueDecimal"),
            lit(string_value).cast("string").alias("valueString"),
        )

    return array(
        build_extension(
            "fraud-score",
            decimal_value=round_half_even(finite_or_null("anomaly_score"), 4),
        ),
        build_extension("fraud-risk-level", string_value=col("overall_risk_level")),
        build_extension(
            "fraud-rules-fired", string_value=coalesce(_fired_rule_names(), lit("None"))
        ),
    )


def export_extensions(
    claims: DataFrame, flags: DataFrame, base_url: str = DEFAULT_EXTENSION_BASE
) -> DataFrame:
    """Return FHIR extensions for every claim in either table; an empty array if it has no flag."""
    flagged = flags.select(
        "claim_id", build_fraud_extensions(base_url).alias("extensions")
    )
    # Anti-join on IDs only, so the full flag records are never shuffled.
    flagged_ids = flags.select("claim_id")
    unflagged = (
        claims.select("claim_id").distinct().join(flagged_ids, "claim_id", "left_anti")
    )
    return flagged.unionByName(unflagged.withColumn("extensions", array()))


def explain_flags(flags: DataFrame) -> DataFrame:
    """Add an `explanation` listing the fired rules, falling back to the score to three decimals."""
    score = finite_or_null("anomaly_score")
    sign = when(score < 0, "-").otherwise("")
    score_text = when(
        score.isNotNull(), format_string("Anomaly score: %s%.3f", sign, F.abs(score))
    )
    return flags.withColumn("explanation", coalesce(_fired_rule_names(), score_text))


def build_risk_badges(claims: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the risk level and explanation for each distinct claim, or nulls if it has no flag."""
    badges = explain_flags(flags).selectExpr(
        "claim_id", "overall_risk_level AS risk_level", "explanation"
    )
    return claims.select("claim_id").distinct().join(badges, "claim_id", "left")
