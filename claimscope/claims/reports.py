"""Exploratory reports on amounts, features and the proxy label to guide modelling decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    lit,
    try_divide,
)

from claimscope.claims.features import LAG, RATIO, VAGUE_ICD_CODES
from claimscope.claims.profiles import (
    FREQUENT_CLAIMANT_THRESHOLD,
    OUTLIER_RATIO_THRESHOLD,
)
from claimscope.functions.dates import utc_day
from claimscope.functions.numeric import bucket_number, stable_sum
from claimscope.ml.contamination import contamination_expr
from claimscope.operators.profiling import with_total_row
from claimscope.operators.quantiles import column_quantile
from claimscope.operators.reshape import unpivot_columns
from claimscope.schemas import LABEL, SIGNAL_FEATURES
from claimscope.sources.scratch import local_table

# A claim filed more than this many days after the service date is considered late.
LATE_FILING_DAYS = 90

# Bucket edges and labels for each feature, used to compare label rates across buckets.
FEATURE_BUCKETS = {
    LAG: ((0, 7, 30, 90, 180, 1e9), ("0-7d", "8-30d", "31-90d", "91-180d", ">180d")),
    RATIO: ((0, 1, 1.5, 3, 10), ("=1", "1-1.5x", "1.5-3x", ">3x")),
    **dict.fromkeys(("icd_is_vague", *SIGNAL_FEATURES), ((0, 0.5, 1), ("0", "1"))),
}

# Terms that indicate a non-specific diagnosis.
VAGUE_DIAGNOSIS_TERMS = ("unspecified", "not elsewhere classified")


def compute_financial_totals(claims: DataFrame) -> DataFrame:
    """Sum invoiced and settled amounts by invoice currency, plus an unconverted total row ('')."""
    per_currency = claims.groupBy("inv_currency").agg(
        count("*").alias("claims"),
        stable_sum("invoice_amount").alias("invoiced"),
        stable_sum("settled_amount").alias("settled"),
        expr("count_if(settled_amount < invoice_amount) AS underpaid"),
    )
    aggregates = [
        expr("coalesce(sum(claims), 0) AS claim_count"),
        F.round(stable_sum("invoiced"), 2).alias("total_invoiced"),
        F.round(stable_sum("settled"), 2).alias("total_settled"),
        F.round(stable_sum("invoiced") - stable_sum("settled"), 2).alias(
            "total_variance"
        ),
        expr("coalesce(sum(underpaid), 0) AS underpaid_count"),
    ]
    return with_total_row(
        per_currency, "inv_currency", aggregates, total=""
    ).selectExpr(
        "* EXCEPT (underpaid_count)",
        "try_divide(total_variance, total_invoiced) AS variance_share",
        "underpaid_count",
    )


def summarize_dataset(claims: DataFrame, member_col: str) -> DataFrame:
    """Return one row of summary statistics. Requires the ratio, lag, vague-code flag and label."""
    invoiced = stable_sum("invoice_amount")
    settled = stable_sum("settled_amount")
    return claims.agg(
        count("*").alias("claim_count"),
        utc_day(F.min("claim_date")).alias("first_claim_day"),
        utc_day(F.max("claim_date")).alias("last_claim_day"),
        count_distinct("provider_name").alias("provider_count"),
        count_distinct(member_col).alias("member_count"),
        invoiced.alias("total_invoiced"),
        settled.alias("total_settled"),
        (invoiced - settled).alias("total_variance"),
        try_divide(invoiced - settled, invoiced).alias("variance_share"),
        avg(LABEL).alias("suspicious_rate"),
        expr(f"count_if({LAG} > {LATE_FILING_DAYS}) AS late_count"),
        expr(f"count_if({RATIO} > {OUTLIER_RATIO_THRESHOLD}) AS inflated_count"),
        expr("count_if(icd_is_vague = 1) AS vague_count"),
    )


def profile_features(claims: DataFrame) -> DataFrame:
    """Summarise vague-code, member-count and benchmark features in one row. Uses multiple scans."""
    medians = column_quantile(
        claims, ["member_claim_count", "amount_vs_benchmark"], 0.5
    )
    return claims.agg(
        expr("count_if(icd_is_vague = 1) AS vague_count"),
        avg("icd_is_vague").alias("vague_rate"),
        lit(medians["member_claim_count"]).cast("double").alias("median_member_claims"),
        F.max("member_claim_count").alias("max_member_claims"),
        expr(
            f"count_if(member_claim_count > {FREQUENT_CLAIMANT_THRESHOLD}) AS frequent_member_rows"
        ),
        lit(medians["amount_vs_benchmark"])
        .cast("double")
        .alias("median_benchmark_ratio"),
        expr(
            f"count_if(amount_vs_benchmark > {OUTLIER_RATIO_THRESHOLD}) AS over_3x_benchmark_rows"
        ),
    )


def compute_label_rate_by(
    claims: DataFrame, group_cols: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute the claim count, suspicious count and suspicious rate grouped by `group_cols`."""
    return claims.groupBy(*group_cols).agg(
        count("*").alias("claim_count"),
        expr(f"count_if({label} = 1) AS suspicious_count"),
        avg(label).alias("suspicious_rate"),
    )


def compute_label_prevalence(claims: DataFrame, label: str = LABEL) -> DataFrame:
    """Return one row with the label distribution and the suggested contamination for training."""
    return claims.agg(
        expr(f"count_if({label} = 1) AS suspicious_count"),
        expr(f"count_if({label} = 0) AS normal_count"),
        avg(label).alias("suspicious_rate"),
        contamination_expr(F.sum(label), count(label)).alias("contamination"),
    )


def compute_bucket_label_rates(features: DataFrame) -> DataFrame:
    """Compute the suspicious rate overall and per bucket in `FEATURE_BUCKETS`, in a single pass.

    A feature whose buckets all match the overall rate does not separate the two classes.
    """
    bucket_exprs = {
        name: bucket_number(name, edges) for name, (edges, _) in FEATURE_BUCKETS.items()
    }
    bucket_exprs["overall"] = lit(1)
    bucketed = unpivot_columns(
        features.withColumns(bucket_exprs), list(bucket_exprs), [LABEL], sql_type="int"
    )
    rates = compute_label_rate_by(
        bucketed.toDF(LABEL, "feature", "bucket_no"), ["feature", "bucket_no"]
    )

    bucket_labels = [("overall", 1, "all")] + [
        (feature, bucket_no, bucket)
        for feature, (_, buckets) in FEATURE_BUCKETS.items()
        for bucket_no, bucket in enumerate(buckets, start=1)
    ]
    bucket_labels = local_table(
        features.sparkSession,
        bucket_labels,
        "feature string, bucket_no int, bucket string",
    )
    return rates.join(broadcast(bucket_labels), ["feature", "bucket_no"]).select(
        "feature",
        "bucket",
        "bucket_no",
        "claim_count",
        "suspicious_count",
        "suspicious_rate",
    )


def find_vague_code_candidates(claims: DataFrame, icd_codes: DataFrame) -> DataFrame:
    """Return codes described with `VAGUE_DIAGNOSIS_TERMS`, with claim count and suspicious rate."""
    has_vague_term = col("description").rlike("(?i)" + "|".join(VAGUE_DIAGNOSIS_TERMS))
    candidates = icd_codes.filter(has_vague_term).select("icd_code").distinct()
    code_stats = compute_label_rate_by(claims, ["icd_code"], label="is_suspicious")
    return candidates.join(code_stats, "icd_code", "left").select(
        "icd_code",
        expr("coalesce(claim_count, 0) AS claim_count"),
        "suspicious_rate",
        col("icd_code").isin(*VAGUE_ICD_CODES).alias("already_vague"),
    )
