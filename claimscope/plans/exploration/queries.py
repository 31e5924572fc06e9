"""Descriptive statistics for the full export, including duplicates and all currencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from claimscope.claims import features, reports
from claimscope.claims.cleaning import (
    add_suspicious,
    anonymize,
    clean_columns,
    parse_amounts,
    parse_dates,
)
from claimscope.functions.dates import parse_day_first, utc_day
from claimscope.functions.numeric import log_scale, safe_ratio
from claimscope.functions.text import parse_money
from claimscope.operators import profiling
from claimscope.operators.duplicates import distinct_values
from claimscope.operators.histograms import histogram
from claimscope.operators.ordering import preview
from claimscope.operators.quantiles import approximate_quantiles, capped_quantile
from claimscope.operators.reshape import union_labelled
from claimscope.operators.sampling import DEFAULT_SEED, sample_rows
from claimscope.plans.inputs import parsed_export, raw_export
from claimscope.schemas import CORE_FEATURES, DATE_FIELDS, LABEL, MONEY_FIELDS
from claimscope.sources.scratch import materialize, scratch_path
from claimscope.sources.tables import null_missing_markers, table_path

CATEGORY_FIELDS = (
    "status",
    "claim_type",
    "prod_currency",
    "inv_currency",
    "diagnosis_code",
)
BILLED_AND_SETTLED = ("invoice_amount", "settled_amount")
EXPLORED_COLUMNS = ("row_id", "member_hash", "claim_no", *features.INPUT_COLUMNS)


def _load_amounts(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = MONEY_FIELDS
) -> DataFrame:
    return parse_amounts(
        raw_export(spark, data_dir).select("row_id", *columns), columns
    )


def _load_filing_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = parse_dates(raw_export(spark, data_dir), ["claim_date", "service_date"])
    return materialize(
        parsed_df.select(features.filing_lag_days().alias("lag")), "lags"
    )


def _load_exploration_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    prepared_df = features.prepare_for_exploration(raw_export(spark, data_dir))
    return materialize(prepared_df.select(*columns), "explored")


def preview_claims(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first and last `count` rows of the export, anonymised."""
    raw_df = raw_export(spark, data_dir)
    previews = {
        "head": preview(raw_df, count, "row_id"),
        "tail": preview(raw_df, count, "row_id", last=True),
    }
    return anonymize(union_labelled(previews, "edge"))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for `CATEGORY_FIELDS`, reporting missing values as ''."""
    counts = profiling.value_counts(
        null_missing_markers(raw_export(spark, data_dir)), CATEGORY_FIELDS
    )
    return counts.selectExpr(
        "column_name", "coalesce(value, '') AS category", "row_count"
    )


def cleaned_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct category values after cleaning, including null, to verify the filters."""
    claims = clean_columns(raw_export(spark, data_dir), CATEGORY_FIELDS)
    return distinct_values(claims, CATEGORY_FIELDS).withColumnRenamed(
        "value", "category"
    )


def cleaned_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of each date column in the cleaned claims, i.e. the training period."""
    claims = clean_columns(raw_export(spark, data_dir), DATE_FIELDS)
    return profiling.date_range(claims, DATE_FIELDS)


def entity_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of providers, members and diagnosis codes."""
    entity_columns = {
        "provider_count": "provider_name",
        "member_count": features.MEMBER,
        "icd_code_count": "icd_code",
    }
    return profiling.cardinalities(
        anonymize(raw_export(spark, data_dir)), entity_columns
    )


def approx_entity_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct member, claim, provider and code counts, per month and overall ('all')."""
    month = substring(
        utc_day(parse_day_first("claim_date")).cast("string"), 1, len("yyyy-MM")
    )
    entity_columns = {
        "member_count": features.MEMBER,
        "claim_number_count": features.CLAIM,
        "provider_count": "provider_name",
        "icd_code_count": "icd_code",
    }
    claims = anonymize(raw_export(spark, data_dir)).withColumn("claim_month", month)
    return profiling.approximate_cardinalities(claims, entity_columns, by="claim_month")


def top_codes(
    spark: SparkSession, data_dir: str, n_benefits: int = 10, n_diagnoses: int = 20
) -> DataFrame:
    """Return the most frequent benefit and diagnosis codes, flagging vague diagnoses."""
    claims = null_missing_markers(raw_export(spark, data_dir))
    top_codes_df = profiling.top_values(claims, "benefit_code", n_benefits).unionByName(
        profiling.top_values(claims, "icd_code", n_diagnoses)
    )
    is_vague = (col("column_name") == "icd_code") & col("value").isin(
        *features.VAGUE_ICD_CODES
    )
    code = col("value").alias("code")
    return top_codes_df.select(
        "column_name", "rank_no", code, "row_count", is_vague.alias("is_vague")
    )


def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for the four amount columns."""
    amounts = materialize(_load_amounts(spark, data_dir).drop("row_id"), "amounts")
    return profiling.describe(amounts, MONEY_FIELDS)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the amount columns in a single pass."""
    return approximate_quantiles(
        _load_amounts(spark, data_dir), MONEY_FIELDS, [25, 50, 75, 99]
    )


def financial_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invoiced and settled totals, per currency and overall."""
    return reports.compute_financial_totals(parsed_export(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the export in one row: size, date range, entities, amounts and risk indicators."""
    claims = features.add_ratio_and_lag(
        _load_exploration_columns(
            spark, data_dir, "member_hash", *features.INPUT_COLUMNS
        )
    )
    return reports.summarize_dataset(
        features.add_proxy_label(features.add_icd_is_vague(claims)), "member_hash"
    )


def lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag from service to filing, counting lags over 90 and 180 days."""
    late_conditions = {"over_90_count": "value > 90", "over_180_count": "value > 180"}
    return profiling.describe(
        _load_filing_lags(spark, data_dir), ["lag"], late_conditions
    ).drop("column_name")


def inflation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uncapped invoice-to-settlement ratio, counting ratios above three."""
    ratios = _load_amounts(spark, data_dir, BILLED_AND_SETTLED).select(
        safe_ratio(*BILLED_AND_SETTLED).alias("ratio")
    )
    stats_df = profiling.describe(
        materialize(ratios, "ratios"), ["ratio"], {"over_3_count": "value > 3"}
    )
    return stats_df.drop("column_name")


def invoice_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Compute a histogram of positive invoice amounts on a log10 scale."""
    log_amounts = raw_export(spark, data_dir).select(
        log_scale(parse_money("invoice_amount")).alias("size")
    )
    return histogram(materialize(log_amounts, "invoice-sizes"), "size", bins)


def lag_histogram(
    spark: SparkSession, data_dir: str, bins: int = 80, max_days: int = 400
) -> DataFrame:
    """Compute a filing lag histogram, excluding outliers above `max_days` that would distort it."""
    return histogram(
        _load_filing_lags(spark, data_dir).filter(col("lag") <= max_days), "lag", bins
    )


def invoice_settled_sample(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = 15_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample invoiced and settled amounts reproducibly for a scatter plot, with an axis limit."""
    amounts = materialize(
        _load_amounts(spark, data_dir, BILLED_AND_SETTLED), "amounts"
    ).dropna()
    sample_df = materialize(sample_rows(amounts, sample_size, seed), "sample")
    axis_limit = lit(capped_quantile(sample_df, "invoice_amount")).cast("double")
    return add_suspicious(sample_df).withColumn("axis_limit", axis_limit)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prevalence of vague codes, frequent claimants and amounts far above benchmark."""
    claims = _load_exploration_columns(
        spark,
        data_dir,
        "member_hash",
        "claim_no",
        "icd_code",
        "benefit_code",
        "invoice_amount",
    )
    features_df = (
        claims.transform(features.add_amount_vs_benchmark)
        .transform(features.add_member_claim_count, "member_hash", "claim_no")
        .transform(features.add_icd_is_vague)
        .select("icd_is_vague", "member_claim_count", "amount_vs_benchmark")
    )
    return reports.profile_features(materialize(features_df, "features"))


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the suspicious rate and implied contamination before and after cleaning."""
    stages = {
        "raw": add_suspicious(_load_amounts(spark, data_dir, BILLED_AND_SETTLED)),
        "cleaned": clean_columns(raw_export(spark, data_dir), ["is_suspicious"]),
    }
    rates = {
        stage: reports.compute_label_prevalence(claims, "is_suspicious")
        for stage, claims in stages.items()
    }
    return union_labelled(rates, "stage")
