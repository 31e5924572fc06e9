"""Features of cleaned claims and the profiles used to compute them."""

from pyspark.sql import DataFrame, SparkSession

from claimscope.claims import features, profiles, reports
from claimscope.claims.cleaning import clean_claims, clean_columns
from claimscope.claims.features import CLAIM, MEMBER
from claimscope.operators.histograms import grouped_histograms
from claimscope.operators.profiling import correlations
from claimscope.operators.validation import completeness_report
from claimscope.plans import inputs
from claimscope.schemas import FEATURES, LABEL
from claimscope.sources.scratch import scratch_path
from claimscope.sources.tables import load_table, table_path, write_claims


def _load_cleaned(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean_columns(inputs.raw_export(spark, data_dir), columns)


def _load_with_inflation_ratio(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    required_columns = ("provider_name", "invoice_amount", "settled_amount", *columns)
    return features.add_invoice_inflation_ratio(
        inputs.cleaned_columns(spark, data_dir, *required_columns)
    )


def feature_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid feature values in the affiliate claims and whether the table can be saved."""
    features_df = features.engineer_features(
        load_table(spark, data_dir, "affiliate_claims")
    )
    return completeness_report(features_df, FEATURES)


def provider_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each provider's claim volume and mean invoice inflation ratio."""
    profiles_df = profiles.build_provider_profiles(
        _load_with_inflation_ratio(spark, data_dir, CLAIM)
    )
    return write_claims(profiles_df, scratch_path(spark, "providers"))


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each member's claim count, flagging frequent claimants."""
    profiles_df = profiles.build_member_profiles(
        _load_cleaned(spark, data_dir, MEMBER, CLAIM)
    )
    return write_claims(profiles_df, scratch_path(spark, "members"))


def benefit_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each benefit's price benchmark: its exact median invoice amount."""
    claims = inputs.cleaned_columns(spark, data_dir, "benefit_code", "invoice_amount")
    return write_claims(
        profiles.build_benefit_benchmarks(claims), scratch_path(spark, "benefits")
    )


def approx_benefit_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each claim with the approximate median invoice amount for its benefit."""
    claims = inputs.cleaned_columns(
        spark, data_dir, "row_id", "benefit_code", "invoice_amount"
    )
    return features.add_approximate_benchmark(claims)


def top_overbilling_providers(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the providers with the highest mean invoice-to-settlement ratio."""
    return profiles.get_top_providers(
        profiles.build_provider_profiles(
            _load_with_inflation_ratio(spark, data_dir, CLAIM)
        ),
        count,
    )


def provider_monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and overbilling by provider and month to detect persistent overbilling."""
    return profiles.aggregate_provider_monthly_billing(
        _load_with_inflation_ratio(spark, data_dir, "claim_date", "is_suspicious")
    )


def member_claim_frequency(
    spark: SparkSession, data_dir: str, window_days: int = 90
) -> DataFrame:
    """Compute the member's rolling claim count as of each claim's date."""
    claims = inputs.cleaned_columns(spark, data_dir, "row_id", MEMBER, "claim_date")
    return features.add_member_claim_frequency(claims, window_days).drop("claim_date")


def provider_rolling_volume(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Compute the provider's rolling claim count as of each claim's date to detect spikes."""
    claims = inputs.cleaned_columns(
        spark, data_dir, "row_id", "provider_name", "claim_date"
    )
    return features.add_provider_rolling_volume(claims, window_days).drop("claim_date")


def vague_code_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnosis codes with non-specific descriptions as candidates for the vague code list."""
    claims = _load_cleaned(spark, data_dir, "icd_code", "is_suspicious")
    return reports.find_vague_code_candidates(
        claims, load_table(spark, data_dir, "icd_codes")
    )


def feature_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the suspicious rate per feature bucket to show which features are discriminative."""
    columns = [
        name for name in inputs.FEATURE_INPUTS if name not in ("row_id", CLAIM, MEMBER)
    ]
    claims = features.add_ratio_and_lag(
        inputs.cleaned_columns(spark, data_dir, *columns)
    )
    return reports.compute_bucket_label_rates(
        features.add_proxy_label(features.add_icd_is_vague(claims))
    )


def suspicious_rate_by_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the suspicious rate for each combination of the three flags set during cleaning."""
    signals = ["had_pre_audit_adjustment", "service_date_invalid", "icd_code_missing"]
    claims = _load_cleaned(spark, data_dir, *signals, "is_suspicious")
    return reports.compute_label_rate_by(claims, signals, label="is_suspicious")


def feature_histograms_by_label(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute each feature's histogram for suspicious and normal claims, using shared bins."""
    counts = grouped_histograms(
        inputs.materialize_features(spark, data_dir), FEATURES, LABEL, bins
    )
    return counts.withColumnRenamed("column_name", "feature")


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each feature and the label."""
    features_df = inputs.feature_rows(inputs.claim_history(spark, data_dir))
    return correlations(features_df, FEATURES, LABEL).withColumnRenamed(
        "column_name", "feature"
    )
