"""Provider, member and benefit profiles aggregated from paid claims."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from claimscope.claims.features import (
    CLAIM,
    MEMBER,
    RATIO,
    ClaimHistory,
    benchmark_ratio,
    provider_aggregates,
)
from claimscope.claims.pseudonyms import Pseudonyms
from claimscope.functions.dates import utc_month
from claimscope.functions.numeric import stable_mean, stable_sum
from claimscope.operators.joins import lookup
from claimscope.operators.ordering import top_rows
from claimscope.operators.quantiles import group_medians
from claimscope.schemas import PROFILE_SCHEMAS
from claimscope.session import run_concurrently
from claimscope.sources.tables import write_claims

# A member with more claim lines than this may be a ghost beneficiary.
FREQUENT_CLAIMANT_THRESHOLD = 20
# An invoice above this multiple of its settlement or benchmark is treated as an outlier.
OUTLIER_RATIO_THRESHOLD = 3


def build_provider_profiles(claims: DataFrame) -> DataFrame:
    """Compute claim count and mean inflation per non-null provider. Requires the ratio column."""
    aggregates = (expr.alias(name) for name, expr in provider_aggregates().items())
    profiles = (
        claims.dropna(subset="provider_name").groupBy("provider_name").agg(*aggregates)
    )
    return profiles.select(
        "provider_name", "provider_claim_count", "provider_avg_inflation"
    )


def build_member_profiles(claims: DataFrame) -> DataFrame:
    """Count claim lines per member and flag frequent claimants."""
    member_counts = claims.groupBy(MEMBER).agg(count(CLAIM).alias("member_claim_count"))
    return member_counts.withColumn(
        "is_frequent", col("member_claim_count") > FREQUENT_CLAIMANT_THRESHOLD
    )


def build_benefit_benchmarks(
    claims: DataFrame, medians: DataFrame | None = None
) -> DataFrame:
    """Compute the exact median invoice and the claim, invoice and outlier counts per benefit."""
    if medians is None:
        medians = group_medians(
            claims, "invoice_amount", "benefit_code", "median_invoice"
        )
    is_outlier = (
        benchmark_ratio("invoice_amount", "median_invoice") > OUTLIER_RATIO_THRESHOLD
    )
    return (
        lookup(
            claims.select("benefit_code", "invoice_amount"), medians, ["benefit_code"]
        )
        .groupBy("benefit_code")
        .agg(
            count("*").alias("claim_count"),
            count("invoice_amount").alias("invoice_count"),
            F.max("median_invoice").alias("median_invoice"),
            count_if(is_outlier).alias("over_3x_count"),
        )
    )


def get_top_providers(profiles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top providers by mean inflation (to nine decimals), breaking ties by name."""
    sort_keys = [F.round("provider_avg_inflation", 9).desc(), "provider_name"]
    return top_rows(profiles, limit, sort_keys).select(
        "rank_no", "provider_name", "provider_avg_inflation", "provider_claim_count"
    )


def aggregate_provider_monthly_billing(claims: DataFrame) -> DataFrame:
    """Aggregate counts, amounts and inflation by provider and month. Requires the ratio column."""
    return (
        claims.dropna(subset=["provider_name", "claim_date"])
        .groupBy("provider_name", utc_month("claim_date").alias("claim_month"))
        .agg(
            count("*").alias("claim_count"),
            F.sum("is_suspicious").alias("suspicious_count"),
            F.round(stable_sum("invoice_amount"), 2).alias("total_invoiced"),
            F.round(stable_sum("settled_amount"), 2).alias("total_settled"),
            stable_mean(RATIO).alias("avg_inflation"),
        )
    )


@dataclass(frozen=True)
class Profiles:
    """Precomputed lookup tables for scoring new claims without rescanning the history."""

    providers: DataFrame
    members: DataFrame
    benefits: DataFrame
    pseudonyms: Pseudonyms = Pseudonyms()

    @classmethod
    def of(
        cls, history: ClaimHistory, pseudonyms: Pseudonyms = Pseudonyms()
    ) -> "Profiles":
        """Build profiles from a claim history whose member IDs were hashed with `pseudonyms`."""
        return cls(
            build_provider_profiles(history.claims),
            build_member_profiles(history.claims),
            build_benefit_benchmarks(history.claims, history.benefit_medians),
            pseudonyms,
        )

    def save(self, directory: str) -> None:
        """Write the profile tables and hash settings to `directory`, overwriting existing ones."""
        write_tasks = [
            partial(write_claims, getattr(self, name), f"{directory}/{name}")
            for name in PROFILE_SCHEMAS
        ]
        run_concurrently(self.providers.sparkSession, *write_tasks)
        self.pseudonyms.save(self.providers.sparkSession, directory)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Profiles":
        """Load saved profiles. Raise `ValueError` if the hash salt is missing or does not match."""
        tables = {
            name: spark.read.schema(schema).parquet(f"{directory}/{name}")
            for name, schema in PROFILE_SCHEMAS.items()
        }
        return cls(**tables, pseudonyms=Pseudonyms.load(spark, directory))
