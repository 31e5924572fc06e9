"""Feature engineering for the anomaly model, and the proxy label used to evaluate it.

Each `add_*` function builds one feature and requires only that feature's input columns.
`engineer_features` builds all of them, sharing scans where possible. Computing medians requires
extra scans of the claims, so pass a materialised table rather than an expensive query plan.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx, when

from claimscope.claims.cleaning import (
    anonymize,
    parse_amounts,
    parse_dates,
    underpaid_flag,
)
from claimscope.functions.columns import quoted
from claimscope.functions.dates import coerce_timestamp, days_between, utc_day
from claimscope.functions.numeric import (
    clip,
    finite_or_null,
    as_flag,
    in_list_flag,
    safe_ratio,
    stable_mean,
)
from claimscope.functions.text import sha_hash
from claimscope.operators.joins import (
    attach_group_stat,
    group_stats,
    join_group_stats,
    lookup,
)
from claimscope.operators.quantiles import (
    column_quantile,
    exact_quantiles,
    group_medians,
    impute_median,
)
from claimscope.operators.reshape import unpivot_columns
from claimscope.operators.rolling import add_rolling_count
from claimscope.operators.validation import require_columns
from claimscope.schemas import (
    DATE_FIELDS,
    FEATURES,
    LABEL,
    MONEY_FIELDS,
    SIGNAL_FEATURES,
)
from claimscope.sources.scratch import pin
from claimscope.sources.tables import normalize_names

# Non-specific ICD-10 codes that give little information about the condition treated.
VAGUE_ICD_CODES = ("Z51.9", "Z00.0", "Z76.9", "Z71.9", "Z53.9")

# Cap ratios so that a single outlier invoice cannot dominate the feature scale.
RATIO_CAP = 10.0

RATIO = "invoice_inflation_ratio"
LAG = "claim_lag_days"
MEMBER = "hash_membership_no"
CLAIM = "hash_claim_no"

INPUT_COLUMNS = (
    "provider_name",
    "benefit_code",
    "icd_code",
    "claim_date",
    "service_date",
    "invoice_amount",
    "settled_amount",
)


def capped_inflation_ratio() -> Column:
    """Return the invoice-to-settlement ratio capped at `RATIO_CAP`; null if nothing was settled."""
    return clip(
        safe_ratio(finite_or_null("invoice_amount"), finite_or_null("settled_amount")),
        upper=RATIO_CAP,
    )


def filing_lag_days() -> Column:
    """Return whole days from service date to claim date, clipping negative values to 0."""
    return clip(days_between("claim_date", "service_date"), lower=0).cast("double")


def benchmark_ratio(
    amount: str, median: str, negative_fallback: float = -math.inf
) -> Column:
    """Return `amount` / `median` capped at `RATIO_CAP`, or a neutral 1 if either is null.

    If the median is 0, positive amounts return the cap and negative amounts `negative_fallback`.
    """
    zero_median_ratio = when(F.expr(f"{median} = 0 AND {amount} > 0"), RATIO_CAP).when(
        F.expr(f"{median} = 0 AND {amount} < 0"), negative_fallback
    )
    return coalesce(
        clip(safe_ratio(amount, median), upper=RATIO_CAP), zero_median_ratio, lit(1.0)
    )


def provider_aggregates(claim: str = CLAIM) -> dict[str, Column]:
    """Return aggregate expressions for a provider's mean inflation ratio and claim line count."""
    return {
        "provider_avg_inflation": stable_mean(RATIO),
        "provider_claim_count": count(claim),
    }


def coerce_dates(claims: DataFrame) -> DataFrame:
    """Cast the claim and service dates, which may be ISO strings, to timestamps."""
    dtypes = dict(claims.dtypes)
    return claims.withColumns(
        {
            name: coerce_timestamp(name, dtypes[name])
            for name in ("claim_date", "service_date")
        }
    )


def add_invoice_inflation_ratio(claims: DataFrame) -> DataFrame:
    """Add the `capped_inflation_ratio` feature, imputing nulls with the overall median."""
    return impute_median(claims.withColumn(RATIO, capped_inflation_ratio()), [RATIO])


def add_claim_lag_days(claims: DataFrame) -> DataFrame:
    """Add the `filing_lag_days` feature, imputing the overall median where a date is missing."""
    return impute_median(coerce_dates(claims).withColumn(LAG, filing_lag_days()), [LAG])


def add_ratio_and_lag(claims: DataFrame) -> DataFrame:
    """Add the inflation ratio and filing lag, sharing scans to compute their imputation medians."""
    with_metrics = coerce_dates(claims).withColumns(
        {RATIO: capped_inflation_ratio(), LAG: filing_lag_days()}
    )
    return impute_median(with_metrics, [RATIO, LAG])


def add_icd_is_vague(claims: DataFrame) -> DataFrame:
    """Flag claims whose diagnosis code is in `VAGUE_ICD_CODES`."""
    return claims.withColumn("icd_is_vague", in_list_flag("icd_code", VAGUE_ICD_CODES))


def add_provider_avg_inflation(
    claims: DataFrame, median: float | None = None
) -> DataFrame:
    """Add the provider's mean inflation ratio, using the overall `median` for null providers."""
    name = "provider_avg_inflation"
    if median is None:
        median = column_quantile(claims, [RATIO], 0.5)[RATIO]
    return attach_group_stat(
        claims, "provider_name", {name: stable_mean(RATIO)}, {name: median}
    )


def add_provider_claim_count(claims: DataFrame, claim: str = CLAIM) -> DataFrame:
    """Add the per-provider count of rows with a non-null claim number."""
    return attach_group_stat(
        claims, "provider_name", {"provider_claim_count": count(claim)}
    )


def add_member_claim_count(
    claims: DataFrame, member: str = MEMBER, claim: str = CLAIM
) -> DataFrame:
    """Add the per-member count of rows with a non-null claim number."""
    return attach_group_stat(claims, member, {"member_claim_count": count(claim)})


def add_amount_vs_benchmark(
    claims: DataFrame, medians: DataFrame | None = None
) -> DataFrame:
    """Add the `benchmark_ratio` of each invoice to the median invoice for its benefit code.

    `medians` has columns `benefit_code` and `median_invoice`; if omitted, it is built from `claims`.
    """
    claims = claims.withColumn("invoice_amount", finite_or_null("invoice_amount"))
    if medians is None:
        medians = group_medians(
            claims, "invoice_amount", "benefit_code", "median_invoice"
        )
    ratio = benchmark_ratio("invoice_amount", "median_invoice")
    with_benchmark = lookup(claims, medians, ["benefit_code"]).withColumn(
        "amount_vs_benchmark", ratio
    )
    return with_benchmark.drop("median_invoice")


def add_approximate_benchmark(claims: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Add `approx_median` (rank error at most n / `accuracy`) and the invoice's ratio to it."""
    approx_median = percentile_approx("invoice_amount", 0.5, accuracy).alias(
        "approx_median"
    )
    # The quantile sketch depends on input order, so materialise it to be stable across task retries.
    medians = pin(claims.groupBy("benefit_code").agg(approx_median))
    ratio = benchmark_ratio("invoice_amount", "approx_median")
    return lookup(claims, medians, ["benefit_code"]).withColumn(
        "amount_vs_benchmark", ratio
    )


def add_proxy_label(claims: DataFrame) -> DataFrame:
    """Add the proxy label from `is_suspicious` if present, otherwise derive it from the amounts."""
    if "is_suspicious" in claims.columns:
        return claims.withColumn(LABEL, col("is_suspicious").cast("int"))
    return claims.withColumn(LABEL, underpaid_flag("invoice_amount", "settled_amount"))


def backfill_signals(claims: DataFrame) -> DataFrame:
    """Backfill the adjustment and missing-ICD flags if an externally cleaned table lacks them."""
    has_adjustment = "amount_adjustment" in claims.columns
    adjustment_flag = (
        as_flag(col("amount_adjustment") != 0, unknown=1) if has_adjustment else lit(0)
    )
    signals = {"had_pre_audit_adjustment": adjustment_flag, "icd_code_missing": lit(0)}
    return claims.withColumns(
        {name: expr for name, expr in signals.items() if name not in claims.columns}
    )


def add_member_claim_frequency(claims: DataFrame, days: int = 90) -> DataFrame:
    """Add `claim_day` and `claims_<days>d`, the member's rolling claim count up to that day."""
    with_day = claims.withColumn("claim_day", utc_day("claim_date"))
    return add_rolling_count(with_day, MEMBER, "claim_day", days, f"claims_{days}d")


def add_provider_rolling_volume(claims: DataFrame, days: int = 30) -> DataFrame:
    """Add `claim_day` and `claims_<days>d`, the provider's rolling claim count up to that day."""
    with_day = claims.withColumn("claim_day", utc_day("claim_date"))
    return add_rolling_count(
        with_day, "provider_name", "claim_day", days, f"claims_{days}d"
    )


def _add_raw_ratio_and_lag(claims: DataFrame) -> DataFrame:
    typed = parse_amounts(coerce_dates(claims), ["invoice_amount", "settled_amount"])
    return typed.withColumns({RATIO: capped_inflation_ratio(), LAG: filing_lag_days()})


def _reorder_feature_columns(df: DataFrame) -> DataFrame:
    other_columns = [
        quoted(name) for name in df.columns if name not in (*FEATURES, LABEL)
    ]
    return df.select(*other_columns, *FEATURES, LABEL)


@dataclass(frozen=True)
class ClaimHistory:
    """Historical claims with imputed row-level features and precomputed medians.

    Used to build both the training features and the profiles for scoring new claims.
    """

    source: DataFrame
    overall_medians: dict[str, float]
    benefit_medians: DataFrame

    @classmethod
    def of(cls, claims: DataFrame) -> "ClaimHistory":
        """Build a history from claims, computing overall and per-benefit medians in shared scans."""
        with_metrics = _add_raw_ratio_and_lag(claims)
        unpivoted = unpivot_columns(
            with_metrics, [RATIO, LAG, "invoice_amount"], keep=["benefit_code"]
        )
        group_key = F.expr(
            "if(column_name = 'invoice_amount', string(benefit_code), '')"
        )
        keyed = unpivoted.withColumn("benefit_code", group_key)
        medians = exact_quantiles(
            keyed, "value", ["column_name", "benefit_code"], [0.5]
        )
        is_per_benefit = col("column_name") == "invoice_amount"
        overall_medians = dict(
            medians.filter(~is_per_benefit).select("column_name", "quantile").collect()
        )
        benefit_medians = medians.filter(is_per_benefit)
        return cls(
            claims,
            overall_medians,
            benefit_medians.selectExpr("benefit_code", "quantile AS median_invoice"),
        )

    @cached_property
    def claims(self) -> DataFrame:
        """The source claims with row-level features and the proxy label."""
        return self._add_own_features(self.source)

    @property
    def median_ratio(self) -> float | None:
        """The median inflation ratio, or None if no claim has a ratio."""
        return self.overall_medians.get(RATIO)

    def features(self, member: str = MEMBER, claim: str = CLAIM) -> DataFrame:
        """Join aggregate features onto the claims, placing the feature and label columns last.

        Member counts are joined last to minimise shuffle size when only features are selected.
        """
        member_counts = group_stats(
            self.claims, [member], count(claim).alias("member_claim_count")
        )
        df = self._add_shared_features(self.claims, claim)
        return _reorder_feature_columns(join_group_stats(df, member_counts, [member]))

    def complete(self, with_counts: DataFrame, claim: str = CLAIM) -> DataFrame:
        """Add the remaining features to `source` rows that already have `member_claim_count`."""
        return _reorder_feature_columns(
            self._add_shared_features(self._add_own_features(with_counts), claim)
        )

    def _add_own_features(self, claims: DataFrame) -> DataFrame:
        with_metrics = _add_raw_ratio_and_lag(claims)
        imputed = (
            with_metrics.fillna(self.overall_medians)
            if self.overall_medians
            else with_metrics
        )
        return backfill_signals(add_proxy_label(add_icd_is_vague(imputed)))

    def _add_shared_features(self, df: DataFrame, claim: str) -> DataFrame:
        aggregates = (
            expr.alias(name) for name, expr in provider_aggregates(claim).items()
        )
        provider_stats = group_stats(self.claims, ["provider_name"], *aggregates)
        df = add_amount_vs_benchmark(df, self.benefit_medians)
        df = join_group_stats(df, provider_stats, ["provider_name"])
        avg_inflation = coalesce("provider_avg_inflation", lit(self.median_ratio))
        return df.withColumn("provider_avg_inflation", avg_inflation)


def engineer_features(
    claims: DataFrame,
    member: str = MEMBER,
    claim: str = CLAIM,
    history: ClaimHistory | None = None,
) -> DataFrame:
    """Add the nine features and the proxy label to cleaned claims, preserving all rows.

    Member counts are joined first to keep feature columns out of any shuffle that join requires.
    Pass `history` to reuse a `ClaimHistory` already computed from the same `claims`.
    """
    require_columns(claims, [*INPUT_COLUMNS, member, claim])
    history = history or ClaimHistory.of(claims)
    return history.complete(add_member_claim_count(claims, member, claim), claim)


def prepare_for_exploration(raw: DataFrame) -> DataFrame:
    """Parse an export's dates and amounts, drop personal names and hash membership numbers.

    Unlike cleaning, this does not drop rows or fill nulls, so data quality issues stay visible.
    """
    export = require_columns(normalize_names(raw), [*DATE_FIELDS, *MONEY_FIELDS])
    hasher = partial(sha_hash, missing="UNKNOWN")
    return anonymize(
        parse_amounts(parse_dates(export)), {"membership_no": "member_hash"}, hasher
    )


def add_exploration_features(prepared: DataFrame) -> DataFrame:
    """Add the seven core features and the label to the output of `prepare_for_exploration`.

    Claims with a null provider get a `provider_claim_count` of 1.
    """
    features = engineer_features(prepared, member="member_hash", claim="claim_no")
    return features.fillna({"provider_claim_count": 1}).drop(*SIGNAL_FEATURES)
