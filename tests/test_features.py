"""Tests for feature engineering on small tables with hand-computed expected values."""

import math

import pytest
from support import assert_same_rows, column, records

from claimscope.claims import features
from claimscope.claims.reports import (
    compute_label_prevalence,
    compute_bucket_label_rates,
)
from claimscope.ml.contamination import estimate_contamination
from claimscope.ml.experiment import select_features
from claimscope.schemas import FEATURE_TYPES, FEATURES, LABEL

SCHEMA = """hash_claim_no string, invoice_amount double, settled_amount double, claim_date string,
    service_date string, icd_code string, provider_name string, hash_membership_no string,
    benefit_code string"""


@pytest.fixture(scope="module")
def claims(table):
    return table(
        SCHEMA,
        [
            (
                "c1",
                1000.0,
                1000.0,
                "2025-01-10",
                "2025-01-08",
                "A01",
                "Hosp A",
                "m1",
                "OUTP",
            ),
            (
                "c2",
                5000.0,
                2000.0,
                "2025-06-01",
                "2025-01-01",
                "Z51.9",
                "Hosp A",
                "m1",
                "OUTP",
            ),
            (
                "c3",
                2000.0,
                2000.0,
                "2025-01-05",
                "2025-01-01",
                "B02",
                "Hosp B",
                "m2",
                "INP",
            ),
            (
                "c4",
                3000.0,
                0.0,
                "2025-02-01",
                "2025-01-30",
                "Z00.0",
                "Hosp B",
                "m3",
                "OUTP",
            ),
        ],
    )


@pytest.fixture(scope="module")
def featured(claims):
    return features.engineer_features(claims)


def test_all_features_match_expected_values(claims, featured):
    assert featured.columns == [*claims.columns, *FEATURES, LABEL]
    assert featured.select(*FEATURES).dtypes == list(FEATURE_TYPES.items())
    assert [
        [row[name] for name in (*FEATURES, LABEL)]
        for row in records(featured, "hash_claim_no")
    ] == [
        [1.0, 2, 0, 1.75, 2, 2, 1 / 3, 0, 0, 0],
        [2.5, 151, 1, 1.75, 2, 2, 5 / 3, 0, 0, 1],
        [1.0, 4, 0, 1.0, 2, 1, 1.0, 0, 0, 0],
        [1.0, 2, 1, 1.0, 2, 1, 1.0, 0, 0, 1],
    ]


def test_chained_transforms_match_full_pipeline(claims, featured):
    chained_df = (
        claims.transform(features.add_invoice_inflation_ratio)
        .transform(features.add_claim_lag_days)
        .transform(features.add_icd_is_vague)
        .transform(features.add_provider_avg_inflation)
        .transform(features.add_provider_claim_count)
        .transform(features.add_member_claim_count)
        .transform(features.add_amount_vs_benchmark)
        .transform(features.backfill_signals)
        .transform(features.add_proxy_label)
    )
    assert_same_rows(chained_df.toArrow(), featured.toArrow())


def test_feature_engineering_is_idempotent(featured):
    assert_same_rows(features.engineer_features(featured).toArrow(), featured.toArrow())


def test_ratios_are_capped_before_median_imputation(table):
    amounts = [
        (1.0, 1.0),
        (2.0, 1.0),
        (30.0, 1.0),
        (10_000.0, 10.0),
        (5.0, 0.0),
        (math.nan, 1.0),
    ]
    df = table(
        "id int, invoice_amount double, settled_amount double",
        [(i, *row) for i, row in enumerate(amounts)],
    )
    assert column(features.add_invoice_inflation_ratio(df), features.RATIO, "id") == [
        1,
        2,
        10,
        10,
        6,
        6,
    ]


def test_lags_are_clipped_at_zero_before_median_imputation(table):
    dates = [
        (1, "2025-01-01", "2025-01-15"),
        (2, "2025-01-04", "2025-01-01"),
        (3, "never", "2025-01-01"),
    ]
    df = table("id int, claim_date string, service_date string", dates)
    assert column(features.add_claim_lag_days(df), features.LAG, "id") == [0, 3, 1.5]


def test_amount_vs_benchmark_handles_zero_and_missing_medians(table):
    benefit_amounts = [
        ("X", 100),
        ("X", 100),
        ("X", 100_000),
        ("Z", -5),
        ("Z", 0),
        ("Z", 5),
        ("Z", None),
        (None, 9),
    ]
    df = table(
        "id int, benefit_code string, invoice_amount double",
        [(i, *row) for i, row in enumerate(benefit_amounts)],
    )
    ratios = column(features.add_amount_vs_benchmark(df), "amount_vs_benchmark", "id")
    assert ratios == [1, 1, 10, -math.inf, 1, 10, 1, 1]


def test_existing_labels_and_signals_are_preserved(table):
    input_df = table(
        "invoice_amount int, settled_amount int, is_suspicious int, icd_code_missing int",
        [(9, 9, 1, 1)],
    )
    row = features.backfill_signals(features.add_proxy_label(input_df)).first()
    assert (row[LABEL], row.icd_code_missing, row.had_pre_audit_adjustment) == (1, 1, 0)
    adjustments_df = table(
        "id int, amount_adjustment double", [(1, 0.0), (2, -1.0), (3, None)]
    )
    actual = column(
        features.backfill_signals(adjustments_df), "had_pre_audit_adjustment", "id"
    )
    assert actual == [0, 1, 1]


def test_conservative_variant_excludes_features_with_label_leakage(featured):
    assert select_features(featured, "full").columns == list(FEATURES)
    excluded_features = set(FEATURES) - set(
        select_features(featured, "conservative").columns
    )
    assert excluded_features == {"invoice_inflation_ratio", "had_pre_audit_adjustment"}


def test_error_lists_missing_required_columns(claims):
    with pytest.raises(
        ValueError, match="missing required columns: icd_code, hash_claim_no"
    ):
        features.engineer_features(claims.drop("icd_code", "hash_claim_no"))


def test_bucket_label_rates_omit_empty_buckets(featured):
    lags_df = compute_bucket_label_rates(featured).filter("feature = 'claim_lag_days'")
    assert dict(lags_df.select("bucket", "suspicious_rate").collect()) == {
        "0-7d": 1 / 3,
        "91-180d": 1,
    }


@pytest.mark.parametrize(
    ("suspicious", "expected"), [(0, 0.01), (209, 0.104), (211, 0.106), (1_500, 0.5)]
)
def test_contamination_is_rounded_half_even_and_clipped(spark, suspicious, expected):
    df = spark.range(2_000).selectExpr(f"int(id < {suspicious}) AS {LABEL}")
    assert (
        compute_label_prevalence(df).first().contamination
        == estimate_contamination(suspicious, 2_000)
        == expected
    )
