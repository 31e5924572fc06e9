"""Tests for claim anonymisation and cleaning. All names and identifiers are synthetic."""

import hashlib
import re

import pytest
from odd_tables import make_export_row
from support import column, get_physical_plan, records, parse_utc_timestamp

from claimscope.claims import cleaning
from claimscope.schemas import CLEANED_TYPES
from claimscope.sources.tables import load_table


@pytest.fixture(scope="module")
def clean(table):
    """Return a helper that builds and cleans one export row per dict of field overrides."""

    def clean_rows(*row_overrides):
        rows = [
            make_export_row(row_id, **fields)
            for row_id, fields in enumerate(row_overrides, start=1)
        ]
        return records(cleaning.clean_claims(table("raw_claims", rows)), "row_id")

    return clean_rows


def test_deduplicates_claims_after_normalisation(clean):
    duplicate_fields = {
        "patient_name": "Other",
        "invoice_amount": "KES 1,000.0",
        "claim_audit_date": "45721",
    }
    deduplicated_rows = clean(
        {},
        duplicate_fields,
        {"notes": "n/a"},
        {"doctor": "Invented"},
        {"provider_name": "hill clinic"},
    )
    assert [row["row_id"] for row in deduplicated_rows] == [1, 4, 5]


def test_invalid_service_date_is_imputed_and_flagged(clean):
    imputed, valid = clean(
        {"service_date": "29-02-2023"}, {"service_date": "03-03-2025"}
    )
    assert (
        imputed["service_date"]
        == valid["service_date"]
        == parse_utc_timestamp("2025-03-03")
    )
    assert (imputed["service_date_invalid"], valid["service_date_invalid"]) == (1, 0)


def test_other_currencies_and_unknown_benefits_are_dropped(clean):
    assert not clean(
        {"prod_currency": "USD"},
        {"inv_currency": None},
        {"inv_currency": "KES "},
        {"benefit_code": "NA"},
    )


def test_signal_boundary_values(clean):
    rows = clean(
        {"settled_amount": "800"},
        {"settled_amount": "799.99", "inv_amount": "900"},
        {"invoice_amount": None, "inv_amount": None, "icd_code": ""},
    )
    column_names = [
        "is_suspicious",
        "amount_adjustment",
        "had_pre_audit_adjustment",
        "icd_code_missing",
        "icd_code",
    ]
    assert [[row[name] for name in column_names] for row in rows] == [
        [0, 0, 0, 0, "J06.9"],
        [1, 100, 1, 0, "J06.9"],
        [0, None, 1, 1, "UNKNOWN"],
    ]
    assert [rows[0][name] for name in ("group_name", "notes", "diagnosis_code")] == [
        "INDIVIDUAL",
        "",
        "OTHERS",
    ]


def test_accepts_raw_headers_typed_columns_and_extra_columns(table):
    raw_df = table("raw_claims", [make_export_row(1)]).selectExpr(
        "* EXCEPT (patient_name, doctor, invoice_amount, claim_date)",
        "1000 AS `INVOICE AMOUNT`",
        "date'2025-03-03' AS ` Claim Date`",
        "'north' AS region",
    )
    cleaned_df = cleaning.clean_claims(raw_df)
    assert cleaned_df.dtypes == [*CLEANED_TYPES.items(), ("region", "string")]
    assert column(cleaned_df, "claim_date") == [parse_utc_timestamp("2025-03-03")]


def test_error_lists_missing_required_columns(table):
    with pytest.raises(
        ValueError, match="missing required columns: payee, benefit_code"
    ):
        cleaning.clean_claims(table("raw_claims", []).drop("payee", "benefit_code"))


def test_plan_has_one_projection_before_single_shuffle_and_prunes_patient_name(
    spark, small_dir
):
    plan = get_physical_plan(
        cleaning.clean_claims(load_table(spark, small_dir, "raw_claims"))
    )
    before_shuffle = plan.split("Exchange")[1:]
    assert len(before_shuffle) == 1 and before_shuffle[0].count("Project") == 1
    assert "patient_name" not in plan and "EqualTo(prod_currency,KES)" in plan
    assert "Python" not in plan
