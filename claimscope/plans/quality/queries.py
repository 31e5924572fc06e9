"""Data-quality audits of an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from claimscope.claims.cleaning import (
    PSEUDONYM_COLUMNS,
    clean_claims,
    deduplicate_claims,
    filter_currency,
    is_in_currency,
    parse_amounts,
    prepare_claims,
)
from claimscope.functions.text import sha_hash
from claimscope.operators import profiling
from claimscope.operators.duplicates import (
    audit_duplicate_keys,
    find_duplicate_key_rows,
)
from claimscope.plans.inputs import parsed_export, raw_export
from claimscope.schemas import EXPORT_FIELDS
from claimscope.sources.tables import null_missing_markers


def _load_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_claims(
        prepare_claims(raw_export(spark, data_dir)), copies="copies"
    )


def _load_billed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    claim_lines = raw_export(spark, data_dir).select(
        "row_id", "claim_no", "provider_name", "invoice_amount"
    )
    return parse_amounts(null_missing_markers(claim_lines), ["invoice_amount"])


def column_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two currency columns and the two invoice columns to detect redundancy."""
    return profiling.column_agreement(
        _load_deduplicated(spark, data_dir),
        pairs={
            "currency": ("prod_currency", "inv_currency"),
            "invoice": ("invoice_amount", "inv_amount"),
        },
        stages={"deduplicated": lit(True), "kes_only": is_in_currency()},
    )


def nulls_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that still contain nulls after cleaning."""
    return profiling.null_profile(clean_claims(raw_export(spark, data_dir)))


def cleaned_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, type and non-null count of each column in the cleaned table."""
    return profiling.table_profile(clean_claims(raw_export(spark, data_dir)))


def duplicate_claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with duplicate claim numbers, and claim numbers billed at different amounts."""
    return audit_duplicate_keys(
        _load_billed_lines(spark, data_dir), "claim_no", "invoice_amount"
    )


def rows_sharing_claim_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate claim number, which may indicate double billing."""
    return find_duplicate_key_rows(
        _load_billed_lines(spark, data_dir), "claim_no", "rows_with_number"
    ).select(
        "row_id",
        sha_hash("claim_no").alias("hash_claim_no"),
        "provider_name",
        "invoice_amount",
        "rows_with_number",
    )
