"""Ingestion, anonymisation and cleaning of exports."""

from pyspark.sql import DataFrame, SparkSession

from claimscope.claims.cleaning import parse_amounts, parse_dates
from claimscope.functions.dates import from_excel_serial
from claimscope.plans.inputs import raw_export
from claimscope.schemas import DATE_FIELDS, MONEY_FIELDS
from claimscope.sources.scratch import scratch_path
from claimscope.sources.tables import table_path


def parse_claim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three date columns and flag audit dates that came from an Excel serial number."""
    is_excel_serial = from_excel_serial("claim_audit_date").isNotNull()
    flagged_df = raw_export(spark, data_dir).withColumn(
        "audit_from_serial", is_excel_serial
    )
    return parse_dates(flagged_df).select("row_id", *DATE_FIELDS, "audit_from_serial")


def parse_claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four amount columns as numbers; unparseable values become null."""
    return parse_amounts(raw_export(spark, data_dir).select("row_id", *MONEY_FIELDS))
