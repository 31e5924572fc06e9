"""Map claims from any source to the common event schema used by the rules and the model."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from claimscope.claims.features import MEMBER
from claimscope.claims.pseudonyms import Pseudonyms
from claimscope.functions.dates import utc_day
from claimscope.functions.text import missing_as_null
from claimscope.operators.duplicates import get_latest_rows
from claimscope.operators.joins import lookup
from claimscope.sources.tables import load_tables

# Sort keys for ordering the saves of a claim.
SAVE_VERSION_COLUMNS = ("saved_at", "save_id")

EVENT_COLUMNS = (
    "save_id",
    "claim_id",
    "saved_at",
    "claimed_amount",
    "approved_amount",
    "date_from",
    "date_claimed",
    "audit_date",
    "icd_code",
    "icd_code_1",
    "provider_name",
    MEMBER,
    "benefit_code",
)


class Lookups(NamedTuple):
    """Lookup tables for resolving a save's foreign keys. The rules only require `icd_codes`."""

    icd_codes: DataFrame
    facilities: DataFrame | None = None
    insurees: DataFrame | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, codes_only: bool = False
    ) -> "Lookups":
        """Load the lookup tables from `data_dir`."""
        table_names = cls._fields[:1] if codes_only else cls._fields
        return cls(*load_tables(spark, data_dir, *table_names))


def deduplicate_saves(saves: DataFrame) -> DataFrame:
    """Deduplicate redelivered saves by `save_id`."""
    return saves.dropDuplicates(["save_id"])


def get_latest_saves(saves: DataFrame) -> DataFrame:
    """Return the latest save for each claim, with its earliest save time as `first_saved_at`."""
    return get_latest_rows(
        saves,
        ["claim_id"],
        SAVE_VERSION_COLUMNS,
        F.min("saved_at").alias("first_saved_at"),
    )


def _amount_or_zero(column: str) -> Column:
    return expr(f"coalesce(double({column}), 0d)")


def to_claim_events(
    saves: DataFrame, lookups: Lookups, pseudonyms: Pseudonyms = Pseudonyms()
) -> DataFrame:
    """Enrich platform saves with event columns. Null or unmatched IDs resolve to null."""
    events = saves.withColumns(
        {
            "claimed_amount": _amount_or_zero("claimed"),
            "approved_amount": _amount_or_zero("approved"),
        }
    )
    if lookups.insurees is not None:
        member_hash = pseudonyms(missing_as_null("membership_no"), missing=None).alias(
            MEMBER
        )
        events = lookup(
            events, lookups.insurees.select("insuree_id", member_hash), ["insuree_id"]
        )
    if lookups.facilities is not None:
        providers = lookups.facilities.selectExpr(
            "facility_id", "facility_name AS provider_name"
        )
        events = lookup(events, providers, ["facility_id"])
    icd_codes = lookups.icd_codes.select("icd_id", "icd_code")
    events = lookup(events, icd_codes, ["icd_id"])
    return lookup(events, icd_codes.toDF("icd_1_id", "icd_code_1"), ["icd_1_id"])


def paid_claims_to_events(claims: DataFrame) -> DataFrame:
    """Add event columns to cleaned paid claims so that rules can be backtested on them."""
    return claims.withColumns(
        {
            "claimed_amount": _amount_or_zero("invoice_amount"),
            "approved_amount": _amount_or_zero("settled_amount"),
            "date_from": utc_day("service_date"),
            "date_claimed": utc_day("claim_date"),
            "audit_date": utc_day("claim_audit_date"),
        }
    )
