"""The review queue, reviewer decisions and flag store exports."""

from pyspark.sql import DataFrame, SparkSession

from claimscope.detection import review
from claimscope.detection.events import get_latest_saves
from claimscope.detection.exports import build_risk_badges
from claimscope.detection.flags import Assessor, migrate_flags, upsert_flags
from claimscope.jobs import flagging
from claimscope.operators.reshape import union_labelled
from claimscope.sources.scratch import scratch_path
from claimscope.sources.tables import load_table

# Predefined queue pages: optional risk level filter, page size (`first`) and offset (`skip`).
QUEUE_PAGES = {
    "all_high": {"risk_level": "HIGH"},
    "medium_page": {"risk_level": "MEDIUM", "skip": 20, "first": 50},
    "any_page": {"skip": 100, "first": 25},
}


def _load_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fraud_flags")


def _load_current_flags(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the stored flags and upsert the rule results for each claim's latest save."""
    latest_saves = get_latest_saves(load_table(spark, data_dir, "claim_saves"))
    updates = Assessor.load(spark, data_dir).assess(latest_saves, *extra_columns)
    return upsert_flags(migrate_flags(_load_flags(spark, data_dir)), updates)


def review_queue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims on each page in `QUEUE_PAGES`, newest first, with their queue position."""
    flags = _load_flags(spark, data_dir).select(
        "claim_id", "overall_risk_level", "anomaly_score", "created_at"
    )
    pages = {
        name: review.build_review_queue(flags, **options)
        for name, options in QUEUE_PAGES.items()
    }
    return union_labelled(pages, "request_name")


def lookup_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored assessment for each claim referenced by an override request."""
    return review.lookup_flags(
        _load_flags(spark, data_dir), load_table(spark, data_dir, "reviewer_decisions")
    )


def claim_risk_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's risk level and a human-readable reason for the claims list."""
    return build_risk_badges(
        load_table(spark, data_dir, "claim_saves"), _load_flags(spark, data_dir)
    )


def export_claim_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each claim's score, risk level and rules to JSON as FHIR extensions."""
    return flagging.export_extensions(
        spark, data_dir, scratch_path(spark, "extensions")
    ).table


def record_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid override requests to the log and return every request with its outcome."""
    return flagging.record_decisions(
        spark, data_dir, scratch_path(spark, "overrides")
    ).table


def triage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each claim's status from its current risk and decisions; queue undecided claims."""
    log_path = scratch_path(spark, "overrides")
    flagging.record_decisions(spark, data_dir, log_path)
    overrides = flagging.load_current_overrides(spark, data_dir, log_path)
    return review.triage_claims(_load_current_flags(spark, data_dir), overrides)


def false_positive_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect false positives for model feedback: approvals of medium- or high-risk claims."""
    return flagging.collect_false_alarms(
        spark, data_dir, scratch_path(spark, "false-alarms")
    ).table


def rule_override_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often reviewers approved the claims flagged by each stored rule."""
    return review.compute_rule_override_rates(
        _load_flags(spark, data_dir), load_table(spark, data_dir, "reviewer_overrides")
    )


def facility_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each facility's current claims and amount needing review, and the share cleared."""
    claims = _load_current_flags(spark, data_dir, "facility_id", "claimed")
    return review.build_facility_scorecard(
        claims, load_table(spark, data_dir, "facilities")
    )
